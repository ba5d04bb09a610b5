"""Linear models that are trained with MLlib, saved as a table of weights and scored as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, create_map, exp, expr, lit

from wattloom.learning.training import to_feature_vector, coalesce_for_training
from wattloom.sources.tables import Table

WEIGHTS_SCHEMA = "feature string, weight double"
INTERCEPT = "(intercept)"

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
L2_PENALTY = 1e-3
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (f"{weight!r}D * `{name}`" for name, weight in self.weights.items())
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability with the sigmoid function."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        coefficients = {INTERCEPT: self.intercept, **self.weights}
        coefficient_map = create_map(
            *(lit(item) for pair in coefficients.items() for item in pair)
        )
        Table(spark, path, WEIGHTS_SCHEMA).replace(
            spark.tvf.explode(coefficient_map).toDF("feature", "weight")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        weights = dict(Table(spark, path, WEIGHTS_SCHEMA).read().collect())
        return cls(weights.pop(INTERCEPT), weights)


def fit_least_squares(
    examples_df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a linear regression for ``target`` in one pass. Return an intercept-only model if the target is constant."""
    training_df = examples_df.select(to_feature_vector(features), target.alias("label"))
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {})
    model = LinearRegression(solver="normal", regParam=L2_PENALTY).fit(training_df)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_logistic(
    examples_df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a logistic regression for a boolean ``target``. If a class is missing, it predicts the smoothed base rate."""
    training_df = examples_df.select(
        to_feature_vector(features), target.cast("double").alias("label")
    )
    positive_count, negative_count = examples_df.agg(
        count_if(target), count_if(~target)
    ).first()
    if not positive_count or not negative_count:
        return LinearModel(math.log((positive_count + 1) / (negative_count + 1)), {})
    model = LogisticRegression(regParam=L2_PENALTY, maxIter=MAX_ITERATIONS).fit(
        coalesce_for_training(training_df)
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_multinomial(
    examples_df: DataFrame, features: Sequence[str], label_col: str
) -> dict[str, LinearModel]:
    """Fit a multinomial logistic regression on the string column ``label_col`` and return one model per class.

    The most probable class has the highest score.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(examples_df)
    if len(indexer.labels) < 2:
        return dict.fromkeys(indexer.labels, LinearModel(0.0, {}))
    training_df = indexer.transform(examples_df).select(
        to_feature_vector(features), "label"
    )
    model = LogisticRegression(
        family="multinomial", regParam=L2_PENALTY, maxIter=MAX_ITERATIONS
    ).fit(coalesce_for_training(training_df))
    intercepts = model.interceptVector.toArray().tolist()
    coefficients = model.coefficientMatrix.toArray().tolist()
    class_params = zip(indexer.labels, intercepts, coefficients)
    return {
        label: LinearModel(intercept, dict(zip(features, weights)))
        for label, intercept, weights in class_params
    }
