"""Estimate the probability that a reading is a true anomaly, using field verdicts as labels.

Each anomaly rule applies a single threshold and produces a binary flag. A logistic regression on the
underlying metrics also accounts for the magnitude and direction of the deviation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, log1p, try_divide

from wattloom.learning.linear import LinearModel, fit_logistic
from wattloom.operators.anomalies import FLAG_COLUMNS, flag_count
from wattloom.operators.cleaning import READING_KEY
from wattloom.operators.evaluation import NORMAL
from wattloom.operators.skew import fits_broadcast, split_by_bloom_filter
from wattloom.sources.scratch import materialize

# Added to the numerator and denominator so that log ratios stay finite for zero readings.
SMALL_KWH = 0.01


def build_labelled_examples(flagged_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Join flagged readings to their verdicts and add the ``is_anomaly`` label and model features.

    Few readings have a verdict, so if the verdicts are too large to broadcast, a Bloom filter drops most
    unlabelled readings before the shuffle.
    """
    verdicts_df = materialize(verdicts_df)
    if not fits_broadcast(verdicts_df):
        flagged_df = split_by_bloom_filter(flagged_df, verdicts_df, *READING_KEY)[0]
    labelled_df = flagged_df.join(verdicts_df, READING_KEY).withColumn(
        "is_anomaly", col("verdict") != NORMAL
    )
    return with_features(labelled_df).select(
        *READING_KEY, "is_anomaly", "rule_flags", *_feature_columns()
    )


def with_features(flagged_df: DataFrame) -> DataFrame:
    """Add the model features and the ``rule_flags`` count to flagged readings, labelled or not."""
    return flagged_df.withColumns({"rule_flags": flag_count(), **_feature_columns()})


def train(examples_df: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts ``is_anomaly``."""
    return fit_logistic(examples_df, list(_feature_columns()), col("is_anomaly"))


def predict(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each reading's predicted probability with its label and the number of rules that fired."""
    return examples_df.select(
        *READING_KEY,
        "is_anomaly",
        "rule_flags",
        model.probability().alias("probability"),
    )


def _feature_columns() -> dict[str, Column]:
    kwh = col("units_consumed")

    def log_ratio_to(baseline: Column) -> Column:
        return log(kwh + SMALL_KWH) - log(baseline + SMALL_KWH)

    deviations = {
        "sigmas": try_divide(kwh - col("pattern_mean"), "pattern_stddev"),
        "pattern": log_ratio_to(col("pattern_mean")),
        "rolling": log_ratio_to(col("rolling_avg_7d")),
    }
    zero = lit(0.0)
    return {
        **{
            f"above_{name}": greatest(deviation, zero)
            for name, deviation in deviations.items()
        },
        **{
            f"below_{name}": greatest(-deviation, zero)
            for name, deviation in deviations.items()
        },
        **{
            f"if_{flag}": col(flag).cast("double")
            for flag in [*FLAG_COLUMNS.values(), "is_valid"]
        },
        "if_zero": (kwh == 0).cast("double"),
        "log_zero_run": log1p("zero_run_length"),
    }
