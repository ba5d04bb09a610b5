"""Score daily load shapes for anomalies using PCA reconstruction error across the fleet."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, sqrt, zip_with

from wattloom.functions.numbers import zero_below_tolerance
from wattloom.functions.vectors import dot, aggregate_elementwise, let, vector


def score_days(shapes_df: DataFrame, n_components: int = 3) -> DataFrame:
    """Score each day by the L2 norm of its residual after removing the mean and the top principal components.

    Only the 24 means and the covariance matrix are collected to the driver. ``shapes_df`` is scanned several times,
    so it should be materialized first.
    """
    n_days, mean_shape = shapes_df.agg(
        count("*"), aggregate_elementwise("avg", "shape")
    ).first()
    score = lit(0.0)
    if n_days > 1:
        pca_model = PCA(k=n_components, inputCol="point").fit(
            shapes_df.select(array_to_vector("shape").alias("point"))
        )
        residual = zip_with(
            "shape", vector(mean_shape), lambda value, mean: value - mean
        )
        for component in pca_model.pc.toArray().T:
            residual = _remove_projection(residual, vector(component))
        score = let(residual, lambda vec: zero_below_tolerance(sqrt(dot(vec, vec))))
    return shapes_df.select("meter_id", "date", "total_kwh", score.alias("score"))


def _remove_projection(point: Column, unit_vector: Column) -> Column:
    """Subtract from ``point`` its projection onto ``unit_vector``."""

    def compute_residual(vec: Column) -> Column:
        return let(
            dot(vec, unit_vector),
            lambda coef: zip_with(vec, unit_vector, lambda x, u: x - coef * u),
        )

    return let(point, compute_residual)
