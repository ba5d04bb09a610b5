"""Daily load shapes: the fraction of a day's energy consumed in each of its 24 hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, to_date, transform

from wattloom.functions.vectors import array_sum, aggregate_by_hour


def compute_meter_shapes(readings_df: DataFrame) -> DataFrame:
    """Compute each meter's ``shape`` from its mean valid reading per hour, with the sum of the means as ``total_kwh``."""
    return _compute_shapes(
        readings_df.filter("is_valid"),
        ["meter_id"],
        aggregate_by_hour("avg", "units_consumed_raw"),
    )


def compute_day_shapes(readings_df: DataFrame) -> DataFrame:
    """Compute ``shape`` and ``total_kwh`` per meter and date, including imputed values."""
    dated_df = readings_df.withColumn("date", to_date("timestamp"))
    return _compute_shapes(
        dated_df, ["meter_id", "date"], aggregate_by_hour("sum", "units_consumed")
    )


def _compute_shapes(
    readings_df: DataFrame, keys: list[str], hourly_agg: Column
) -> DataFrame:
    """Normalize each group's hourly values, dropping groups with zero consumption or a missing hour (null total)."""
    return (
        readings_df.withColumn("hour", hour("timestamp"))
        .groupBy(*keys)
        .agg(hourly_agg.alias("hours"))
        .withColumn("total_kwh", array_sum(col("hours")))
        .filter("total_kwh > 0")
        .select(
            *keys,
            "total_kwh",
            transform("hours", lambda value: value / col("total_kwh")).alias("shape")
        )
    )
