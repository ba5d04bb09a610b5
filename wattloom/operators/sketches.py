"""Approximate fleet-wide aggregates using mergeable sketches, whose size is bounded regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
)

from wattloom.functions.clock import month_start, format_month
from wattloom.operators.households import join_households

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2 ** DISTINCT_SKETCH_BITS; above that their standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_reading_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of valid readings per house type and month."""
    quantiles = _quantile_aggregates(
        "units_consumed_raw", {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
    )
    return (
        silver.filter("is_valid")
        .groupBy("house_type", month_start(col("timestamp")).alias("month"))
        .agg(count("*").alias("readings"), *quantiles)
        .withColumn("month", format_month(col("month")))
    )


def estimate_lateness_quantiles(delays: DataFrame) -> DataFrame:
    """Count late readings and estimate the median, 95th and 99th percentile delay per ingestion date."""
    return delays.groupBy(to_date("ingestion_time").alias("ingestion_date")).agg(
        count("*").alias("readings"),
        count_if("is_late").alias("late_readings"),
        F.max("lateness_seconds").alias("max_seconds"),
        *_quantile_aggregates(
            "lateness_seconds",
            {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99},
        ),
    )


def estimate_active_meters(
    parsed: DataFrame, households: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct meters per city, for each date and for the ``trailing_days`` ending on that date.

    Each day's sketch is built once and merged into the following days. A merged theta sketch depends
    only on the set of meters, so duplicates and row order do not affect the result.
    """
    meter_days = parsed.groupBy(
        "meter_id", "household_id", to_date("timestamp").alias("date")
    ).count()
    daily_sketches = (
        join_households(meter_days, households, spread_by="date")
        .groupBy("city", "date")
        .agg(
            F.sum("count").alias("readings"),
            theta_sketch_agg("meter_id", DISTINCT_SKETCH_BITS).alias("meters"),
        )
    )

    def estimate_distinct(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, DISTINCT_SKETCH_BITS))

    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy("city", date_add("date", "age").alias("date"))
        .agg(
            F.sum(when(is_same_day, col("readings"))).alias("readings"),
            estimate_distinct(when(is_same_day, col("meters"))).alias("meters_day"),
            estimate_distinct(col("meters")).alias("meters_7d"),
        )
        .filter(isnotnull("readings"))
    )


def _quantile_aggregates(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aliased aggregate per quantile, all sharing a single sketch of the column."""
    sketch = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]
