"""Monthly household aggregates for billing, restatements and peer comparisons."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
)

from wattloom.functions.clock import HOURS_PER_DAY, month_start, format_month
from wattloom.functions.numbers import round_half_up, sum_where
from wattloom.functions.vectors import aggregate_elementwise, aggregate_by_hour
from wattloom.operators.households import join_households
from wattloom.operators.ranking import cumulative_counts, value_at
from wattloom.sources.scratch import materialize

# Hours of the day in each time-of-use band; all other hours fall in the night band.
DAY_BAND = range(6, 18)
PEAK_BAND = range(18, 22)


def compute_billing_determinants(
    readings: DataFrame, day_band: range = DAY_BAND, peak_band: range = PEAK_BAND
) -> DataFrame:
    """Compute each household's monthly energy by time-of-use band, maximum hourly demand and estimated usage.

    Each day's 24 hourly sums are packed into an array, so the shuffle moves one row per day instead of one per hour.
    """
    is_estimated = ~col("is_valid")
    daily_meter_usage = materialize(
        readings.withColumn("hour", F.hour("timestamp"))
        .groupBy("household_id", "meter_id", to_date("timestamp").alias("date"))
        .agg(
            aggregate_by_hour("sum", "units_consumed").alias("hours"),
            sum_where(is_estimated, col("units_consumed")).alias("estimated_kwh"),
            count_if(is_estimated).alias("estimated_readings"),
        )
    ).withColumn("month", format_month(col("date")))

    def sum_band(band: Iterable[int]) -> Column:
        return F.sum(
            expr(
                " + ".join(["0.0D", *(f"coalesce(hours[{hour}], 0)" for hour in band)])
            )
        )

    night_band = [
        hour
        for hour in range(HOURS_PER_DAY)
        if hour not in day_band and hour not in peak_band
    ]
    estimate_aggs = [
        F.sum(name).alias(name) for name in ("estimated_kwh", "estimated_readings")
    ]
    monthly_usage = (
        daily_meter_usage.groupBy("household_id", "month", "date")
        .agg(aggregate_elementwise("sum", "hours").alias("hours"), *estimate_aggs)
        .groupBy("household_id", "month")
        .agg(
            sum_band(range(HOURS_PER_DAY)).alias("total_kwh"),
            sum_band(day_band).alias("day_kwh"),
            sum_band(peak_band).alias("peak_kwh"),
            sum_band(night_band).alias("night_kwh"),
            *estimate_aggs,
            F.max(array_max("hours")).alias("max_hour_kwh"),
        )
    )
    meter_counts = daily_meter_usage.groupBy("household_id", "month").agg(
        count_distinct("meter_id").alias("meters")
    )
    return monthly_usage.join(meter_counts, ["household_id", "month"])


def find_restatements(billed: DataFrame, current: DataFrame, month: str) -> DataFrame:
    """Return households whose total for ``month`` (``yyyy-MM``) differs between the billed and current readings."""
    in_month = month_start(col("timestamp")) == date.fromisoformat(f"{month}-01")
    kwh = col("units_consumed")
    was_billed = col("was_billed")
    billed_usage, current_usage = (
        readings.filter(in_month).select(
            "household_id", kwh, lit(is_billed).alias("was_billed")
        )
        for readings, is_billed in ((billed, True), (current, False))
    )
    return (
        billed_usage.union(current_usage)
        .groupBy("household_id", lit(month).alias("month"))
        .agg(
            sum_where(was_billed, kwh).alias("billed_kwh"),
            sum_where(~was_billed, kwh).alias("current_kwh"),
        )
        .withColumn(
            "adjustment_kwh", round_half_up(col("current_kwh") - col("billed_kwh"), 3)
        )
        .filter("adjustment_kwh <> 0")
    )


def rank_among_peers(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Rank households by mean daily usage, highest first, within each city, house type and month."""
    peer_key = ["city", "house_type", "month"]
    monthly_means = (
        readings.groupBy("household_id", to_date("timestamp").alias("date"))
        .agg(F.sum("units_consumed").alias("kwh"))
        .groupBy("household_id", format_month(col("date")).alias("month"))
        .agg(round_half_up(avg("kwh"), 3).alias("daily_kwh"))
    )
    usage = materialize(
        join_households(monthly_means, households, spread_by=None).dropna(
            subset=peer_key
        )
    )

    group_size = col("group_size")
    distribution = cumulative_counts(usage, peer_key, "daily_kwh")
    middle_values_sum = value_at("daily_kwh", group_size / 2) + value_at(
        "daily_kwh", (group_size + 1) / 2
    )
    medians = distribution.groupBy(*peer_key).agg(
        (middle_values_sum / 2).alias("peer_median_kwh")
    )
    return usage.join(
        distribution.join(medians, peer_key), [*peer_key, "daily_kwh"]
    ).select(
        "household_id",
        "month",
        "city",
        "house_type",
        "daily_kwh",
        group_size.alias("peers"),
        "peer_median_kwh",
        (group_size - col("at_most") + 1).alias("usage_rank"),
    )
