"""Per-meter consumption baselines, and detection of deviations that the standard anomaly rules miss."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from wattloom.functions.clock import epoch_seconds, hour_of_week
from wattloom.functions.numbers import exceeds, is_outlier, population_stddev
from wattloom.functions.vectors import let
from wattloom.operators.cleaning import is_valid
from wattloom.settings import STANDARD_RULES

PATTERN_KEY = ["meter_id", "hour_of_week"]
DEFAULT_DEVIATION_SIGMAS = STANDARD_RULES.deviation_sigmas


def hour_of_week_baseline(flagged: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and number of deviating readings per meter and hour of the week."""
    return flagged.groupBy(*PATTERN_KEY).agg(
        F.count("*").alias("readings"),
        avg("units_consumed").alias("mean_kwh"),
        population_stddev(col("units_consumed")).alias("stddev_kwh"),
        count_if("is_deviation").alias("deviation_rows"),
    )


def find_baseline_deviations(
    parsed: DataFrame,
    baseline: DataFrame,
    sigmas: float = DEFAULT_DEVIATION_SIGMAS,
    min_readings: int = 6,
) -> DataFrame:
    """Return the distinct valid readings that deviate from a stored hour-of-week baseline."""
    value = col("units_consumed_raw")
    mean = col("mean_kwh")
    stddev = col("stddev_kwh")
    return (
        parsed.filter(is_valid())
        .select("meter_id", "timestamp", value)
        .distinct()
        .withColumn("hour_of_week", hour_of_week(epoch_seconds(col("timestamp"))))
        .join(baseline.filter(col("readings") >= min_readings), PATTERN_KEY)
        .filter(is_outlier(value, mean, stddev, sigmas))
        .select(
            "meter_id",
            "timestamp",
            value.alias("units_consumed"),
            mean.alias("expected_value"),
            ((value - mean) / stddev).alias("z_score"),
        )
    )


def off_past_weeks(
    readings: DataFrame,
    sigmas: float = DEFAULT_DEVIATION_SIGMAS,
    least_history: int = 4,
) -> DataFrame:
    """Return readings that deviate from the same hour of the week in previous weeks.

    The current week is excluded so that an outlier cannot mask itself by shifting its own baseline.
    """
    value = col("units_consumed")
    mean = col("expected_value")
    stddev = col("stddev_kwh")
    history_window = (
        Window.partitionBy(*PATTERN_KEY)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        readings.withColumn("day", unix_date(to_date("timestamp")))
        .select(
            "meter_id",
            "timestamp",
            value,
            F.count("*").over(history_window).alias("history_rows"),
            avg(value).over(history_window).alias("expected_value"),
            stddev_pop(value).over(history_window).alias("stddev_kwh"),
        )
        .filter(
            (col("history_rows") >= least_history)
            & is_outlier(value, mean, stddev, sigmas)
        )
        .withColumn("z_score", (value - mean) / stddev)
    )


def clipped_baseline(
    readings: DataFrame, sigmas: float = DEFAULT_DEVIATION_SIGMAS
) -> DataFrame:
    """Compute hour-of-week baselines from valid readings, applying sigma clipping until no outliers remain.

    Readings are pre-aggregated into value counts and are unique per second, so a group grows by at most 3,600
    entries a week. That is small enough to clip in a single expression instead of running a Spark job per
    iteration. The remaining values always form a contiguous range, so the accumulator only holds that range's
    summary statistics.
    """
    value_counts = col("tallies")

    def clip_outliers(acc: Column, _: Column) -> Column:
        def should_clip(kwh: Column) -> Column:
            return is_outlier(kwh, acc.mean_kwh, acc.stddev_kwh, sigmas)

        remaining = F.filter(
            value_counts,
            lambda x: x.kwh.between(acc.low, acc.high) & ~should_clip(x.kwh),
        )
        clipped_stats = let(
            remaining, lambda inliers: _weighted_stats(inliers, acc.rounds + 1)
        )
        return when(
            should_clip(acc.low) | should_clip(acc.high), clipped_stats
        ).otherwise(acc)

    return (
        readings.filter("is_valid")
        .groupBy(*PATTERN_KEY, col("units_consumed_raw").alias("kwh"))
        .agg(F.count("*").alias("times"))
        .groupBy(*PATTERN_KEY)
        .agg(
            F.sum("times").alias("readings"),
            collect_list(struct("kwh", "times")).alias("tallies"),
        )
        # Each clipping iteration removes at least one value, so one iteration per value guarantees convergence.
        .withColumn(
            "clipped",
            aggregate(
                value_counts, _weighted_stats(value_counts, lit(0)), clip_outliers
            ),
        )
        .select(*PATTERN_KEY, "readings", "clipped.*")
        .drop("low", "high")
    )


def _weighted_stats(value_counts: Column, iterations: Column) -> Column:
    """Compute the count, mean, standard deviation and range from an array of value counts.

    The standard deviation is exactly zero if there is only one distinct value.
    """
    count = aggregate(value_counts, lit(0).cast("long"), lambda acc, x: acc + x.times)

    def weighted_mean(func: Callable[[Column], Column]) -> Column:
        weighted_sum = aggregate(
            value_counts, lit(0.0), lambda acc, x: acc + func(x.kwh) * x.times
        )
        return try_divide(weighted_sum, count)

    def build_stats(mean: Column) -> Column:
        variance = weighted_mean(lambda kwh: (kwh - mean) * (kwh - mean))
        return struct(
            count.alias("kept_readings"),
            iterations.alias("rounds"),
            mean.alias("mean_kwh"),
            when(size(value_counts) > 1, sqrt(variance))
            .otherwise(0.0)
            .alias("stddev_kwh"),
            array_min(value_counts.kwh).alias("low"),
            array_max(value_counts.kwh).alias("high"),
        )

    return let(weighted_mean(lambda kwh: kwh), build_stats)


def find_sustained_drops(
    daily_totals: DataFrame,
    recent_days: int = 7,
    baseline_days: int = 28,
    min_recent_days: int = 5,
    min_baseline_days: int = 14,
    ratio: float = 0.5,
) -> DataFrame:
    """Return the dates on which a meter's recent mean daily total is below ``ratio`` times its preceding baseline mean.

    Both windows span calendar days and must contain at least ``min_recent_days`` and ``min_baseline_days`` daily
    totals, respectively.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("day")
    recent_window = meter_window.rangeBetween(1 - recent_days, 0)
    baseline_window = meter_window.rangeBetween(
        1 - recent_days - baseline_days, -recent_days
    )
    has_min_days = (F.count("*").over(recent_window) >= min_recent_days) & (
        F.count("*").over(baseline_window) >= min_baseline_days
    )
    recent_kwh = col("recent_kwh")
    baseline_kwh = col("earlier_kwh")
    mean = avg("total_kwh")
    return (
        daily_totals.withColumn("day", unix_date("date"))
        .withColumns(
            {
                "recent_kwh": mean.over(recent_window),
                "earlier_kwh": mean.over(baseline_window),
                "enough": has_min_days,
            }
        )
        .filter(col("enough") & exceeds(baseline_kwh * ratio, recent_kwh))
        .select(
            "meter_id",
            "date",
            recent_kwh,
            baseline_kwh,
            ((1 - recent_kwh / baseline_kwh) * 100).alias("drop_pct"),
        )
    )
