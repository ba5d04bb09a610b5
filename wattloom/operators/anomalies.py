"""The three anomaly rules: the metrics computed from a meter's history and the conditions that flag a reading."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnull,
    stddev_pop,
    try_divide,
    when,
)

from wattloom.functions.frames import (
    next_non_null,
    previous_non_null,
    with_trailing_totals,
)
from wattloom.functions.numbers import SUM_SCALE, exceeds, is_outlier, sum_columns
from wattloom.settings import AnomalyRules

# Maps each anomaly type to its Silver flag column.
FLAG_COLUMNS = {
    "SPIKE": "is_spike",
    "ZERO_EXTENDED": "is_zero_extended",
    "DEVIATION": "is_deviation",
}

MEASURE_COLUMNS = [
    "zero_run_length",
    "rolling_avg_7d",
    "history_rows",
    "pattern_mean",
    "pattern_stddev",
]


def measure_zero_runs(rows: DataFrame, in_slice: WindowSpec) -> DataFrame:
    """Add ``zero_run_length``: the length of the run of zeros containing a reading, or 0 for a non-zero reading.

    Length is counted in readings, so time gaps don't end a run. It is derived from the ``position`` of the
    nearest non-zero reading on each side.
    """
    previous_nonzero = coalesce(
        previous_non_null("live_position", in_slice), expr("-zeros_before")
    )
    next_nonzero = coalesce(
        next_non_null("live_position", in_slice), expr("slice_size + zeros_after + 1")
    )
    run_length = when(
        isnull("live_position"), next_nonzero - previous_nonzero - 1
    ).otherwise(0)
    nonzero_position = expr("if(units_consumed = 0, NULL, position)")
    return rows.withColumn("live_position", nonzero_position).withColumn(
        "zero_run_length", run_length
    )


def measure_rolling_mean(
    rows: DataFrame, lane_keys: Sequence[str], seconds: int
) -> DataFrame:
    """Add ``rolling_avg_7d`` and ``history_rows``, computed over the readings 1 to ``seconds`` seconds earlier."""
    scaled_sum = col("trailing_sum") + col("between_sum")
    return (
        with_trailing_totals(
            rows, col("units_consumed") * SUM_SCALE, lane_keys, seconds
        )
        .withColumn("history_rows", col("trailing_rows") + col("between_rows"))
        .withColumn(
            "rolling_avg_7d", try_divide(scaled_sum, "history_rows") / SUM_SCALE
        )
    )


def measure_weekly_pattern(rows: DataFrame) -> DataFrame:
    """Add the mean and population standard deviation of all the meter's readings in the same hour of the week.

    Readings are unique per second, so each window partition grows by at most 3,600 rows a week.
    """
    hour_of_week_window = Window.partitionBy("meter_id", "hour_of_week")
    return rows.withColumns(
        {
            "pattern_mean": avg("units_consumed").over(hour_of_week_window),
            "pattern_stddev": stddev_pop("units_consumed").over(hour_of_week_window),
        }
    )


def is_spike(factor: float, min_history_rows: int = 1) -> Column:
    """True if the reading exceeds ``factor`` times a rolling mean of at least ``min_history_rows`` readings."""
    exceeds_threshold = exceeds(col("units_consumed"), col("rolling_avg_7d") * factor)
    return (col("history_rows") >= min_history_rows) & exceeds_threshold


def is_zero_extended(least_run: float) -> Column:
    """True if the reading is in a run of at least ``least_run`` consecutive zeros."""
    return col("zero_run_length") >= least_run


def is_deviation(sigmas: float) -> Column:
    """True if the reading is more than ``sigmas`` standard deviations from the meter's hour-of-week mean."""
    return is_outlier(
        col("units_consumed"), col("pattern_mean"), col("pattern_stddev"), sigmas
    )


def flag_anomalies(metrics_df: DataFrame, rules: AnomalyRules) -> DataFrame:
    """Add the three anomaly flag columns, which are never null."""
    return metrics_df.withColumns(
        {
            "is_spike": is_spike(rules.spike_factor, rules.spike_warm_up),
            "is_zero_extended": is_zero_extended(rules.zero_run),
            "is_deviation": is_deviation(rules.deviation_sigmas),
        }
    )


def flag_count() -> Column:
    """Return the number of anomaly flags set on a reading."""
    return sum_columns(col(flag).cast("int") for flag in FLAG_COLUMNS.values())


def has_flag() -> Column:
    """True if any anomaly flag is set, in a form that supports Parquet predicate pushdown."""
    return reduce(or_, map(col, FLAG_COLUMNS.values()))
