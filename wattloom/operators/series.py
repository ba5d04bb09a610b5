"""Partition each meter's time series for window functions so that skewed meters do not overload a task.

Forward fill, zero runs and rolling means all process a meter's readings in time order. A regular meter
fits in one small window partition, and one shuffle serves every step. A *hot* meter, such as a housing
estate's gateway with a large share of all rows, is partitioned by clock hour instead. An hour holds at most
3,600 distinct readings, and the context it needs from the rest of the history fits in six values that are
computed from one summary row per hour. Both partitioning strategies give the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    zeroifnull,
)

from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    HOURS_PER_WEEK,
    epoch_seconds,
    epoch_hour,
    hour_of_week,
)
from wattloom.functions.frames import (
    preceding_frame,
    next_non_null,
    previous_non_null,
    full_partition_frame,
)
from wattloom.functions.numbers import SUM_SCALE
from wattloom.operators.cleaning import (
    dedup_order,
    last_valid_value,
    deduplicate_readings,
)
from wattloom.operators.sizing import spread

HOT_METER_ROWS_SETTING = "spark.wattloom.busyMeterRows"
DEFAULT_HOT_METER_ROWS = 200_000

# Above this many hot meters, they are not listed individually and the whole fleet is partitioned by hour.
MAX_LISTED_METERS = 1_000


@dataclass(frozen=True)
class Series:
    """Deduplicated readings, split into slices that each fit in one window partition.

    In addition to the parsed columns, ``second``, ``hour_of_week`` and ``block`` (the index of the time bucket
    whose length is the rolling window), every row has context from outside its slice:

    * ``carried_kwh``: the meter's last valid value before the slice, null if there is none;
    * ``zeros_before`` and ``zeros_after``: the number of consecutive zero readings just before and after the slice;
    * ``next_hour``: the epoch hour in which the meter's next slice starts, null if there is none;
    * ``between_sum`` (scaled) and ``between_rows``: the sum and count of the rolling window outside the row's lane.

    A lane is a window partition of slices that are a whole number of rolling windows apart. For example, a one-week
    window ending at 10:20 on a Tuesday starts at 10:20 on the previous Tuesday. Both 10:00 slices are in the row's
    lane, where they are summed row by row; the 167 hours between them come from pre-aggregated hourly totals.

    Attributes:
        rows: The readings.
        slice_keys: Partition columns that identify a slice, a contiguous range of one meter's readings.
        lane_keys: Partition columns that colocate a slice with the slice in which its rolling windows start.
        size: The approximate row count.
    """

    rows: DataFrame
    slice_keys: tuple[str, ...]
    lane_keys: tuple[str, ...]
    size: int

    @property
    def slice(self) -> WindowSpec:
        """The time-ordered window over a slice. Ordering by ``block`` first lets per-block windows reuse the sort."""
        return Window.partitionBy(*self.slice_keys).orderBy("block", "second")

    def in_lanes(self, rows: DataFrame) -> DataFrame:
        """Repartition rows from the slice keys to the lane keys, unless the two are the same."""
        return (
            rows
            if self.lane_keys == self.slice_keys
            else spread(rows, self.size, *self.lane_keys)
        )


@dataclass(frozen=True)
class Fleet:
    """The distribution of rows across meters. It affects only the query plan, never the result.

    Attributes:
        busy: The IDs of the hot meters, which have too many rows for one task, or None to treat all meters as hot.
        ordinary_rows: The row count of the regular meters.
        busy_rows: The row count of the hot meters.
    """

    busy: list[str] | None
    ordinary_rows: int = 0
    busy_rows: int = 0

    @property
    def size(self) -> int:
        """The total row count."""
        return self.ordinary_rows + self.busy_rows

    def map(
        self, rows: DataFrame, func: Callable[[DataFrame, "Fleet"], DataFrame]
    ) -> DataFrame:
        """Apply ``func`` separately to the hot meters (with ``busy`` set to None) and the rest; union the results."""
        if not self.busy:
            return func(rows, self)
        is_hot = col("meter_id").isin(self.busy)
        subsets = (
            (is_hot, Fleet(None, busy_rows=self.busy_rows)),
            (~is_hot, Fleet([], self.ordinary_rows)),
        )
        return reduce(
            DataFrame.unionByName,
            (func(rows.filter(predicate), subfleet) for predicate, subfleet in subsets),
        )


def profile_fleet(readings: DataFrame) -> Fleet:
    """Compute the :class:`Fleet` profile of the readings. This runs one Spark job, which reads only ``meter_id``."""
    return profile_fleet_from_sizes(
        readings.groupBy("meter_id").agg(count("*").alias("size"))
    )


def profile_fleet_from_sizes(meter_counts: DataFrame) -> Fleet:
    """Like :func:`profile_fleet`, but from one row per meter with its row count in ``size``."""
    hot_threshold = int(
        meter_counts.sparkSession.conf.get(
            HOT_METER_ROWS_SETTING, str(DEFAULT_HOT_METER_ROWS)
        )
    )
    hot_meter_id = when(
        (col("size") > hot_threshold) & (col("meter_id") != ""), col("meter_id")
    )
    row_counts = dict(
        meter_counts.groupBy(hot_meter_id)
        .agg(F.sum("size"))
        .limit(MAX_LISTED_METERS + 2)
        .collect()
    )
    regular_row_count = row_counts.pop(None, 0)
    if len(row_counts) > MAX_LISTED_METERS:
        return Fleet(None, busy_rows=meter_counts.agg(F.sum("size")).first()[0])
    return Fleet(sorted(row_counts), regular_row_count, sum(row_counts.values()))


def find_hot_meters(readings: DataFrame) -> list[str] | None:
    """Return the IDs of meters with too many rows for one task, or None if there are too many to list."""
    return profile_fleet(readings).busy


def roll_up_by_meter(
    readings: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(readings)`` partitioned by meter, for aggregations by meter and a short period, e.g. an hour.

    A regular meter has nearly as many periods as readings, so aggregating it before the shuffle would only waste
    memory. Hot meters are aggregated before they are repartitioned.
    """

    def aggregate_subset(rows: DataFrame, subfleet: Fleet) -> DataFrame:
        if subfleet.busy is None:
            return spread(aggregate(rows), subfleet.size, "meter_id")
        return aggregate(spread(rows, subfleet.size, "meter_id"))

    return profile_fleet(readings).map(readings, aggregate_subset)


def map_series(
    parsed: DataFrame,
    fleet: Fleet,
    func: Callable[[Series], DataFrame],
    baseline_hours: int = HOURS_PER_WEEK,
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Apply ``func`` to each meter's deduplicated time series, partitioned according to the meter's row count.

    Args:
        parsed: Parsed readings, possibly with duplicates.
        fleet: The result of :func:`profile_fleet`.
        func: A window transformation that takes a :class:`Series`.
        baseline_hours: The length of the rolling window, if ``func`` computes a rolling mean.
        has_copies: Set to False to skip deduplication if there is already only one row per meter and second.
    """

    def partition_and_apply(rows: DataFrame, subfleet: Fleet) -> DataFrame:
        partitioner = (
            _partition_by_hour if subfleet.busy is None else _partition_by_meter
        )
        return func(partitioner(rows, subfleet.size, baseline_hours, has_copies))

    return fleet.map(parsed, partition_and_apply)


def _partition_by_meter(
    parsed: DataFrame, size: int, baseline_hours: int, has_copies: bool
) -> Series:
    """Build one slice per meter, with empty context columns. Deduplication and the windows share one sort."""
    dedup_window = Window.partitionBy("meter_id").orderBy(
        "block", "second", *dedup_order()
    )
    is_duplicate = (
        lag("second").over(dedup_window).eqNullSafe(col("second"))
        if has_copies
        else lit(False)
    )
    rows = (
        spread(parsed, size, "meter_id")
        .withColumn("second", epoch_seconds(col("timestamp")))
        .withColumn("block", _block_index(baseline_hours))
        .withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .withColumns(
            {
                "hour_of_week": hour_of_week(col("second")),
                **dict.fromkeys(["carried_kwh", "next_hour"], lit(None)),
                **dict.fromkeys(
                    ["zeros_before", "zeros_after", "between_sum", "between_rows"],
                    lit(0),
                ),
            }
        )
    )
    return Series(rows, slice_keys=("meter_id",), lane_keys=("meter_id",), size=size)


def _partition_by_hour(
    parsed: DataFrame, size: int, baseline_hours: int, has_copies: bool
) -> Series:
    """Build one slice per meter and clock hour. Hours a multiple of ``baseline_hours`` apart share a lane."""
    second = col("second")
    rows = (
        (deduplicate_readings(parsed) if has_copies else parsed)
        .withColumn("second", epoch_seconds(col("timestamp")))
        .withColumn("hour", epoch_hour(second))
        .transform(spread, size, "meter_id", "hour")
    )
    rows = rows.join(
        _compute_hour_context(_summarize_hours(rows), baseline_hours),
        ["meter_id", "hour"],
        "left",
    )
    rows = rows.withColumns(
        {
            "hour_of_week": hour_of_week(second),
            "lane": pmod("hour", baseline_hours),
            "block": _block_index(baseline_hours),
        }
    )
    # A one-week baseline has the same partitioning as the weekly pattern, so the two share a shuffle.
    lane_key = "hour_of_week" if baseline_hours == HOURS_PER_WEEK else "lane"
    return Series(
        rows,
        slice_keys=("meter_id", "hour"),
        lane_keys=("meter_id", lane_key),
        size=size,
    )


def _block_index(baseline_hours: int) -> Column:
    return floor(col("second") / (baseline_hours * SECONDS_PER_HOUR))


def _summarize_hours(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per meter and hour, forward-filling only from values within the same hour."""
    hour_window = Window.partitionBy("meter_id", "hour").orderBy("second")
    nonzero_position = when(col("filled") > 0, col("position"))
    return (
        rows.withColumns(
            {
                "filled": last_valid_value(hour_window),
                "position": row_number().over(hour_window),
            }
        )
        .groupBy("meter_id", "hour")
        .agg(
            count("*").alias("size"),
            count_if(isnull("filled")).alias("unfilled"),
            coalesce(F.sum(col("filled") * SUM_SCALE), lit(0.0)).alias("filled_sum"),
            max_by("filled", "second").alias("closing_kwh"),
            F.min(nonzero_position).alias("first_live"),
            F.max(nonzero_position).alias("last_live"),
        )
    )


def _compute_hour_context(hours: DataFrame, baseline_hours: int) -> DataFrame:
    """Compute each hour's context columns from the meter's other hours. A meter has only 8,760 such rows per year."""
    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    between_frame = meter_window.rangeBetween(1 - baseline_hours, -1)
    offset = col("offset")
    size = col("size")
    unfilled = col("unfilled")
    hours = hours.withColumns(
        {
            "carried_kwh": previous_non_null("closing_kwh", meter_window),
            "offset": coalesce(F.sum(size).over(preceding_frame(meter_window)), lit(0)),
            "meter_size": F.sum(size).over(full_partition_frame(meter_window)),
        }
    )

    # Forward-fill an hour's leading invalid readings from earlier hours. Positions become row numbers within the meter.
    leading_kwh = unfilled * coalesce("carried_kwh", lit(0.0))
    hours = hours.withColumns(
        {
            "hour_sum": col("filled_sum")
            + unfilled * (zeroifnull("carried_kwh") * SUM_SCALE),
            "first_live": offset
            + when(leading_kwh > 0, 1).otherwise(col("first_live")),
            "last_live": offset
            + coalesce("last_live", when(leading_kwh > 0, unfilled)),
        }
    )

    previous_nonzero = coalesce(previous_non_null("last_live", meter_window), lit(0))
    next_nonzero = coalesce(
        next_non_null("first_live", meter_window), col("meter_size") + 1
    )
    return hours.select(
        "meter_id",
        "hour",
        "carried_kwh",
        lead("hour").over(meter_window).alias("next_hour"),
        (offset - previous_nonzero).alias("zeros_before"),
        (next_nonzero - offset - size - 1).alias("zeros_after"),
        coalesce(F.sum("hour_sum").over(between_frame), lit(0.0)).alias("between_sum"),
        coalesce(F.sum(size).over(between_frame), lit(0)).alias("between_rows"),
    )
