"""Missing data: gap detection, completeness metrics, gap filling and interpolation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from wattloom.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_DAY,
    EPOCH,
    HOURS_PER_WEEK,
    epoch_seconds,
    epoch_hour,
    add_hours,
    seconds_between,
    timestamp_ntz_literal,
)
from wattloom.functions.frames import next_non_null, previous_non_null
from wattloom.functions.numbers import sum_where
from wattloom.operators.cleaning import is_valid, deduplicate_readings, parse_readings
from wattloom.operators.households import join_households
from wattloom.operators.ranking import top_per_group
from wattloom.sources.scratch import materialize


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return the gaps of whole clock hours between a meter's consecutive readings. Expects readings after imputation."""
    return readings.filter("empty_hours > 0").select(
        "meter_id",
        _start_of_later_hour(lit(1)).alias("gap_start"),
        _start_of_later_hour(col("empty_hours") + 1).alias("gap_end"),
        col("empty_hours").alias("missing_hours"),
        "household_id",
    )


def fill_hourly_gaps(
    readings: DataFrame, max_gap_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forward-fill gaps by adding a copy of the previous reading at the start of each missing hour.

    Expects readings after imputation. Added rows are marked invalid and flagged with ``is_added``.
    Gaps longer than ``max_gap_hours`` are left entirely unfilled.
    """
    hours_to_fill = when(
        col("empty_hours") <= max_gap_hours, col("empty_hours")
    ).otherwise(0)
    is_added = col("step") > 0
    return (
        readings.withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .withColumns(
            {
                "timestamp": when(
                    is_added, _start_of_later_hour(col("step"))
                ).otherwise(col("timestamp")),
                "units_consumed_raw": when(~is_added, col("units_consumed_raw")),
                "ingestion_time": when(~is_added, col("ingestion_time")),
                "is_imputed": col("is_imputed") | (is_added & col("is_valid")),
                "is_valid": col("is_valid") & ~is_added,
                "is_added": is_added,
            }
        )
        .drop("step", "empty_hours", "hour_of_week")
    )


def summarize_filled_days(filled: DataFrame) -> DataFrame:
    """Sum each meter's daily energy after :func:`fill_hourly_gaps`, split into measured, imputed and gap-filled."""
    kwh = col("units_consumed")
    is_added = col("is_added")
    return filled.groupBy("meter_id", to_date("timestamp").alias("date")).agg(
        sum_where(~is_added & ~col("is_imputed"), kwh).alias("measured_kwh"),
        sum_where(~is_added & col("is_imputed"), kwh).alias("imputed_kwh"),
        sum_where(is_added, kwh).alias("added_kwh"),
        count_if(is_added).alias("added_hours"),
        F.sum(kwh).alias("total_kwh"),
    )


def _start_of_later_hour(offset_hours: Column) -> Column:
    return add_hours(
        timestamp_ntz_literal(EPOCH),
        epoch_hour(epoch_seconds(col("timestamp"))) + offset_hours,
    )


def interpolate_invalid(readings: DataFrame) -> DataFrame:
    """Interpolate each invalid reading from the meter's previous and next valid readings.

    ``method`` is LINEAR if both exist, PREVIOUS or NEXT if only one does, and NONE otherwise. Neighbours are
    looked up within the same day first, falling back to the first and last valid readings of other days.
    """
    timestamp = col("timestamp")
    point = struct(
        epoch_seconds(timestamp).alias("second"), col("units_consumed_raw").alias("kwh")
    )
    intraday_window = Window.partitionBy("meter_id", "date").orderBy(timestamp)
    points = materialize(
        readings.select(
            "meter_id", timestamp, when(col("is_valid"), point).alias("point")
        )
        .withColumn("date", to_date(timestamp))
        .withColumns(
            {
                "before": previous_non_null("point", intraday_window),
                "after": next_non_null("point", intraday_window),
            }
        )
        .filter("point IS NULL OR before IS NULL OR after IS NULL")
    )

    date_window = Window.partitionBy("meter_id").orderBy("date")
    day_boundaries = (
        points.groupBy("meter_id", "date")
        .agg(F.min("point").alias("opening"), F.max("point").alias("closing"))
        .withColumns(
            {
                "before_day": previous_non_null("closing", date_window),
                "after_day": next_non_null("opening", date_window),
            }
        )
    )

    prev_point = coalesce("before", "before_day")
    next_point = coalesce("after", "after_day")
    age_seconds = epoch_seconds(timestamp) - prev_point.second
    linear_kwh = prev_point.kwh + (next_point.kwh - prev_point.kwh) * (
        age_seconds / (next_point.second - prev_point.second)
    )
    method = (
        when(linear_kwh.isNotNull(), "LINEAR")
        .when(prev_point.isNotNull(), "PREVIOUS")
        .when(next_point.isNotNull(), "NEXT")
    )
    invalid_readings = points.filter("point IS NULL")
    return invalid_readings.join(day_boundaries, ["meter_id", "date"], "left").select(
        "meter_id",
        timestamp,
        coalesce(prev_point.kwh, lit(0.0)).alias("forward_filled_kwh"),
        coalesce(linear_kwh, prev_point.kwh, next_point.kwh).alias("estimated_kwh"),
        method.otherwise("NONE").alias("method"),
        age_seconds.alias("fill_age_seconds"),
    )


def compute_completeness(
    bronze: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count hours with readings per meter and date, from the meter's first reading in the period through ``end_date``.

    Each day's hours are aggregated into a bitmask, and each day with readings is exploded to cover the missing
    dates that follow it, which avoids both a distinct count and a calendar join.
    """
    hour_bit = expr("shiftleft(1, hour(timestamp))")
    # Well-formed timestamps sort lexicographically, so this filter can be pushed down to the scan.
    period_rows = bronze.filter(
        col("timestamp").between(f"{start_date} 00:00:00", f"{end_date} 23:59:59")
    )
    daily_counts = (
        deduplicate_readings(parse_readings(period_rows))
        .groupBy("meter_id", to_date("timestamp").alias("read_on"))
        .agg(
            count("*").alias("readings"),
            bit_count(bit_or(hour_bit)).alias("hours_received"),
            bit_count(bit_or(when(is_valid(), hour_bit).otherwise(0))).alias(
                "hours_valid"
            ),
        )
    )
    next_reading_date = lead("read_on").over(
        Window.partitionBy("meter_id").orderBy("read_on")
    )
    has_readings = col("date") == col("read_on")
    count_columns = ["readings", "hours_received", "hours_valid"]
    return (
        daily_counts.withColumn(
            "until", coalesce(date_sub(next_reading_date, 1), lit(end_date))
        )
        .withColumn("date", explode(sequence(unix_date("read_on"), unix_date("until"))))
        .withColumn("date", date_from_unix_date("date"))
        .select(
            "meter_id",
            "date",
            *(
                when(has_readings, col(name)).otherwise(0).alias(name)
                for name in count_columns
            ),
        )
        .withColumn("completeness", col("hours_valid") / HOURS_PER_DAY)
    )


def find_silent_meters(
    bronze: DataFrame, households: DataFrame, max_silence_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return meters whose latest reading is more than ``max_silence_seconds`` older than the latest ingestion time.

    Readings timestamped after their ingestion time indicate a faulty meter clock and are ignored.
    """
    latest_ingestion_time = bronze.agg(F.max("_ingestion_time")).scalar()
    last_readings = (
        parse_readings(bronze)
        .filter(col("timestamp") <= col("ingestion_time"))
        .groupBy("meter_id", "household_id")
        .agg(F.max("timestamp").alias("last_reading"))
    )
    silent_meters = (
        top_per_group(
            last_readings, ["meter_id"], [desc("last_reading"), asc("household_id")], 1
        )
        .withColumn(
            "silent_seconds",
            seconds_between(col("last_reading"), latest_ingestion_time),
        )
        .filter(col("silent_seconds") > max_silence_seconds)
    )
    enriched = join_households(silent_meters, households, spread_by=None)
    return enriched.select(
        "meter_id", "household_id", "city", "last_reading", "silent_seconds"
    )
