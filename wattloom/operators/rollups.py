"""Hourly, daily and monthly consumption aggregates: all Gold tables except the alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    hour,
    max_by,
    struct,
    to_date,
    window,
)

from wattloom import schemas
from wattloom.functions.clock import HOURS_PER_DAY, SECONDS_PER_HOUR, format_month
from wattloom.functions.frames import full_partition_frame
from wattloom.functions.numbers import round_half_up
from wattloom.functions.vectors import aggregate_by_hour
from wattloom.operators.anomalies import flag_count
from wattloom.settings import UTC_OFFSET

TREND_ATTRIBUTES = ("city", "house_type")


def hourly_consumption(
    readings: DataFrame, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Compute the average, minimum, maximum and total consumption per meter and hour.

    Windows are aligned to UTC hours, so at UTC+05:30 they start at minute 30 local time.
    Pass an offset of zero to align them to local wall-clock hours.
    """
    offset_seconds = int(utc_offset.total_seconds()) % SECONDS_PER_HOUR
    hour_window = window("timestamp", "1 hour", startTime=f"{offset_seconds} seconds")
    return readings.groupBy("meter_id", hour_window.start.alias("hour_start")).agg(
        avg("units_consumed").alias("avg_kwh"),
        F.min("units_consumed").alias("min_kwh"),
        F.max("units_consumed").alias("max_kwh"),
        F.sum("units_consumed").alias("sum_kwh"),
    )


def meter_days(flagged: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate to one row per meter, date and household, the base for the daily, monthly and trend tables.

    ``peak_hour`` is the hour of the meter's largest reading on that date across all its households; ties
    go to the earliest hour. ``attributes`` lists household columns to include in the output.
    """
    daily = (
        flagged.withColumn("hour", hour("timestamp"))
        .groupBy(
            "meter_id", to_date("timestamp").alias("date"), "household_id", *attributes
        )
        .agg(
            F.sum("units_consumed").alias("total_kwh_daily"),
            avg("units_consumed").alias("avg_hourly_kwh"),
            F.sum(flag_count()).alias("anomaly_count"),
            F.max("timestamp").alias("last_reading"),
            aggregate_by_hour("max", "units_consumed").alias("hourly_peaks"),
        )
    )
    peak_kwh = array_max("hourly_peaks")
    peak = struct(
        -peak_kwh,
        (array_position("hourly_peaks", peak_kwh) - 1).cast("int").alias("hour"),
    )
    daily_peak = F.min(peak).over(Window.partitionBy("meter_id", "date"))
    return daily.withColumn("peak_hour", daily_peak.hour).drop("hourly_peaks")


def daily_consumption(days: DataFrame) -> DataFrame:
    """Build the daily table from :func:`meter_days`. A reading with two flags counts as two anomalies."""
    return days.select(*schemas.column_names(schemas.DAILY))


def monthly_consumption(daily: DataFrame) -> DataFrame:
    """Compute totals and the anomaly rate per household and month. Two meters on one date count as two days."""
    monthly = daily.groupBy(
        "household_id", format_month(col("date")).alias("month")
    ).agg(
        F.sum("total_kwh_daily").alias("total_kwh_monthly"),
        avg("total_kwh_daily").alias("avg_daily_kwh"),
        F.sum("anomaly_count").alias("total_anomalies"),
        count("*").alias("days_recorded"),
    )
    return monthly.withColumn(
        "anomaly_rate", anomaly_rate(col("total_anomalies"), col("days_recorded"))
    )


def anomaly_rate(anomaly_count: Column, days: Column) -> Column:
    """Return anomalies per hour, to four decimal places. Can exceed 1 for meters that report more often than hourly."""
    return round_half_up(anomaly_count / (days * HOURS_PER_DAY), 4)


def consumption_trends(days: DataFrame, window_size: int = 7) -> DataFrame:
    """Return daily rows with a moving average over the last ``window_size`` rows, for dashboards.

    ``days`` is the output of :func:`meter_days` with :data:`TREND_ATTRIBUTES`. All rows of a meter get the
    city and house type of its latest reading.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("date", "household_id")
    moving_average = avg("total_kwh_daily").over(
        meter_window.rowsBetween(1 - window_size, 0)
    )
    return days.select(
        "meter_id",
        *(
            max_by(name, "last_reading")
            .over(full_partition_frame(meter_window))
            .alias(name)
            for name in TREND_ATTRIBUTES
        ),
        "date",
        round_half_up(col("total_kwh_daily"), 3).alias("total_kwh_daily"),
        round_half_up(col("avg_hourly_kwh"), 3).alias("avg_hourly_kwh"),
        "peak_hour",
        round_half_up(moving_average, 3).alias("sma_7day"),
        "anomaly_count",
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Compute ``total_kwh`` per meter and date across all households. Dates without readings have no row."""
    return readings.groupBy("meter_id", to_date("timestamp").alias("date")).agg(
        F.sum("units_consumed").alias("total_kwh")
    )


def select_daily_totals(daily: DataFrame) -> DataFrame:
    """Compute :func:`daily_totals` from the daily table instead of the readings."""
    return daily.groupBy("meter_id", "date").agg(
        F.sum("total_kwh_daily").alias("total_kwh")
    )
