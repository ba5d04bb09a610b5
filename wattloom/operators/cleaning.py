"""Parse raw Bronze rows into typed readings and deduplicate them by meter and timestamp."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    expr,
    last,
    row_number,
    when,
)

from wattloom.functions.frames import cumulative_frame
from wattloom.functions.parsing import TIMESTAMP_PATTERN, parse_number

READING_KEY = ["meter_id", "timestamp"]


def has_ids() -> Column:
    """Return true if both ``meter_id`` and ``household_id`` are non-empty."""
    return expr("meter_id <> '' AND household_id <> ''")


def parse_readings(bronze: DataFrame) -> DataFrame:
    """Cast Bronze rows to typed readings, dropping those without a meter ID, household ID or well-formed timestamp.

    Rows whose value is not a finite number are kept with a null ``units_consumed_raw``.
    """
    timestamp = col("timestamp")
    # Filtering on the timestamp format before the cast keeps Spark from evaluating the regex twice.
    well_formed = bronze.filter(has_ids() & timestamp.rlike(TIMESTAMP_PATTERN))
    return well_formed.select(
        "meter_id",
        "household_id",
        timestamp.try_cast("timestamp_ntz").alias("timestamp"),
        parse_number(col("units_consumed")).alias("units_consumed_raw"),
        col("_ingestion_time").alias("ingestion_time"),
        col("_source_file").alias("source_file"),
    ).filter(timestamp.isNotNull())


def dedup_order() -> list[Column]:
    """Return the sort order for duplicates: latest ingestion time, then largest value, then smallest household ID."""
    return [
        desc("ingestion_time"),
        desc_nulls_last("units_consumed_raw"),
        asc("household_id"),
    ]


def deduplicate_readings(parsed: DataFrame) -> DataFrame:
    """Keep the first row per meter and timestamp by :func:`dedup_order`, even if its value is invalid.

    Spark drops lower-ranked duplicates within each input partition before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    row_num = row_number().over(
        Window.partitionBy(*READING_KEY).orderBy(*dedup_order())
    )
    return parsed.withColumn("place", row_num).filter("place = 1").drop("place")


def is_valid() -> Column:
    """Return true if a reading has a non-negative value. The result is never null."""
    return expr("coalesce(units_consumed_raw >= 0, false)")


def last_valid_value(time_window: WindowSpec) -> Column:
    """Return the latest valid value at or before each reading (a forward fill with no lookback limit)."""
    valid_value = when(is_valid(), col("units_consumed_raw"))
    return last(valid_value, ignorenulls=True).over(cumulative_frame(time_window))
