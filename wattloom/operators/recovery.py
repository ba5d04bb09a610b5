"""Repair quarantined readings whose errors can be corrected unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from wattloom.functions.parsing import empty_to_null, parse_number, parse_time
from wattloom.operators.as_of import as_of_join
from wattloom.operators.cleaning import READING_KEY, is_valid, deduplicate_readings
from wattloom.operators.late_data import only
from wattloom.operators.skew import salted_join
from wattloom.sources.scratch import materialize

ISO_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d)T"
DAY_FIRST_TIME_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"


def repair_timestamp(text: Column) -> Column:
    """Parse a timestamp in the standard format, with an ISO ``T`` separator, or as ``dd/MM/yyyy HH:mm``."""
    return parse_time(
        regexp_replace(
            regexp_replace(text, ISO_TIME_PATTERN, "$1 "),
            DAY_FIRST_TIME_PATTERN,
            "$3-$2-$1 $4:00",
        )
    )


def repair_number(text: Column) -> Column:
    """Parse a finite number from a string that may have a ``kWh`` suffix or a decimal comma."""
    return parse_number(
        replace(regexp_replace(text, r" kWh\z", ""), lit(","), lit("."))
    )


def recover_readings(quarantine: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the quarantined rows that have a timestamp, a household and a valid value after repair.

    A missing household is filled from the meter's latest reading at or before the timestamp. ``silver_state`` indicates
    whether the Silver reading for that timestamp is ABSENT, VALID or INVALID. Rows are recovered independently.

    Args:
        quarantine: Output of :func:`~wattloom.operators.audit.find_rejected_readings`.
        parsed: The parsed readings that Silver is built from.
    """
    repaired = materialize(
        quarantine.select(
            "meter_id",
            empty_to_null(col("household_id")).alias("household_id"),
            repair_timestamp(col("reading_time")).alias("timestamp"),
            repair_number(col("units_consumed")).alias("units_consumed"),
            "ingestion_time",
            "source_file",
        ).filter("meter_id <> '' AND timestamp IS NOT NULL AND units_consumed >= 0")
    )
    key_counts = repaired.groupBy(*READING_KEY).agg(count("*").alias("size"))
    latest = struct("timestamp", "household_id", is_valid().alias("is_valid"))
    history = deduplicate_readings(
        only(parsed, materialize(key_counts.select("meter_id").distinct()))
    ).withColumn("latest", latest)
    is_in_silver = col("latest.timestamp") == col("timestamp")
    state = (
        when(is_in_silver & col("latest.is_valid"), "VALID")
        .when(is_in_silver, "INVALID")
        .otherwise("ABSENT")
    )
    return (
        salted_join(
            repaired,
            materialize(as_of_join(key_counts, history, "meter_id", "latest")),
            READING_KEY,
        )
        .withColumn("household_id", coalesce("household_id", "latest.household_id"))
        .filter("household_id IS NOT NULL")
        .select(*repaired.columns, state.alias("silver_state"))
    )


def recovered_to_arrivals(recovered: DataFrame) -> DataFrame:
    """Convert recovered readings to the arrivals schema so they can be loaded like any late-arriving batch."""
    return recovered.select(
        "meter_id",
        "household_id",
        col("timestamp").cast("string").alias("reading_time"),
        col("units_consumed").cast("string"),
        "ingestion_time",
        "source_file",
    )
