"""Data quality audits for ingested readings: rejected rows, duplicates, late arrivals and load reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from wattloom.functions.clock import SECONDS_PER_HOUR, seconds_between
from wattloom.functions.numbers import sum_where
from wattloom.functions.parsing import (
    field_count,
    is_null_or_empty,
    parse_number,
    parse_time,
)
from wattloom.operators.anomalies import FLAG_COLUMNS
from wattloom.operators.cleaning import (
    READING_KEY,
    has_ids,
    is_valid,
    deduplicate_readings,
    parse_readings,
)
from wattloom.operators.skew import lookup_join
from wattloom.settings import ALLOWED_LATENESS_SECONDS
from wattloom.sources.scratch import materialize

CANDIDATE_WATERMARK_HOURS = (6, 12, 24, 48, 72, 168, 336)


def find_rejected_readings(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops or marks invalid, each with the first matching rejection reason."""
    units = col("units_consumed")
    drop_rules = {
        "BAD_TIMESTAMP": parse_time(col("timestamp")).isNull(),
        "MISSING_METER": is_null_or_empty(col("meter_id")),
        "MISSING_HOUSEHOLD": is_null_or_empty(col("household_id")),
    }
    invalid_rules = {
        "MISSING_VALUE": is_null_or_empty(units),
        "NOT_A_NUMBER": parse_number(units).isNull(),
        "NEGATIVE_VALUE": units.try_cast("double") < 0,
    }
    reason = coalesce(
        *(
            when(condition, name)
            for name, condition in (drop_rules | invalid_rules).items()
        )
    )
    return (
        bronze.select(
            "meter_id",
            "household_id",
            col("timestamp").alias("reading_time"),
            units,
            col("_ingestion_time").alias("ingestion_time"),
            col("_source_file").alias("source_file"),
            reason.alias("reason"),
        )
        .filter(isnotnull("reason"))
        .withColumn("is_dropped", col("reason").isin(*drop_rules))
    )


def with_header(lines: DataFrame) -> DataFrame:
    """Add each file's first non-blank line as ``header_no`` and ``header``. Blank files are dropped."""
    headers = (
        lines.filter(trim("line_text") != "")
        .groupBy("source_file")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header"),
        )
    )
    return lookup_join(
        lines, materialize(headers), ["source_file"], "inner", spread_by="line_no"
    )


def find_malformed_lines(lines: DataFrame, expected_fields: int = 4) -> DataFrame:
    """Return data lines that repeat their file's header or that ingestion would silently pad or truncate."""
    text = col("line_text")
    num_fields = col("field_count")
    problem = (
        when(text == col("header"), "REPEATED_HEADER")
        .when(num_fields < expected_fields, "TOO_FEW_FIELDS")
        .otherwise("TOO_MANY_FIELDS")
    )
    return (
        with_header(lines)
        .filter((col("line_no") > col("header_no")) & (trim(text) != ""))
        .withColumn("field_count", field_count(text))
        .filter((text == col("header")) | (num_fields != expected_fields))
        .select("source_file", "line_no", problem.alias("problem"), num_fields, text)
    )


def quality_counts() -> list[Column]:
    """Return aggregate expressions that count invalid, imputed and flagged Silver readings."""
    return [
        count_if(~col("is_valid")).alias("invalid_rows"),
        count_if("is_imputed").alias("imputed_rows"),
        *(
            count_if(flag).alias(f"{name.lower()}_rows")
            for name, flag in FLAG_COLUMNS.items()
        ),
    ]


def summarize_quality(flagged: DataFrame) -> DataFrame:
    """Return a single row with the total, invalid, imputed and flagged reading counts."""
    return flagged.agg(count("*").alias("total_rows"), *quality_counts())


def reconcile_loads(bronze: DataFrame) -> DataFrame:
    """Count received, dropped, superseded and kept rows per ingestion date."""
    is_usable = has_ids() & parse_time(col("timestamp")).isNotNull()
    received_counts = bronze.groupBy(
        col("_ingestion_date").alias("ingestion_date")
    ).agg(count("*").alias("received"), count_if(is_usable).alias("usable"))
    deduplicated_counts = (
        deduplicate_readings(parse_readings(bronze))
        .groupBy(to_date("ingestion_time").alias("ingestion_date"))
        .agg(
            count("*").alias("kept"),
            count_if(~is_valid()).alias("invalid"),
            sum_where(is_valid(), col("units_consumed_raw")).alias("valid_kwh"),
        )
    )
    daily_counts = received_counts.join(
        deduplicated_counts, "ingestion_date", "left"
    ).fillna(0)
    return daily_counts.select(
        "ingestion_date",
        col("received").alias("received_rows"),
        (col("received") - col("usable")).alias("dropped_rows"),
        (col("usable") - col("kept")).alias("superseded_rows"),
        col("kept").alias("kept_rows"),
        col("invalid").alias("kept_invalid_rows"),
        col("valid_kwh").alias("kept_valid_kwh"),
    )


def summarize_duplicates(parsed: DataFrame) -> DataFrame:
    """Return one row per duplicated reading, showing how its values differ and which one deduplication keeps.

    The input is scanned once, and duplicates with equal values are aggregated before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    value = col("units_consumed_raw")
    value_counts = parsed.groupBy(*READING_KEY, value).agg(
        count("*").alias("copies"),
        F.min("ingestion_time").alias("first_ingested"),
        F.max("ingestion_time").alias("last_ingested"),
    )
    latest_value = F.max(struct("last_ingested", value)).units_consumed_raw
    has_valid_value, is_latest_valid = (
        (kwh >= 0).eqNullSafe(True) for kwh in (F.max(value), latest_value)
    )
    reading_stats = value_counts.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_units"),
        F.max(value).alias("max_units"),
        latest_value.alias("kept_units"),
        (has_valid_value & ~is_latest_valid).alias("valid_copy_lost"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return reading_stats.filter("copies > 1")


def lateness_seconds() -> Column:
    """Return the seconds from a parsed reading's event time to its ingestion time; negative if it is future-dated."""
    return seconds_between(col("timestamp"), col("ingestion_time"))


def compute_lateness(
    parsed: DataFrame, allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Compute the ingestion delay of every parsed row, including duplicates, and flag late arrivals."""
    delays = parsed.select(
        "meter_id",
        "household_id",
        "timestamp",
        "ingestion_time",
        "source_file",
        lateness_seconds().alias("lateness_seconds"),
    )
    return delays.withColumn(
        "is_late", col("lateness_seconds") > allowed_lateness_seconds
    )


def compute_watermark_losses(
    delays: DataFrame, watermark_hours: Sequence[int] = CANDIDATE_WATERMARK_HOURS
) -> DataFrame:
    """For each candidate watermark, count the late readings a stream would drop and the meters affected."""
    column_names = {hours: f"over_{hours}_hours" for hours in watermark_hours}
    meter_counts = delays.groupBy("meter_id").agg(
        count("*").alias("readings"),
        *(
            count_if(col("lateness_seconds") > hours * SECONDS_PER_HOUR).alias(name)
            for hours, name in column_names.items()
        ),
    )
    losses = (
        struct(
            lit(hours).alias("allowed_hours"),
            zeroifnull(F.sum(name)).alias("refused_readings"),
            try_divide(F.sum(name), F.sum("readings")).alias("refused_share"),
            count_if(col(name) > 0).alias("meters_affected"),
        )
        for hours, name in column_names.items()
    )
    return meter_counts.agg(array(*losses).alias("losses")).select(inline("losses"))
