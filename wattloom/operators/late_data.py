"""Find the meters affected by late-arriving data and classify the merge action for each reading."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnull, lit, when

from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.operators.cleaning import READING_KEY, parse_readings
from wattloom.operators.skew import fits_broadcast, salted_join

APPLIED_ACTIONS = ("INSERT", "UPDATE")

# Minimum broadcast threshold for key lists, since the alternative is to shuffle an entire stored table.
KEY_BROADCAST_BYTES = 10 << 20


def find_affected_meters(batch: DataFrame) -> DataFrame:
    """Return the distinct meters that have a parseable row in a batch of Bronze rows.

    One late reading affects later forward fills, a week of rolling means, its zero run and the same hour of
    the week in all other weeks, so a meter is the smallest unit that can be recomputed exactly.
    """
    return parse_readings(batch).select("meter_id").distinct()


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join stored rows to meter or household keys. Above the broadcast threshold, keys are salted by row count."""
    return _join_on_keys(rows, keys, "left_semi")


def all_but(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join stored rows to ``keys``, returning the complement of :func:`only`."""
    return _join_on_keys(rows, keys, "left_anti")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    if fits_broadcast(keys, KEY_BROADCAST_BYTES):
        return rows.join(broadcast(keys), keys.columns, how)
    key_counts = (
        rows.groupBy(keys.columns)
        .agg(count("*").alias("size"))
        .join(keys, keys.columns, "left_semi")
    )
    return salted_join(rows, key_counts, keys.columns, how)


def classify_merge_actions(
    target: DataFrame, source: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Label each source reading with its merge ``action`` and the values before and after the merge.

    Both inputs must have one parsed reading per key. A reading with an event time before the watermark is TOO_LATE.
    Otherwise it is an INSERT if its key is new, an UPDATE if it was ingested after the target row, else STALE.
    """
    existing = target.select(
        *READING_KEY,
        col("units_consumed_raw").alias("units_before"),
        col("ingestion_time").alias("stored_at")
    )
    is_too_late = (
        lit(False)
        if watermark is None
        else col("timestamp") < timestamp_ntz_literal(watermark)
    )
    action = (
        when(is_too_late, "TOO_LATE")
        .when(isnull("stored_at"), "INSERT")
        .when(col("ingestion_time") > col("stored_at"), "UPDATE")
        .otherwise("STALE")
    )
    units_after = when(
        action.isin(*APPLIED_ACTIONS), col("units_consumed_raw")
    ).otherwise(col("units_before"))
    classified = source.join(existing, READING_KEY, "left").withColumns(
        {"action": action, "units_after": units_after}
    )
    return classified.drop("stored_at")
