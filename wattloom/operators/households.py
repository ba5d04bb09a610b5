"""The household dimension: parsing, joins, upserts, version history and validation against readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wattloom.functions.clock import format_month
from wattloom.functions.numbers import exceeds
from wattloom.functions.parsing import empty_to_null, is_null_or_empty, parse_number
from wattloom.operators.as_of import as_of_join
from wattloom.operators.ranking import top_per_group
from wattloom.operators.skew import fits_broadcast, lookup_join

HOUSEHOLD_ATTRIBUTES = ["city", "house_type", "avg_daily_consumption"]

# Minimum broadcast threshold for the dimension, used where the alternative is an extra shuffle of all readings.
DIMENSION_BROADCAST_BYTES = 16 << 20


def parse_households(raw_households: DataFrame) -> DataFrame:
    """Convert empty household attributes to null, and parse declared daily usage as a finite number or null."""
    return raw_households.withColumns(
        {
            "city": empty_to_null(col("city")),
            "house_type": empty_to_null(col("house_type")),
            "avg_daily_consumption": parse_number(col("avg_daily_consumption")),
        }
    )


def join_households(
    df: DataFrame, households: DataFrame, spread_by: str | None = "timestamp"
) -> DataFrame:
    """Left join city, house type and declared daily usage onto ``df``; unmatched households get nulls.

    The dimension grows with the meter fleet, so it is only broadcast while it is small enough. Otherwise the
    join is salted by ``spread_by`` to avoid skew; pass None if each household has only a few rows.
    """
    dimension = households.select("household_id", *HOUSEHOLD_ATTRIBUTES)
    if spread_by is None:
        return df.drop(*HOUSEHOLD_ATTRIBUTES).join(dimension, "household_id", "left")
    return lookup_join(
        df.drop(*HOUSEHOLD_ATTRIBUTES), dimension, ["household_id"], "left", spread_by
    )


def can_broadcast_households(households: DataFrame) -> bool:
    """Return True if broadcasts are enabled and the dimension fits the session threshold or :data:`DIMENSION_BROADCAST_BYTES`."""
    return fits_broadcast(
        households.select("household_id", *HOUSEHOLD_ATTRIBUTES),
        DIMENSION_BROADCAST_BYTES,
    )


def broadcast_join_households(df: DataFrame, households: DataFrame) -> DataFrame:
    """Like :func:`join_households`, but broadcast to avoid a shuffle. Check :func:`can_broadcast_households` first."""
    dimension = households.select("household_id", *HOUSEHOLD_ATTRIBUTES)
    return df.drop(*HOUSEHOLD_ATTRIBUTES).join(
        broadcast(dimension), "household_id", "left"
    )


def compute_household_upserts(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the records to upsert into the dimension from an update feed, marked INSERTED or UPDATED.

    Each household's latest update replaces all attributes, with ties broken by highest ``update_id``. It is skipped
    if the dimension already holds that update or a later one. A household first created by an update stays
    INSERTED, so the result does not depend on the order in which feeds are merged.
    """
    valid_updates = updates.filter(~is_null_or_empty(col("household_id")))
    latest_updates = top_per_group(
        valid_updates, ["household_id"], [desc("updated_at"), desc("update_id")], 1
    )
    version = struct("updated_at", "update_id")
    stored_versions = dimension.select(
        "household_id", version.alias("stored_version"), "action"
    )
    is_new = isnull("stored_version")
    return (
        parse_households(latest_updates)
        .join(stored_versions, "household_id", "left")
        .filter(is_new | (version > col("stored_version")))
        .select(
            "household_id",
            *HOUSEHOLD_ATTRIBUTES,
            when(is_new | (col("action") == "INSERTED"), "INSERTED")
            .otherwise("UPDATED")
            .alias("action"),
            "updated_at",
            "update_id",
        )
    )


def build_household_history(households: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of all households, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The initial version has a null ``valid_from``, and null attributes if the household only appears in ``updates``.
    Updates with the same household and timestamp are deduplicated by keeping the highest ``update_id``.
    """
    valid_updates = updates.filter(~is_null_or_empty(col("household_id")))
    deduplicated = top_per_group(
        valid_updates, ["household_id", "updated_at"], [desc("update_id")], 1
    )
    updated_versions = parse_households(deduplicated).select(
        "household_id", col("updated_at").alias("valid_from"), *HOUSEHOLD_ATTRIBUTES
    )
    initial_versions = households.select("household_id", *HOUSEHOLD_ATTRIBUTES).join(
        valid_updates.select("household_id").distinct(), "household_id", "full"
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("household_id").orderBy("valid_from"))
        .alias("valid_to")
    )
    return updated_versions.unionByName(
        initial_versions, allowMissingColumns=True
    ).select("household_id", "valid_from", valid_to, *HOUSEHOLD_ATTRIBUTES)


def aggregate_usage_by_version(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly reading counts and energy for each version from :func:`build_household_history`.

    Unknown households get a single version with null attributes.
    """
    total_aggs = (
        F.sum("readings").alias("readings"),
        F.sum("total_kwh").alias("total_kwh"),
    )
    usage_by_timestamp = readings.groupBy("household_id", "timestamp").agg(
        count("*").alias("readings"), F.sum("units_consumed").alias("total_kwh")
    )
    version_starts = versions.filter("valid_from IS NOT NULL").withColumn(
        "timestamp", col("valid_from")
    )
    version_key = struct("valid_from").alias("version")
    monthly_groups = as_of_join(
        usage_by_timestamp, version_starts, "household_id", "valid_from"
    ).groupBy(
        "household_id", version_key, format_month(col("timestamp")).alias("month")
    )
    enriched = monthly_groups.agg(*total_aggs).join(
        versions.select("*", version_key), ["household_id", "version"], "left"
    )
    return enriched.select(
        "household_id",
        "valid_from",
        "month",
        "valid_to",
        *HOUSEHOLD_ATTRIBUTES,
        "readings",
        "total_kwh",
    )


def find_household_issues(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Return one row per household and issue: missing from the dimension, no readings, or a missing or invalid attribute."""
    reading_counts = (
        readings.groupBy("household_id", "meter_id")
        .count()
        .groupBy("household_id")
        .agg(F.sum("count").alias("readings"), count("*").alias("meters"))
    )
    in_dimension = isnotnull("listed")
    issue_rules = {
        "UNKNOWN_HOUSEHOLD": ~in_dimension,
        "NO_READINGS": isnull("readings"),
        "MISSING_CITY": in_dimension & isnull("city"),
        "MISSING_HOUSE_TYPE": in_dimension & isnull("house_type"),
        "BAD_DECLARED_USE": in_dimension & (zeroifnull("avg_daily_consumption") <= 0),
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in issue_rules.items()))
    )
    return reading_counts.join(
        households.withColumn("listed", lit(True)), "household_id", "full"
    ).select(
        "household_id",
        explode(issues).alias("issue"),
        zeroifnull("readings").alias("readings"),
        zeroifnull("meters").alias("meters"),
    )


def compare_declared_to_actual(
    readings: DataFrame,
    households: DataFrame,
    low_ratio: float = 0.5,
    high_ratio: float = 1.5,
) -> DataFrame:
    """Compare each household's declared daily usage with its actual mean over the days that have readings."""
    actual_usage = (
        readings.groupBy("household_id", to_date("timestamp"))
        .agg(F.sum("units_consumed").alias("kwh"))
        .groupBy("household_id")
        .agg(count("*").alias("days"), avg("kwh").alias("actual_kwh"))
    )
    declared_kwh = col("avg_daily_consumption")
    ratio = when(declared_kwh > 0, col("actual_kwh") / declared_kwh)
    status = (
        when(ratio.isNull(), "UNKNOWN")
        .when(exceeds(ratio, high_ratio), "ABOVE")
        .when(exceeds(lit(low_ratio), ratio), "BELOW")
        .otherwise("IN_LINE")
    )
    return households.join(actual_usage, "household_id", "left").select(
        "household_id",
        declared_kwh.alias("declared_kwh"),
        zeroifnull("days").alias("days"),
        "actual_kwh",
        ratio.alias("ratio"),
        status.alias("status"),
    )
