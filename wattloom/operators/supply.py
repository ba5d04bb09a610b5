"""Detect area-wide outages and infer which meters share a supply line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    when,
)

from wattloom.functions.clock import clock_hour, epoch_seconds, epoch_hour, add_hours
from wattloom.operators.graphs import connected_components, link_by_two_shared_tags
from wattloom.operators.households import join_households
from wattloom.operators.skew import lookup_join, with_group_totals
from wattloom.sources.scratch import materialize


def flag_outage_hours(silver: DataFrame) -> DataFrame:
    """Flag whether the meter was in an outage, for each meter, non-null city and clock hour with a reading."""
    return (
        silver.filter(isnotnull("city"))
        .groupBy("meter_id", "city", clock_hour(col("timestamp")).alias("hour"))
        .agg(bool_or("is_zero_extended").alias("is_dark"))
    )


def find_area_outages(
    meter_hours: DataFrame, min_outage_meters: int = 2, min_outage_pct: int = 20
) -> DataFrame:
    """Find runs of consecutive hours in which enough of a city's reporting meters are in an outage.

    ``meter_hours`` is the output of :func:`flag_outage_hours`.
    """
    # Only meters in an outage need their IDs. The rest are aggregated into one count per city and hour.
    outage_meter_id = when(col("is_dark"), col("meter_id")).alias("meter_id")
    counts = materialize(meter_hours.groupBy("city", "hour", outage_meter_id).count())
    outage_meters = col("dark")
    affected_hours = (
        counts.groupBy("city", "hour")
        .agg(F.sum("count").alias("reporting"), count("meter_id").alias("dark"))
        .filter(
            (outage_meters >= min_outage_meters)
            & (outage_meters * 100 >= col("reporting") * min_outage_pct)
        )
    )

    # Gaps and islands: subtracting the row number from each hour gives consecutive hours the same group key.
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("hour"))
    islands = affected_hours.withColumn("stretch", add_hours(col("hour"), -row_number))
    return (
        lookup_join(
            counts.filter(isnotnull("meter_id")),
            islands,
            ["city", "hour"],
            "inner",
            spread_by="meter_id",
        )
        .groupBy("city", "stretch")
        .agg(
            F.min("hour").alias("outage_start"),
            add_hours(F.max("hour"), 1).alias("outage_end"),
            count_distinct("hour").alias("hours"),
            F.max(outage_meters).alias("peak_dark_meters"),
            count_distinct("meter_id").alias("meters_affected"),
        )
        .drop("stretch")
    )


def infer_supply_groups(outages: DataFrame, households: DataFrame) -> DataFrame:
    """Group meters that probably share a supply line, using the smallest meter ID as the group ID.

    Two meters are linked if at least two of their outages started and ended in the same clock hours in
    the same city. Each group is a connected component of the resulting graph.
    """
    boundary_hours = (
        epoch_hour(epoch_seconds(col(name))).alias(name)
        for name in ("outage_start", "outage_end")
    )
    signature = struct("city", *boundary_hours)
    tagged = (
        join_households(outages, households, spread_by="outage_start")
        .filter(isnotnull("city"))
        .select(col("meter_id").alias("item"), signature.alias("tag"))
    )
    members = connected_components(link_by_two_shared_tags(tagged)).toDF(
        "meter_id", "group_id"
    )
    return with_group_totals(members, ["group_id"], "meter_id", "group_size").select(
        *members.columns, "group_size"
    )
