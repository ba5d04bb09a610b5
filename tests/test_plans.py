"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.awkward_data import HOT_METER_ROWS
from wattloom.operators.cleaning import parse_readings
from wattloom.operators.rollups import TREND_ATTRIBUTES, consumption_trends, meter_days
from wattloom.operators.series import HOT_METER_ROWS_SETTING
from wattloom.operators.silver import (
    build_flagged_readings,
    imputed_readings,
    build_silver_by_meter,
    build_silver_readings,
)
from wattloom.operators.skew import salted_join
from wattloom.plans.silver import SilverTable
from wattloom.queries import quality
from wattloom.settings import STANDARD_RULES
from wattloom.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_regular_meters_are_shuffled_once_from_raw_readings_to_trends(
    spark, awkward_dir, plan_of
):
    dataset = Dataset(spark, awkward_dir)
    silver_df = build_silver_readings(dataset.readings(), dataset.households())
    plan = plan_of(consumption_trends(meter_days(silver_df, TREND_ATTRIBUTES)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_imputation_sorts_once_and_prunes_source_file_column(
    spark, awkward_dir, plan_of
):
    plan = plan_of(imputed_readings(Dataset(spark, awkward_dir).readings()))
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "source_file" not in plan
    assert "PushedFilters: [IsNotNull(meter_id)" in plan


def test_hot_meter_is_deduplicated_before_shuffle_and_spread_across_partitions(
    spark, awkward_dir, plan_of
):
    session = spark.newSession()
    session.conf.set(HOT_METER_ROWS_SETTING, HOT_METER_ROWS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    gateway_df = build_flagged_readings(
        Dataset(session, awkward_dir).readings().filter("meter_id = 'gateway'")
    )
    assert "row_number(), 1, Partial" in plan_of(gateway_df)
    partition_sizes = [
        row["count"]
        for row in gateway_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_households_are_not_broadcast_above_threshold(spark, awkward_dir, plan_of):
    dataset = Dataset(spark.newSession(), awkward_dir)
    dataset.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    assert "Broadcast" not in plan_of(
        build_silver_readings(dataset.readings(), dataset.households())
    )


@pytest.fixture
def large_fleet(spark, awkward_dir):
    """Return the edge-case dataset in a session that simulates a large fleet: a hot gateway meter and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_METER_ROWS_SETTING, HOT_METER_ROWS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return Dataset(session, awkward_dir)


def count_scans_and_shuffles(plan: str) -> tuple[int, int]:
    return plan.count("FileScan"), plan.count("Exchange hashpartitioning")


def test_fill_missing_hours_adds_no_scan_or_shuffle_to_imputation(large_fleet, plan_of):
    filled_df = quality.fill_missing_hours(large_fleet.spark, large_fleet.folder)
    assert count_scans_and_shuffles(plan_of(filled_df)) == count_scans_and_shuffles(
        plan_of(imputed_readings(large_fleet.readings()))
    )


def test_audits_scan_once_and_completeness_pushes_down_date_filter(
    large_fleet, plan_of
):
    assert count_scans_and_shuffles(
        plan_of(quality.duplicate_conflicts(large_fleet.spark, large_fleet.folder))
    ) == (1, 2)
    plan = plan_of(quality.meter_completeness(large_fleet.spark, large_fleet.folder))
    assert count_scans_and_shuffles(plan) == (
        1,
        3,
    ), "readings are shuffled once, and then their totals by day and by meter"
    assert "GreaterThanOrEqual(reading_time,2023-12-25 00:00:00)" in plan


def test_regular_meter_silver_rows_are_already_partitioned_by_bucket(
    large_fleet, tmp_path
):
    parsed_df = parse_readings(large_fleet.readings())
    table = SilverTable(large_fleet.spark, str(tmp_path))
    silver_df = build_silver_by_meter(
        parsed_df, ["gateway"], large_fleet.households(), STANDARD_RULES
    ).filter("meter_id <> 'gateway'")
    bucket_partition_pairs = (
        silver_df.select(table.partition_values()[0], spark_partition_id())
        .distinct()
        .collect()
    )
    assert (
        len(bucket_partition_pairs)
        == len({bucket for bucket, _ in bucket_partition_pairs})
        > 1
    )


def test_salted_join_spreads_hot_key_and_preserves_row_count(large_fleet):
    session = large_fleet.spark
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    partition_sizes = (
        salted_join(skewed_df, key_counts_df, ["key"], spread_by="id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == 30_000
        and max(count for _, count in partition_sizes) < 3_000
    )
