"""Tests that input partitions stay bounded for tasks that sort or aggregate directly from a file scan."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.builders import bronze, households
from tests.comparison import assert_same_rows
from tests.fleets import FLEET_READINGS, TASK_ROWS, max_rows_per_file, with_small_tasks
from wattloom.operators.silver import build_silver_readings
from wattloom.operators.sizing import SPLIT_BYTES_SETTING, small_splits
from wattloom.plans import gold
from wattloom.plans.lake import Lake
from wattloom.plans.silver import build_silver
from wattloom.sources.scratch import materialize


def materialize_small_files(df: DataFrame) -> DataFrame:
    return materialize(df.repartition(len(FLEET_READINGS) // TASK_ROWS))


def max_rows_per_partition(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("limit", [1_000, 1 << 30])
def test_split_size_is_restored_after_exception(spark, limit):
    session = with_small_tasks(spark)
    session.conf.set(SPLIT_BYTES_SETTING, limit)
    with pytest.raises(ConnectionError), small_splits(session), small_splits(session):
        assert int(session.conf.get(SPLIT_BYTES_SETTING)) == min(limit, 6_400)
        raise ConnectionError
    assert int(session.conf.get(SPLIT_BYTES_SETTING)) == limit


def test_daily_aggregation_scans_silver_in_small_partitions(spark, monkeypatch):
    session = with_small_tasks(spark)
    partition_sizes = []
    silver_df = materialize(
        build_silver_readings(bronze(session, FLEET_READINGS), households(session))
    )
    monkeypatch.setattr(
        gold,
        "materialize",
        lambda df: partition_sizes.append(max_rows_per_partition(silver_df))
        or materialize(df),
    )
    assert gold.compute_gold_rows(silver_df)[gold.DAILY].count() == 480
    assert max(partition_sizes) < 3 * TASK_ROWS


def test_initial_load_writes_in_small_partitions(spark, tmp_path):
    table = Lake(with_small_tasks(spark), str(tmp_path)).bronze
    table.start_with(materialize_small_files(bronze(table.spark, FLEET_READINGS)))
    assert max_rows_per_file(table.path) < 3 * TASK_ROWS
    assert_same_rows(table.read(), bronze(spark, FLEET_READINGS))


def test_append_writes_in_small_partitions(spark, tmp_path):
    table = Lake(with_small_tasks(spark), str(tmp_path)).bronze
    assert table.append(
        materialize_small_files(bronze(table.spark, FLEET_READINGS)), "new"
    ) == len(FLEET_READINGS)
    assert max_rows_per_file(table.path) < 3 * TASK_ROWS
    assert_same_rows(table.read(), bronze(spark, FLEET_READINGS))


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_source_layer_is_scanned_in_small_partitions_before_shuffle_by_meter(
    spark, tmp_path, monkeypatch, stage
):
    lake = Lake(with_small_tasks(spark), str(tmp_path))
    partition_sizes = []
    source, target = (
        (lake.bronze, lake.silver)
        if stage == "silver"
        else (lake.silver, lake.gold[gold.HOURLY])
    )
    original_replace = target.replace

    def measure_and_replace(*args, **kwargs):
        partition_sizes.append(max_rows_per_partition(source.read()))
        return original_replace(*args, **kwargs)

    monkeypatch.setattr(target, "replace", measure_and_replace)
    lake.bronze.start_with(materialize_small_files(bronze(lake.spark, FLEET_READINGS)))
    build_silver(lake.bronze, households(lake.spark), lake.silver)
    if stage == "gold":
        gold.build_gold(lake.silver, lake.gold)
    assert target.read().count() == len(FLEET_READINGS)
    assert max(partition_sizes) < 3 * TASK_ROWS
