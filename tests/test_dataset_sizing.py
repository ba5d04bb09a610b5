"""Tests that raw readings reach the shuffle by meter in small partitions, even if the caller defers evaluation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_arrow_table, bronze
from tests.comparison import assert_same_rows
from tests.fleets import FLEET_READINGS, TASK_ROWS, get_physical_plan, with_small_tasks
from wattloom import schemas
from wattloom.operators import series
from wattloom.operators.sizing import SPLIT_BYTES_SETTING, spread
from wattloom.queries import layers
from wattloom.sources.dataset import Dataset


@pytest.fixture
def fleet_dir(tmp_path) -> str:
    readings_dir = tmp_path / "meter_readings.parquet"
    readings_dir.mkdir()
    for offset in range(0, len(FLEET_READINGS), TASK_ROWS):
        pq.write_table(
            make_arrow_table(
                FLEET_READINGS[offset : offset + TASK_ROWS], schemas.ARRIVALS
            ),
            readings_dir / f"{offset}.parquet",
        )
    households_table = make_arrow_table(
        [("H1", "Aton", "Flat", "24")], schemas.DELIVERED_HOUSEHOLDS
    )
    pq.write_table(households_table, tmp_path / "household_info.parquet")
    return str(tmp_path)


@pytest.fixture
def shuffled(monkeypatch) -> list[DataFrame]:
    """Capture the input DataFrame of each planned shuffle by meter."""
    inputs = []
    monkeypatch.setattr(
        series, "spread", lambda rows, *args: inputs.append(rows) or spread(rows, *args)
    )
    return inputs


def largest_task(rows: DataFrame) -> int:
    return max(
        row_count
        for _, row_count in rows.groupBy(spark_partition_id()).count().collect()
    )


def test_alerts_query_scans_readings_in_small_partitions(spark, fleet_dir, shuffled):
    alerts_df = layers.gold_anomaly_alerts(with_small_tasks(spark), fleet_dir)
    assert max(map(largest_task, shuffled)) < 3 * TASK_ROWS
    assert alerts_df.filter("anomaly_type = 'ZERO_EXTENDED'").count() == 3 * 480
    assert_same_rows(alerts_df, layers.gold_anomaly_alerts(spark, fleet_dir))


def test_small_splits_preserve_session_input_files_and_pushdown(spark, fleet_dir):
    dataset = Dataset(with_small_tasks(spark), fleet_dir)
    readings_df = dataset.readings()
    assert dataset.spark.conf.get(SPLIT_BYTES_SETTING) == spark.conf.get(
        SPLIT_BYTES_SETTING
    )
    assert sorted(readings_df.inputFiles()) == sorted(
        dataset.table("meter_readings").inputFiles()
    )
    assert_same_rows(readings_df, bronze(spark, FLEET_READINGS))

    dataset.spark.conf.set("spark.sql.shuffle.partitions", 7)
    plan = get_physical_plan(
        readings_df.filter("meter_id = 'M1'").groupBy("household_id").count()
    )
    assert ", 7), ENSURE_REQUIREMENTS" in plan
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(meter_id,M1)" in plan
        and "source_file" not in plan
    )


def test_small_splits_are_read_with_session_config(spark, fleet_dir):
    session = with_small_tasks(spark)
    session.conf.set("spark.sql.parquet.enableVectorizedReader", False)
    assert "Batched: false" in get_physical_plan(Dataset(session, fleet_dir).readings())
