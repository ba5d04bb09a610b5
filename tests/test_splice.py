"""Tests for replacing the rows of selected keys in a stored table."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import MAX_FILE_SURPLUS, ChronologicalTable, MonthlyTable

SCHEMA = "meter_id string, timestamp timestamp_ntz, kwh double"
METERS = [f"m{i}" for i in range(7)]


def make_rows(meter_ids: list[str], kwh: float) -> list[tuple]:
    return [
        (meter_id, datetime(2024, 1, day), kwh)
        for meter_id in meter_ids
        for day in (1, 2)
    ]


def replace_meter(table: MonthlyTable, meter_id: str) -> None:
    updates_df = make_df(table.spark, make_rows([meter_id], 2.0), SCHEMA)
    table.splice(
        ["2024-01"], materialize(updates_df.select("meter_id").distinct()), updates_df
    )


def list_parquet_files(table: MonthlyTable) -> list[Path]:
    return sorted(Path(table.path).glob("period=*/*.parquet"))


def test_unchanged_meters_are_not_shuffled_until_compaction_threshold(spark, tmp_path):
    table = MonthlyTable(
        spark, str(tmp_path / "table"), SCHEMA, ["timestamp", "meter_id"]
    )
    table.replace(make_df(spark, make_rows(METERS, 1.0), SCHEMA))
    file_counts = []
    for meter_id in METERS[:MAX_FILE_SURPLUS]:
        replace_meter(table, meter_id)
        file_counts.append(len(list_parquet_files(table)))
    assert file_counts == [*range(2, MAX_FILE_SURPLUS + 1), 1]
    expected = make_rows(METERS[:MAX_FILE_SURPLUS], 2.0) + make_rows(
        METERS[MAX_FILE_SURPLUS:], 1.0
    )
    assert sorted(map(tuple, table.read().collect())) == expected


@pytest.mark.parametrize(
    ("layout", "broadcast_limit"), [(ChronologicalTable, "10m"), (MonthlyTable, "-1")]
)
def test_always_repartitions_for_sorted_tables_or_large_key_sets(
    spark, tmp_path, layout, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = layout(session, str(tmp_path / "table"), SCHEMA, ["timestamp", "meter_id"])
    table.replace(make_df(session, make_rows(METERS, 1.0), SCHEMA))
    replace_meter(table, METERS[0])
    stored_rows = [
        tuple(row.values())
        for file in list_parquet_files(table)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_rows == sorted(
        make_rows(METERS[:1], 2.0) + make_rows(METERS[1:], 1.0),
        key=lambda row: (row[1], row[0]),
    )
