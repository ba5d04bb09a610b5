"""Tests that incremental table updates match a full rebuild, even when rerun or interrupted."""

from datetime import date

import pytest

from tests.builders import (
    make_reading,
    at_hour,
    bronze,
    households,
    make_readings,
    collect_values,
)
from wattloom.plans.bronze import Bronze, ingest_new_files
from wattloom.plans.gold import ALERTS, DAILY, HOURLY, MONTHLY, reconcile_gold

# M1 has the only alert and M2 is the only meter in H2. There are enough other meters that both share a bucket with some.
INITIAL_READINGS = [
    *make_readings([1, 9]),
    make_reading(0, 4, meter="M2", household="H2"),
    *(make_reading(0, 1, meter=f"other {i}") for i in range(60)),
]
LATE_READINGS = [
    make_reading(1, 2, delay=99),
    make_reading(0, 5, meter="M2", delay=99),
    make_reading(800, 7, meter="new"),
]


def test_files_are_ingested_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    inbox_dir = tmp_path / "inbox"
    bronze_table = Bronze(spark, str(tmp_path / "bronze"))
    inbox_dir.mkdir()
    assert ingest_new_files(str(inbox_dir), bronze_table) == 0
    (inbox_dir / "a.csv").write_text("header\nM1\n")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(bronze_table, "_mark_landed", raise_connection_error)
        ingest_new_files(str(inbox_dir), bronze_table, at_hour(0))
    assert bronze_table.read().isEmpty()

    (inbox_dir / "b[1].csv").write_text("header\nM2\n")
    assert ingest_new_files(str(inbox_dir), bronze_table, at_hour(30)) == 2
    assert collect_values(bronze_table.read(), "meter_id", "_ingestion_time") == [
        ("M1", at_hour(0)),
        ("M2", at_hour(30)),
    ]
