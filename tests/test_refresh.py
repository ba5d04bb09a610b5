"""Tests for full refreshes through the CLI, including failure handling."""

import json

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import (
    list_all_data_files,
    at_hour,
    bronze,
    make_df,
    households,
    make_readings,
    collect_values,
)
from wattloom import schemas
from wattloom.cli import main
from wattloom.operators import rollups
from wattloom.plans.gold import DAILY, HOURLY, MONTHLY
from wattloom.plans.lake import Lake

# Both files are synthetic test data, including the malformed line.
READINGS_CSV = "m,h,t,kWh\n007,H1,2024-01-01 00:00:00,1\n007,H1,2024-01-01 01:00:00,5\n007,H1,2024-01-01 02:00:00,\njunk\n"
HOUSEHOLDS_CSV = "household_id,city,house_type,avg_daily_consumption\nH1,Aton,Flat,24\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that maps each path option to ``tmp_path / <option>`` and parses the JSON output."""
    for name, text in (("readings", READINGS_CSV), ("households", HOUSEHOLDS_CSV)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(text)

    def run_cli(command: str, *path_options: str):
        main(
            [
                *command.split(),
                *(f"--{option}={tmp_path / option}" for option in path_options),
            ],
            spark,
        )
        return json.loads(capsys.readouterr().out)

    return run_cli


def inject_hourly_failure(monkeypatch):
    original_rollup = rollups.hourly_consumption
    failing_col = raise_error("made-up task failure").cast("double")
    monkeypatch.setattr(
        rollups,
        "hourly_consumption",
        lambda readings: original_rollup(readings).withColumn("sum_kwh", failing_col),
    )


def test_each_stage_runs_independently_and_reports_row_counts(run):
    assert run("bronze", "readings", "bronze") == {"total_rows": 4}
    silver_counts = run("silver", "bronze", "households", "silver")
    assert (
        silver_counts["total_rows"],
        silver_counts["invalid_rows"],
        silver_counts["spike_rows"],
    ) == (3, 1, 1)
    gold_counts = run("gold", "silver", "gold")
    assert list(gold_counts.values()) == [3, 1, 1, 1, 1]
    assert run("export", "gold", "reports") == gold_counts


def test_incremental_load_skips_already_ingested_files(spark, run, tmp_path):
    path_options = ("readings", "households", "lake")
    run("refresh", *path_options)
    assert run("load-new", *path_options) == {"added_rows": 0}
    (tmp_path / "readings" / "second file.csv").write_text(
        "header\n007,H1,2024-01-01 01:00:00,2\n"
    )
    assert run("load-new", *path_options) == {"added_rows": 1}
    assert run("load-new", *path_options) == {"added_rows": 0}
    run("backfill --first-date 2023-12-31 --last-date 2024-01-01", "lake")
    assert run("check", "lake") == []
    daily_df = Lake(spark, str(tmp_path / "lake")).gold[DAILY].read()
    assert collect_values(
        daily_df, "total_kwh_daily", "anomaly_count", by=["date"]
    ) == [(5, 0)]


def test_predefined_query_writes_result(run, sample_dir):
    assert run(f"query silver_quality_summary --data {sample_dir}", "result") == {
        "total_rows": 1
    }


def test_stream_processes_available_data_and_writes_requested_format(
    spark, run, tmp_path
):
    make_df(spark, make_readings([1, 5, "junk"]), schemas.ARRIVALS).write.parquet(
        str(tmp_path / "arrivals")
    )
    run("--format orc stream all", "arrivals", "lake", "households")
    assert {file.suffix for file in list_all_data_files(tmp_path / "lake")} == {".orc"}
    assert collect_values(
        spark.read.orc(str(tmp_path / "lake/live/all/spike_alerts")), "units_consumed"
    ) == [5]


def test_saved_model_forecasts_from_readings_loaded_after_training(
    spark, run, tmp_path
):
    path_options = ("readings", "households", "lake")
    run("refresh", *path_options)
    run("train", "lake", "model")
    (tmp_path / "readings" / "week.csv").write_text(
        "header\n" + "".join(f"M2,H1,{at_hour(24 * day)},4\n" for day in range(7))
    )
    assert run("load-new", *path_options) == {"added_rows": 7}
    run(
        "forecast --first-date 2024-01-01 --last-date 2024-01-31",
        "lake",
        "model",
        "result",
    )
    (forecast,) = spark.read.parquet(str(tmp_path / "result")).collect()
    assert tuple(forecast) == ("M2", at_hour(168).date(), None, 4, 4)


def test_duplicate_household_is_rejected_before_any_write(run, tmp_path):
    (tmp_path / "households" / "second.csv").write_text(HOUSEHOLDS_CSV)
    with pytest.raises(ValueError, match="H1"):
        run("refresh", "readings", "households", "lake")
    assert not (tmp_path / "lake").exists()
