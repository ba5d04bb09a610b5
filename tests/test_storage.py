"""Tests for tables, journals, scratch storage and CSV ingestion."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import at_hour, list_data_files, make_df, collect_values
from tests.comparison import assert_same_rows, run_reference_sql
from wattloom.plans.bronze import Bronze, ingest
from wattloom.queries.layers import compact_bronze
from wattloom.settings import wall_clock_now
from wattloom.sources.files import Folder
from wattloom.sources.journal import Journal
from wattloom.sources.scratch import materialize_and_clean_up, materialize
from wattloom.sources.tables import BucketedTable, ChronologicalTable, DailyTable

SCHEMA = "meter_id string, timestamp timestamp_ntz, kwh double"
ROWS = [("007", at_hour(0), 1.0), ("7", at_hour(24), 2.0), ("7 ", at_hour(48), None)]


@pytest.fixture
def daily(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "daily"), SCHEMA, ["timestamp"])
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_read_returns_rows_from_latest_overwrite(spark, tmp_path, table_format):
    table = BucketedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["meter_id"], table_format
    )
    for rows in (ROWS, ROWS[:1], []):
        assert table.replace(make_df(spark, rows, SCHEMA)) == {"total_rows": len(rows)}
        assert_same_rows(table.read(), make_df(spark, rows, SCHEMA))


def test_bucket_count_is_persisted(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), SCHEMA, ["meter_id"], buckets=3).replace(
        make_df(spark, ROWS, SCHEMA)
    )
    reopened_table = BucketedTable(
        spark, str(tmp_path), SCHEMA, ["meter_id"], buckets=1_000
    )
    reopened_table.upsert(
        make_df(spark, [("007", at_hour(0), 5.0)], SCHEMA), ["meter_id"]
    )
    assert collect_values(reopened_table.read(), "kwh") == [5, 2, None]


def test_chronological_table_is_sorted_across_files(spark, tmp_path):
    timestamps = [at_hour(hour * 7919 % 3000) for hour in range(3000)]
    table = ChronologicalTable(spark, str(tmp_path), SCHEMA, ["timestamp"])
    table.replace(make_df(spark, [("M1", ts, 1.0) for ts in timestamps], SCHEMA))
    files = sorted(list_data_files(tmp_path))
    assert [
        ts for file in files for ts in pq.read_table(file)["timestamp"].to_pylist()
    ] == sorted(timestamps)


def test_failed_overwrite_leaves_table_incomplete_and_unreadable(spark, daily):
    with pytest.raises(PySparkException):
        daily.replace(
            make_df(spark, ROWS, SCHEMA)
            .repartition(2)
            .withColumn("kwh", raise_error("lost").cast("double"))
        )
    assert not daily.is_complete
    with pytest.raises(FileNotFoundError):
        daily.read()


def test_rewrite_overwrites_or_clears_only_target_partitions(spark, daily):
    untouched_files = {
        file for file in list_data_files(daily.path) if "2024-01-01" in str(file)
    }
    daily.rewrite(
        make_df(spark, [("8", at_hour(25), 3.0)], SCHEMA), ["2024-01-02", "2024-01-03"]
    )
    assert collect_values(daily.read(), "meter_id") == ["007", "8"]
    assert untouched_files and untouched_files < list_data_files(daily.path)
    daily.rewrite(daily.read().filter("kwh > 100"), ["2024-01-02"])
    assert collect_values(daily.read(), "meter_id") == ["007"]


def test_upsert_retry_recovers_lost_partition(spark, daily, monkeypatch):
    def clear_partitions_and_fail(rows, partitions):
        DailyTable.rewrite(daily, rows.limit(0), partitions)
        raise ConnectionError

    updates_df = make_df(spark, [("9", at_hour(1), 9.0)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "rewrite", clear_partitions_and_fail)
        daily.upsert(updates_df, ["meter_id"])
    assert collect_values(daily.read(), "meter_id") == ["7", "7 "]
    daily.upsert(updates_df, ["meter_id"])
    assert collect_values(daily.read(), "meter_id") == ["007", "7", "7 ", "9"]


def test_journal_entries_are_write_once_and_discarded_on_reset(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.record("load-a/b: c", rows=3)
    with pytest.raises(FileExistsError):
        journal.record("load-a/b: c", rows=4)
    assert journal.facts("load-a/b: c") == {"rows": 3}
    for i in range(10):
        assert journal.count("step-") == i
        journal.record(f"step-{i + 1}", rows=i)
    assert collect_values(
        journal.read("step-", "rows int"), "rows", by=["rows"]
    ) == list(range(10))
    journal.start_over()
    assert "load-a/b: c" not in journal


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_materialize_and_clean_up_deletes_only_its_intermediate_results(
    spark, tmp_path
):
    existing_df = materialize(spark.range(3))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(existing_df.filter("id > 0")))
        return intermediate_dfs[0]

    assert materialize_and_clean_up(spark, compute).count() == 2
    assert existing_df.count() == 3
    assert not any(
        Folder(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )
    Folder(spark, str(tmp_path)).release()
    assert tmp_path.exists()


def test_ingest_tolerates_malformed_csv_lines(spark, tmp_path):
    # These lines are synthetic and deliberately malformed.
    lines = [
        "",
        "  ",
        "any header",
        ' 007 ,"H,1",,a\\',
        "#short",
        "any header",
        '"",b,c,d,e',
        "," * 30_000,
        "   ",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "hub 1+é%.csv").write_bytes("\r\n".join(lines).encode())
    table = Bronze(spark, str(tmp_path / "bronze"))
    start_time = wall_clock_now()
    assert ingest(str(tmp_path / "in"), table) == 5

    rows = table.read().collect()
    assert {row[:4] for row in rows} == {
        (" 007 ", "H,1", None, "a\\"),
        ("#short", None, None, None),
        ("any header", None, None, None),
        (None, "b", "c", "d"),
        (None, None, None, None),
    }
    assert {row["_source_file"] for row in rows} == {"hub 1+é%.csv"}
    assert start_time <= rows[0]["_ingestion_time"] <= wall_clock_now()
    assert (
        tmp_path / "bronze" / f"_ingestion_date={rows[0]['_ingestion_date']}"
    ).is_dir()


def test_compaction_writes_one_file_per_date_before_cutoff_and_preserves_rows(
    spark, awkward_dir
):
    summary_df = compact_bronze(spark, awkward_dir, before=date(2024, 1, 20))
    summary_sql = """SELECT ingestion_time::DATE AS _ingestion_date, count(*) AS row_count,
        sum(length(concat(meter_id, household_id, reading_time, units_consumed)))::BIGINT AS text_chars
        FROM result GROUP BY ALL"""
    expected = run_reference_sql("typed_arrivals", awkward_dir, summary_sql)
    assert_same_rows(summary_df.select(expected.column_names), expected)
    rows = summary_df.collect()
    assert all(
        row.files_after == (1 if row.is_compacted else row.files_before) for row in rows
    )
    assert all(row.files_before >= row.source_files for row in rows)
    assert any(row.files_after < row.files_before for row in rows)
