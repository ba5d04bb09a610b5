"""Tests that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.builders import START, households
from tests.comparison import assert_same_rows, run_reference_sql
from wattloom.functions.clock import add_hours, timestamp_ntz_literal
from wattloom.operators.evaluation import sample_unlabelled
from wattloom.operators.sketches import estimate_active_meters
from wattloom.queries import anomalies, quality


def assert_rank_within_tolerance(estimate, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reading_quantiles_are_within_tolerance(spark, data_dir):
    grouping_sql = """SELECT house_type, strftime(timestamp, '%Y-%m') AS month, list_sort(list(units_consumed)) AS ordered
        FROM result WHERE is_valid GROUP BY ALL"""
    groups = run_reference_sql("imputed_readings", data_dir, grouping_sql).to_pylist()
    estimates = {
        row[:2]: row
        for row in quality.approx_reading_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row = estimates[group["house_type"], group["month"]]
        assert row.readings == len(group["ordered"])
        for estimate, quantile in (
            (row.p50_kwh, 0.5),
            (row.p90_kwh, 0.9),
            (row.p99_kwh, 0.99),
        ):
            assert_rank_within_tolerance(estimate, group["ordered"], quantile)


def test_lateness_quantiles_are_within_tolerance(spark, data_dir):
    grouping_sql = """SELECT ingestion_time::DATE AS day, list_sort(list(lateness_seconds)) AS ordered
        FROM result GROUP BY ALL"""
    lateness_by_day = {
        group["day"]: group["ordered"]
        for group in run_reference_sql(
            "arrival_lateness", data_dir, grouping_sql
        ).to_pylist()
    }
    for row in quality.approx_lateness_quantiles(spark, data_dir).collect():
        sorted_values = lateness_by_day.pop(row.ingestion_date)
        assert row[1:4] == (
            len(sorted_values),
            sum(seconds > 86_400 for seconds in sorted_values),
            sorted_values[-1],
        )
        for estimate, quantile in (
            (row.p50_seconds, 0.5),
            (row.p95_seconds, 0.95),
            (row.p99_seconds, 0.99),
        ):
            assert_rank_within_tolerance(estimate, sorted_values, quantile)
    assert not lateness_by_day


def test_active_meter_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    city_by_household = {
        row["household_id"]: row["city"]
        for row in run_reference_sql("typed_households", awkward_dir).to_pylist()
    }
    reading_counts = Counter(
        (
            city_by_household.get(row["household_id"]),
            row["timestamp"].date(),
            row["meter_id"],
        )
        for row in run_reference_sql("usable_arrivals", awkward_dir).to_pylist()
    )

    def get_active_meters(city, day, window_days):
        return {
            meter
            for reading_city, reading_day, meter in reading_counts
            if reading_city == city and 0 <= (day - reading_day).days < window_days
        }

    assert set(
        map(tuple, quality.approx_active_meters(spark, awkward_dir).collect())
    ) == {
        (
            *key,
            sum(reading_counts[*key, meter] for meter in get_active_meters(*key, 1)),
            len(get_active_meters(*key, 1)),
            len(get_active_meters(*key, 7)),
        )
        for key in {(city, day) for city, day, _ in reading_counts}
    }


def test_high_cardinality_active_meter_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    readings_df = spark.range(200_000).select(
        col("id").cast("string").alias("meter_id"),
        lit("H1").alias("household_id"),
        add_hours(timestamp_ntz_literal(START), col("id") % 48).alias("timestamp"),
    )
    estimates_df = estimate_active_meters(readings_df, households(spark))
    latest_row = estimates_df.orderBy(desc("date")).first()
    assert (latest_row.meters_day, latest_row.meters_7d) == pytest.approx(
        (100_000, 200_000), rel=0.05
    )
    with_duplicates_df = estimate_active_meters(
        readings_df.union(readings_df).repartition(3), households(spark)
    )
    assert_same_rows(with_duplicates_df.drop("readings"), estimates_df.drop("readings"))


def test_sample_contains_up_to_fifty_unlabelled_alerts_per_stratum(spark, awkward_dir):
    labelled_keys = {
        (row["meter_id"], row["timestamp"])
        for row in run_reference_sql("final_verdicts", awkward_dir).to_pylist()
    }
    eligible_alerts = {
        (row["anomaly_type"], row["severity"], row["meter_id"], row["timestamp"])
        for row in run_reference_sql("gold_anomaly_alerts", awkward_dir).to_pylist()
        if (row["meter_id"], row["timestamp"]) not in labelled_keys
    }
    sample = anomalies.sample_alerts_for_review(spark, awkward_dir).collect()
    assert len({row[:2] + row[3:5] for row in sample} & eligible_alerts) == len(sample)
    assert sorted(row[:3] + row[5:] for row in sample) == [
        (*stratum, rank, size, size / min(size, 50))
        for stratum, size in sorted(
            Counter(alert[:2] for alert in eligible_alerts).items()
        )
        for rank in range(1, min(size, 50) + 1)
    ]


def test_sample_depends_on_seed_but_not_row_order(spark):
    alerts_df = spark.range(2_000).selectExpr(
        "string(id) AS meter_id",
        "TIMESTAMP_NTZ '2024-01-01' AS timestamp",
        "'SPIKE' AS anomaly_type",
        "'LOW' AS severity",
    )

    def sample_meter_ids(df, seed):
        return {
            int(row.meter_id)
            for row in sample_unlabelled(df, alerts_df.limit(0), 400, seed).collect()
        }

    sampled_ids = sample_meter_ids(alerts_df, seed=1)
    assert (
        sampled_ids
        == sample_meter_ids(alerts_df.repartition(3), seed=1)
        != sample_meter_ids(alerts_df, seed=2)
    )
    assert 160 < sum(meter_id < 1_000 for meter_id in sampled_ids) < 240
