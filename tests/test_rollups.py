"""Tests for Gold table edge cases and reconciliation of totals across tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_reading,
    at_hour,
    bronze,
    households,
    make_readings,
    collect_values,
)
from wattloom.operators import rollups
from wattloom.operators.alerts import build_anomaly_alerts
from wattloom.operators.silver import imputed_readings, build_silver_readings
from wattloom.sources.dataset import Dataset


def build_meter_days(spark, raw_readings):
    return rollups.meter_days(
        build_silver_readings(bronze(spark, raw_readings), households(spark)),
        rollups.TREND_ATTRIBUTES,
    )


def test_hourly_windows_align_to_utc_by_default(spark):
    readings_df = imputed_readings(bronze(spark, make_readings([1, 2], step=0.5)))
    utc_df = rollups.hourly_consumption(readings_df)
    wall_clock_df = rollups.hourly_consumption(readings_df, timedelta(0))
    assert collect_values(utc_df, "hour_start", "sum_kwh", by=["hour_start"]) == [
        (at_hour(-0.5), 1),
        (at_hour(0.5), 2),
    ]
    assert collect_values(
        wall_clock_df, "hour_start", "sum_kwh", by=["hour_start"]
    ) == [(at_hour(0), 3)]


def test_peak_hour_uses_earliest_max_reading_across_households_of_meter_day(spark):
    meter_days_df = build_meter_days(
        spark,
        [make_reading(3, 1), make_reading(4, 2, household="H2"), make_reading(5, 2)],
    )
    assert collect_values(
        meter_days_df, "household_id", "peak_hour", by=["household_id"]
    ) == [("H1", 4), ("H2", 4)]


def test_monthly_rollup_counts_two_meters_on_same_date_as_two_days(spark):
    meter_days_df = build_meter_days(
        spark, [*make_readings([2, 8]), make_reading(0, 30, meter="M2")]
    )
    assert tuple(rollups.monthly_consumption(meter_days_df).first()) == (
        "H1",
        "2024-01",
        40,
        20,
        1,
        2,
        0.0208,
    )


def test_trends_use_seven_row_moving_average_and_latest_household(spark):
    raw_readings = [
        *make_readings(range(1, 8), step=48),
        make_reading(999, 8, household="H404"),
    ]
    trends_df = rollups.consumption_trends(build_meter_days(spark, raw_readings))
    assert collect_values(trends_df, "sma_7day", by=["date"]) == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]
    assert set(collect_values(trends_df, "city", by=["date"])) == {None}


def test_energy_and_anomaly_totals_reconcile_across_grains(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    silver_df = build_silver_readings(
        dataset.readings(), dataset.households()
    ).checkpoint()
    monthly_df = rollups.monthly_consumption(rollups.meter_days(silver_df))
    total_kwh, total_anomalies = monthly_df.agg(
        F.sum("total_kwh_monthly"), F.sum("total_anomalies")
    ).first()
    assert silver_df.agg(F.sum("units_consumed")).first()[0] == pytest.approx(total_kwh)
    assert rollups.hourly_consumption(silver_df).agg(F.sum("sum_kwh")).first()[
        0
    ] == pytest.approx(total_kwh)
    assert build_anomaly_alerts(silver_df).count() == total_anomalies
