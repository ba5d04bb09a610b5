"""Tests for cleaning and anomaly rules under both the regular and hot-meter partitioning strategies."""

import math
import random
from collections import defaultdict

import pytest

from tests.builders import (
    START,
    make_reading,
    at_hour,
    bronze,
    households,
    make_readings,
    collect_values,
)
from wattloom.operators import series as layouts
from wattloom.operators.alerts import build_anomaly_alerts
from wattloom.operators.silver import build_measured_readings, build_silver_readings

# Each case name is used as the meter ID, which keeps the cases independent.
CASES = {
    "later invalid copy": [make_reading(0, 1.0), make_reading(0, None, delay=2)],
    "tied copies": [
        make_reading(0, None),
        make_reading(0, 1),
        make_reading(0, 2, household="H3"),
        make_reading(0, 2, household="H2"),
    ],
    "dropped": [
        make_reading(0, "abc"),
        make_reading(1, 1, household=""),
        ("M1", "H1", "bad", "1", START, "made_up.csv"),
    ],
    "fills": make_readings([None, -1, 2, None, -3, 4]),
    "thrice": make_readings([0.1, 0.1 * 3]),
    "spike": make_readings([1, 3.5]),
    "a week later": make_readings([1, 5], step=168),
    "a second more": make_readings([1, 5], step=168 + 1 / 3600),
    "zero runs": make_readings([1, 0, 0, 1, 0, 0, 0, 1], step=0.4),
    "zeros across gaps": make_readings([0, "junk", 0], step=500),
    "fill ends a run": make_readings([0, 0, 1, None, None, 0, 0], step=0.34),
    "dead from the start": make_readings([0, 0, 0, 2]),
    "weekly outlier": make_readings([1, 1, 1, 1, 1, 7], step=168),
    "too few weeks": make_readings([1, 1, 1, 1, 100], step=168),
    "absurd reading": make_readings([3.4e38, 0.1, 0.2, 0.3], step=100),
    "unlisted": make_readings([1], household="H404"),
}


@pytest.fixture(scope="module")
def silver(either_layout):
    rows = [
        (meter_id, *row[1:]) for meter_id, readings in CASES.items() for row in readings
    ]
    return build_silver_readings(
        bronze(either_layout, rows), households(either_layout)
    ).checkpoint()


@pytest.fixture(scope="module")
def of(silver):
    rows = silver.orderBy("timestamp").collect()
    return lambda meter_id, column: [
        row[column] for row in rows if row.meter_id == meter_id
    ]


def test_deduplication_keeps_latest_record_even_if_invalid(of):
    assert of("later invalid copy", "units_consumed_raw") == [None]


def test_deduplication_breaks_ties_by_largest_value_then_smallest_household_id(of):
    assert (of("tied copies", "units_consumed"), of("tied copies", "household_id")) == (
        [2.0],
        ["H2"],
    )


def test_drops_rows_missing_id_or_timestamp_but_keeps_malformed_values(of):
    assert of("dropped", "is_valid") == [False]


def test_invalid_readings_are_forward_filled_or_default_to_zero(of):
    assert of("fills", "units_consumed") == [0, 0, 2, 2, 2, 4]
    assert of("fills", "is_imputed") == [False, False, False, True, True, False]


def test_spike_must_exceed_three_times_rolling_mean(of):
    assert (of("thrice", "is_spike"), of("spike", "is_spike")) == (
        [False, False],
        [False, True],
    )


def test_rolling_mean_lookback_is_exactly_seven_days(of):
    assert (
        of("a week later", "rolling_avg_7d"),
        of("a second more", "rolling_avg_7d"),
    ) == ([None, 1], [None, None])


def test_flags_every_reading_in_extended_zero_run(of):
    assert of("zero runs", "is_zero_extended") == [False] * 4 + [True] * 3 + [False]
    assert all(of("zeros across gaps", "is_zero_extended"))
    assert not any(of("fill ends a run", "is_zero_extended"))


def test_deviation_requires_six_readings_in_same_hour_of_week(of):
    assert of("weekly outlier", "is_deviation") == [False] * 5 + [True]
    assert not any(of("too few weeks", "is_deviation"))


def test_extreme_value_does_not_affect_rolling_mean_after_leaving_window(of):
    assert of("absurd reading", "rolling_avg_7d")[1:] == pytest.approx(
        [3.4e38, 0.1, 0.2], rel=1e-15
    )


def test_keeps_readings_with_unmatched_household(of):
    assert of("unlisted", "city") == [None]


def test_alerts_fall_back_to_declared_consumption_and_emit_one_row_per_flag(silver):
    alerts = defaultdict(list)
    for row in (
        build_anomaly_alerts(silver).orderBy("timestamp", "anomaly_type").collect()
    ):
        alerts[row.meter_id].append(
            (row.anomaly_type, row.expected_value, row.deviation_pct, row.severity)
        )
    assert alerts["weekly outlier"] == [
        ("DEVIATION", 1, 600, "HIGH"),
        ("SPIKE", 1, 600, "HIGH"),
    ]
    assert alerts["dead from the start"] == [
        ("ZERO_EXTENDED", 1, -100, "MEDIUM"),
        ("ZERO_EXTENDED", 0, None, "LOW"),
        ("ZERO_EXTENDED", 0, None, "LOW"),
        ("SPIKE", 0, None, "LOW"),
    ]


@pytest.mark.parametrize("days", [1, 3, 7])
def test_rolling_means_match_brute_force(either_layout, days):
    rng = random.Random(days)
    kwh_by_hour = {
        quarter_hour / 4: round(rng.random(), 3)
        for quarter_hour in rng.sample(range(1_600), 700)
    }
    readings_df = bronze(
        either_layout, [make_reading(hour, kwh) for hour, kwh in kwh_by_hour.items()]
    )
    rows_by_time = {
        row.timestamp: row
        for row in build_measured_readings(readings_df, days).collect()
    }
    for hour in kwh_by_hour:
        history = [
            kwh
            for prior_hour, kwh in kwh_by_hour.items()
            if hour - 24 * days <= prior_hour < hour
        ]
        expected = (
            pytest.approx(math.fsum(history) / len(history), rel=1e-13)
            if history
            else None
        )
        assert (
            rows_by_time[at_hour(hour)].history_rows,
            rows_by_time[at_hour(hour)].rolling_avg_7d,
        ) == (len(history), expected)


def test_fault_values_only_affect_rolling_windows_containing_them(either_layout):
    # These large values are typical of faulty meters; some are an exact number of weeks apart.
    faults = {
        5: 3.4e38,
        173: 65535.0,
        300: 99999.0,
        341: 3.4e38,
        700: 1e308,
        710: 1e308,
        868: 1e308,
        1100: 65535.0,
    }
    values = [faults.get(hour, 1.0) for hour in range(1_400)]
    means = collect_values(
        build_measured_readings(bronze(either_layout, make_readings(values))),
        "rolling_avg_7d",
    )
    histories = (values[max(hour - 168, 0) : hour] for hour in range(1, len(values)))
    expected = [
        math.fsum(value / len(history) for value in history) for history in histories
    ]
    assert means[1:] == pytest.approx(expected, rel=1e-13)
