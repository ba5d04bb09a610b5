"""Tests for parsing, timestamp arithmetic and rounding. The malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, from_json, lit

from tests.builders import make_df, collect_values
from wattloom.functions import clock, numbers, parsing, vectors
from wattloom.operators.alerts import deviation_pct, severity
from wattloom.operators.rollups import anomaly_rate
from wattloom.settings import AnomalyRules


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = make_df(spark, enumerate(inputs), f"position int, value {data_type}")
    return collect_values(
        df.withColumn("result", function(col("value"))), "result", by=["position"]
    )


def test_parse_number_accepts_sign_exponent_and_spaces(spark):
    cases = {
        "1": 1,
        " 0.25 ": 0.25,
        "+3.": 3,
        "-.5": -0.5,
        "6.78e-01": 0.678,
        "1E3": 1000,
        "007": 7,
    }
    assert apply_column_function(spark, parsing.parse_number, cases) == list(
        cases.values()
    )


def test_parse_number_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "+-1",
        "1.2.3",
        "0,4",
        "3 kWh",
    ]
    castable = ["NaN", "inf", "Infinity", "1e999", "1d", "0x1p3", "1\n", "\t1"]
    assert set(
        apply_column_function(spark, parsing.parse_number, malformed + castable)
    ) == {None}


def test_parse_number_normalizes_negative_zero(spark):
    (zero,) = apply_column_function(spark, parsing.parse_number, ["-0.0"])
    assert math.copysign(1, zero) == 1


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "1969-12-31 00:00:01"]
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = ["2024-01-01", "2024-1-1 0:00:00", "2024-01-01T00:00:00"]
    malformed += ["2024-01-01 00:00:00\n", "2024-01-01 00:00:0Z"]
    parsed = apply_column_function(
        spark, parsing.parse_time, [*valid, *out_of_range, *malformed, None]
    )
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * 10]


def test_field_count_ignores_commas_only_in_fully_quoted_fields(spark):
    cases = {
        "a": 1,
        ",,,": 4,
        '"a,b",c': 2,
        '"a,b","c,d"': 2,
        'a,"say ""x,y""",': 3,
        'a"b,c"': 2,
    }
    assert apply_column_function(spark, parsing.field_count, cases) == list(
        cases.values()
    )


def test_clock_functions_ignore_dst_gap_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 30),
        datetime(2024, 3, 9, 23, 59, 59),
    ]
    assert apply_column_function(
        spark, clock.clock_hour, timestamps, "timestamp_ntz"
    ) == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    hours = apply_column_function(
        spark,
        lambda ts: clock.hour_of_week(clock.epoch_seconds(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert hours == [2, 95, 167]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        1.00499999999999: 1.01,
        1.0049: 1.0,
        1e300: 1e300,
    }
    assert apply_column_function(
        spark, lambda value: numbers.round_half_up(value, 2), cases, "double"
    ) == list(cases.values())


def test_severity_is_based_on_absolute_deviation_pct(spark):
    cases = {
        200.0: "HIGH",
        199.99: "MEDIUM",
        -75.0: "MEDIUM",
        74.99: "LOW",
        None: "LOW",
    }
    assert apply_column_function(spark, severity, cases, "double") == list(
        cases.values()
    )


def test_deviation_pct_requires_positive_expected_value(spark):
    cases = {
        0.157: 250.96,
        1.102: -50.0,
        1e-12: None,
        0.0: None,
        -1.0: None,
        None: None,
    }
    percentages = apply_column_function(
        spark, lambda expected: deviation_pct(lit(0.551), expected), cases, "double"
    )
    assert percentages == list(cases.values())


def test_anomaly_rate_is_per_hour(spark):
    assert apply_column_function(
        spark, lambda count: anomaly_rate(count, lit(30)), [3, 10, 900], "int"
    ) == [0.0042, 0.0139, 1.25]


def test_array_median(spark):
    cases = {"[]": None, "[3]": 3, "[9, 1]": 5, "[9, 1, 2]": 2}
    medians = apply_column_function(
        spark,
        lambda text: vectors.array_median(from_json(text, "array<double>")),
        cases,
    )
    assert medians == list(cases.values())


@pytest.mark.parametrize(
    "settings", [{"zero_run": 0}, {"spike_factor": -1}, {"medium_pct": 300}]
)
def test_anomaly_rules_reject_invalid_settings(settings):
    with pytest.raises(ValueError):
        AnomalyRules(**settings)
