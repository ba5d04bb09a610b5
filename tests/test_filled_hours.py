"""Tests for the anomaly rules on gap-filled hourly readings."""

import re

from tests.builders import make_reading, bronze, make_readings, collect_values
from tests.comparison import assert_same_rows
from tests.fleets import get_physical_plan
from wattloom.operators.series import HOT_METER_ROWS_SETTING
from wattloom.operators.silver import build_flagged_readings
from wattloom.settings import AnomalyRules
from wattloom.sources.scratch import materialize


def test_regular_meters_are_shuffled_once_despite_hot_meter(spark):
    session = spark.newSession()
    gap_fill_rules = AnomalyRules(fill_gap_hours=168)
    session.conf.set(HOT_METER_ROWS_SETTING, 5)
    raw_readings = make_readings([1, 0, 9], step=4) + make_readings(
        [1, None, 0, 7] * 3, step=2.5, meter="gateway"
    )
    flagged_df = build_flagged_readings(
        materialize(bronze(session, raw_readings)), gap_fill_rules
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning\(meter_id#\d+, \d+\), REPARTITION",
                get_physical_plan(flagged_df),
            )
        )
        == 1
    )
    assert_same_rows(
        flagged_df, build_flagged_readings(bronze(spark, raw_readings), gap_fill_rules)
    )


def test_deduplication_runs_only_before_gap_filling(either_layout):
    raw_readings = [
        make_reading(0, 1),
        make_reading(0, 2, delay=2),
        make_reading(3, 4),
        make_reading(3, 4),
    ]
    flagged_df = build_flagged_readings(
        materialize(bronze(either_layout, raw_readings)),
        AnomalyRules(fill_gap_hours=168),
    )
    plan_after_fill, _, plan_before_fill = get_physical_plan(flagged_df).partition(
        "Generate explode"
    )
    dedup_sort_pattern = re.compile(r"ingestion_time#\d+ DESC")
    assert dedup_sort_pattern.search(
        plan_before_fill
    ) and not dedup_sort_pattern.search(plan_after_fill)
    assert collect_values(flagged_df, "units_consumed", "is_imputed") == [
        (2, False),
        (2, True),
        (2, True),
        (4, False),
    ]
