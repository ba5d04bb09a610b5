"""Tests for joining readings to verdicts to build labelled examples."""

from tests.builders import at_hour, bronze, make_df, collect_values
from tests.fleets import FLEET_READINGS, get_physical_plan
from wattloom.learning.anomaly_classifier import build_labelled_examples
from wattloom.operators.silver import build_flagged_readings


def test_readings_are_prefiltered_before_join_without_dropping_labelled_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    labelled_keys = sorted((f"M{i}", at_hour(i % 10)) for i in range(200))
    verdict_rows = [
        (*key, "SPIKE") for key in [*labelled_keys, ("unknown", at_hour(0))]
    ]
    verdicts_df = make_df(
        session,
        verdict_rows,
        "meter_id string, timestamp timestamp_ntz, verdict string",
    )
    examples_df = build_labelled_examples(
        build_flagged_readings(bronze(session, FLEET_READINGS)), verdicts_df
    )
    assert "filter_bits" in get_physical_plan(examples_df).partition("SortMergeJoin")[2]
    assert collect_values(examples_df, "meter_id", "timestamp") == labelled_keys
