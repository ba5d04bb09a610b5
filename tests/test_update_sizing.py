"""Tests that incremental updates avoid oversized tasks and do not shuffle existing rows."""

from tests.builders import bronze, households
from tests.fleets import get_physical_plan
from wattloom.operators.late_data import all_but, only
from wattloom.sources.scratch import materialize


def test_filtering_by_small_key_set_does_not_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 10)
    df = session.range(1_000)
    keys_df = materialize(session.range(10))
    assert all(
        "Exchange hashpartitioning" not in get_physical_plan(key_filter(df, keys_df))
        for key_filter in (only, all_but)
    )
