"""Tests for joining the household dimension to readings."""

from tests.builders import bronze, households, make_readings
from tests.fleets import get_physical_plan
from wattloom.operators.cleaning import parse_readings
from wattloom.operators.silver import build_silver_by_meter
from wattloom.settings import STANDARD_RULES
from wattloom.sources.scratch import materialize


def test_small_dimension_join_adds_no_extra_shuffle_to_silver(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 10)
    parsed_df = parse_readings(bronze(session, make_readings([1, 2])))
    households_df = materialize(households(session))
    silver_df = build_silver_by_meter(parsed_df, [], households_df, STANDARD_RULES)
    assert get_physical_plan(silver_df).count("Exchange hashpartitioning") == 1
    assert [row.city for row in silver_df.collect()] == ["Aton", "Aton"]
