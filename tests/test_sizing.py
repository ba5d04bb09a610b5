"""Tests that the partition count scales with the row count, regardless of the session's shuffle partition setting."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import bronze, make_readings
from tests.comparison import assert_same_rows
from tests.fleets import FLEET_READINGS, TASK_ROWS, with_small_tasks
from wattloom.operators.series import HOT_METER_ROWS_SETTING, Fleet, profile_fleet
from wattloom.operators.silver import build_flagged_readings

GATEWAY_READINGS = make_readings([1, 0, 5, None] * 800, step=0.1, meter="gateway")


@pytest.mark.parametrize(
    "arrivals",
    [FLEET_READINGS, GATEWAY_READINGS],
    ids=["ordinary meters", "a busy meter"],
)
def test_anomaly_rules_keep_partition_size_bounded(spark, arrivals):
    session = with_small_tasks(spark)
    session.conf.set(HOT_METER_ROWS_SETTING, 1_000)
    flagged = (
        build_flagged_readings(bronze(session, arrivals))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert flagged["task"].to_pandas().value_counts().max() < 3 * TASK_ROWS
    assert_same_rows(
        flagged.drop_columns("task"), build_flagged_readings(bronze(spark, arrivals))
    )


def test_null_or_empty_meter_id_is_not_treated_as_hot_meter(spark):
    session = spark.newSession()
    session.conf.set(HOT_METER_ROWS_SETTING, 2)
    raw_readings = [
        row
        for meter_id in ("busy", "", None)
        for row in make_readings([1, 1, 1], meter=meter_id)
    ] + make_readings([1, 1])
    assert profile_fleet(bronze(session, raw_readings)) == Fleet(
        ["busy"], ordinary_rows=8, busy_rows=3
    )
