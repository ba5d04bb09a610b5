"""A synthetic meter fleet, and session helpers that make Spark plan it like a large dataset."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import list_all_data_files, make_readings
from wattloom.operators.sizing import ROWS_PER_TASK_SETTING

TASK_ROWS = 100

# 480 meters with ten readings each, enough to fill 48 tasks.
FLEET_READINGS = [
    row
    for i in range(480)
    for row in make_readings([1, 1, 9, 0, 0, 0, 1, None, 1, 1], meter=f"M{i}")
]


def with_small_tasks(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, TASK_ROWS)
    return session


def max_rows_per_file(table_dir: str | Path) -> int:
    """Return the largest row count among a table's data files. Each task writes one file per partition."""
    return max(
        pq.read_metadata(path).num_rows for path in list_all_data_files(table_dir)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
