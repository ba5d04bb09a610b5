"""Queries that merge late-arriving, corrected and new data into existing tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.operators import rollups
from wattloom.operators.alerts import diff_alerts, build_anomaly_alerts
from wattloom.operators.billing import find_restatements
from wattloom.operators.households import (
    build_household_history,
    aggregate_usage_by_version,
)
from wattloom.operators.late_data import find_affected_meters, only
from wattloom.operators.silver import (
    build_flagged_readings,
    imputed_readings,
    build_silver_readings,
)
from wattloom.plans.gold import DAILY, MONTHLY, TRENDS, build_gold, get_gold_table
from wattloom.plans.lake import Lake
from wattloom.plans.silver import build_silver, write_silver
from wattloom.queries.layers import LOAD_TIME
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import materialize, create_scratch_folder
from wattloom.sources.tables import BucketedTable


def bronze_append_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the initial and late-arriving readings to Bronze; replaying the late load is a no-op."""
    data = Dataset(spark, data_dir)
    root = output_dir or create_scratch_folder(spark)
    for load_id, df in (
        ("1", data.readings()),
        ("2", data.late_readings()),
        ("2", data.late_readings()),
    ):
        Lake(spark, root).bronze.append(df, load_id)
    return Lake(spark, root).bronze.read()


def alert_changes_after_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised, retracted or reclassified by late data. Only meters with late readings can be affected."""
    data = Dataset(spark, data_dir)
    history_df = materialize(
        only(data.readings(), materialize(find_affected_meters(data.late_readings())))
    )
    old_alerts_df, new_alerts_df = (
        build_anomaly_alerts(build_silver_readings(readings_df, data.households()))
        for readings_df in (history_df, history_df.unionByName(data.late_readings()))
    )
    return diff_alerts(old_alerts_df, new_alerts_df)


def monthly_restatements(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-01",
    closed_at: datetime = datetime(2024, 2, 1, 12),
) -> DataFrame:
    """Find households whose monthly total has changed since the billing period closed."""
    readings_df = Dataset(spark, data_dir).all_readings()
    # Imputation only uses earlier readings and well-formed timestamps sort lexicographically, so skip later months.
    current_df = readings_df.filter(col("timestamp") < f"{month}-32")
    as_of_close_df = current_df.filter(
        col("_ingestion_time") < timestamp_ntz_literal(closed_at)
    )
    return find_restatements(
        imputed_readings(as_of_close_df), imputed_readings(current_df), month
    )


def consumption_by_household_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the household history (SCD Type 2) and aggregate monthly consumption by the version valid at the time."""
    data = Dataset(spark, data_dir)
    root = output_dir or create_scratch_folder(spark)
    versions_df = build_household_history(
        data.households(), data.table("household_updates")
    )
    history_table = BucketedTable(
        spark,
        f"{root}/household_history",
        versions_df.schema,
        ["household_id", "valid_from"],
    )
    history_table.replace(versions_df)
    return aggregate_usage_by_version(
        imputed_readings(data.readings()), history_table.read()
    )
