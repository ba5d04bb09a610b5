"""Queries that build the Bronze, Silver and Gold layers, individually or end to end."""

from contextlib import suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, zeroifnull

from wattloom.functions.clock import HOURS_PER_WEEK, format_month
from wattloom.functions.numbers import sum_columns
from wattloom.operators import rollups
from wattloom.operators.alerts import build_anomaly_alerts
from wattloom.operators.households import join_households
from wattloom.operators.landing import DELIVERED_FIELDS
from wattloom.operators.silver import (
    build_flagged_readings,
    imputed_readings,
    build_silver_readings,
)
from wattloom.plans import gold
from wattloom.plans.bronze import DATE_COLUMN, ingest
from wattloom.plans.lake import Lake
from wattloom.plans.silver import build_silver, write_silver
from wattloom.settings import AnomalyRules
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import materialize, create_scratch_folder
from wattloom.sources.tables import TARGET_FILE_BYTES

# Ingestion timestamp for the latest source files (those in reading_file_lines).
LOAD_TIME = datetime(2024, 3, 6, 6)


def gold_hourly_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean, minimum, maximum and total consumption per meter and hour."""
    hourly_df = imputed_readings(
        Dataset(spark, data_dir).readings(), per_meter=rollups.hourly_consumption
    )
    return _publish(gold.HOURLY, hourly_df, output_dir)


def gold_daily_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each meter's daily total, mean reading, anomaly count and peak hour."""
    daily_df = build_flagged_readings(
        Dataset(spark, data_dir).readings(), per_meter=rollups.meter_days
    )
    return _publish(gold.DAILY, rollups.daily_consumption(daily_df), output_dir)


def gold_monthly_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly totals and anomaly rates per household."""
    daily_df = build_flagged_readings(
        Dataset(spark, data_dir).readings(), per_meter=rollups.meter_days
    )
    return _publish(gold.MONTHLY, rollups.monthly_consumption(daily_df), output_dir)


def gold_consumption_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily consumption with its seven-day moving average and each meter's city and house type."""
    data = Dataset(spark, data_dir)
    daily_df = join_households(
        build_flagged_readings(data.readings(), per_meter=rollups.meter_days),
        data.households(),
        "date",
    )
    return _publish(gold.TRENDS, rollups.consumption_trends(daily_df), output_dir)


def gold_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one alert per detected anomaly, sorted by timestamp, with expected value, percentage and severity."""
    data = Dataset(spark, data_dir)
    # Materialize first: the sort samples its input, which would otherwise evaluate the anomaly rules twice.
    alerts_df = materialize(
        build_anomaly_alerts(build_silver_readings(data.readings(), data.households()))
    )
    return _publish(gold.ALERTS, alerts_df, output_dir)


def gold_publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five Gold tables from the Silver table and return the row count and total energy of each."""
    return gold.summarize_gold(_build_lake_with_gold(spark, data_dir, output_dir).gold)


def layer_balance_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly energy totals and anomaly counts between the Silver and Gold tables."""
    lake = _build_lake_with_gold(spark, data_dir, output_dir)
    return gold.reconcile_gold(lake.silver, lake.gold)


def compact_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date = date(2024, 3, 1),
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write Bronze with one file per delivery, compact partitions older than ``before``, and return per-date stats."""
    bronze = Lake(spark, output_dir or create_scratch_folder(spark)).bronze
    bronze.start_with(Dataset(spark, data_dir).readings(), file_per_delivery=True)
    files_before_df = materialize(
        bronze.file_sizes().select(DATE_COLUMN, col("files").alias("files_before"))
    )
    bronze.compact(before, file_bytes)
    files_after_df = bronze.file_sizes().select(
        DATE_COLUMN, col("files").alias("files_after")
    )
    partition_stats_df = (
        bronze.read()
        .groupBy(DATE_COLUMN)
        .agg(
            (col(DATE_COLUMN) < before).alias("is_compacted"),
            count("*").alias("row_count"),
            count_distinct("_source_file").alias("source_files"),
            F.sum(
                sum_columns(zeroifnull(length(name)) for name in DELIVERED_FIELDS)
            ).alias("text_chars"),
        )
    )
    return partition_stats_df.join(files_before_df, DATE_COLUMN).join(
        files_after_df, DATE_COLUMN
    )


def _publish(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    table = gold.get_gold_table(spark, output_dir or create_scratch_folder(spark), name)
    table.replace(rows)
    return table.read()


def _build_lake_with_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    data = Dataset(spark, data_dir)
    lake = Lake(spark, output_dir or create_scratch_folder(spark))
    write_silver(data.readings(), data.households(), lake.silver)
    gold.build_gold(lake.silver, lake.gold)
    return lake
