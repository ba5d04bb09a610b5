"""Forecast persistence: a Gold table of issued forecasts, and a saved model that is reused across runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom import schemas
from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.learning import daily_forecast
from wattloom.learning.linear import LinearModel
from wattloom.operators.forecasts import moving_average_forecast
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import DEFAULT_FORMAT, DailyTable

FORECAST_TABLE = "daily_forecast"
FORECAST_KEY = ["meter_id", "forecast_date"]


def get_forecast_table(
    spark: SparkSession, gold_root: str, table_format: str = DEFAULT_FORMAT
) -> DailyTable:
    """Return the table of issued forecasts, stored alongside the other Gold tables."""
    return DailyTable(
        spark,
        f"{gold_root}/{FORECAST_TABLE}",
        schemas.FORECAST,
        ["forecast_date", "meter_id"],
        table_format,
    )


def publish_forecast(
    table: DailyTable, totals_df: DataFrame, issued_at: datetime
) -> None:
    """Insert the moving-average forecast for the run date and update the actuals of earlier forecasts.

    Issued forecasts are never revised, so reruns are idempotent. Only date partitions with a new row
    or a changed actual are written.

    Args:
        table: The table of issued forecasts.
        totals_df: ``total_kwh`` per meter and date, as of the run time.
        issued_at: The run timestamp.
    """
    table.create_if_absent()
    table.recover()
    run_date = issued_at.date()
    existing_df = table.read()
    history_df = materialize(totals_df.filter(col("date") < run_date))
    inserts_df = (
        moving_average_forecast(history_df)
        .filter(col("forecast_date") == run_date)
        .withColumn("issued_at", timestamp_ntz_literal(issued_at))
        .join(table.read_partitions([str(run_date)]), FORECAST_KEY, "left_anti")
    )
    actuals_df = history_df.select(
        "meter_id", col("date").alias("forecast_date"), "total_kwh"
    )
    updates_df = (
        existing_df.filter(col("forecast_date") < run_date)
        .join(actuals_df, FORECAST_KEY, "left")
        .filter(~col("actual_kwh").eqNullSafe(col("total_kwh")))
        .withColumn("actual_kwh", col("total_kwh"))
    )
    table.upsert(
        materialize(inserts_df.unionByName(updates_df.drop("total_kwh"))), FORECAST_KEY
    )


def train_forecast_model(
    totals_df: DataFrame, path: str, train_before: date = date.max
) -> None:
    """Train the fleet-wide next-day model on daily totals before ``train_before`` and save it to ``path``."""
    examples_df = materialize(
        daily_forecast.build_forecast_examples(
            totals_df.filter(col("date") < train_before)
        )
    )
    daily_forecast.train(examples_df).save(totals_df.sparkSession, path)


def forecast_from_model(
    path: str, totals_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Use a saved model to forecast each date in the range, past or future, that has totals for the prior seven days."""
    examples_df = daily_forecast.build_forecast_examples(
        daily_forecast.add_forecast_dates(totals_df)
    )
    model = LinearModel.load(totals_df.sparkSession, path)
    return daily_forecast.predict(
        examples_df.filter(col("forecast_date").between(start_date, end_date)), model
    )
