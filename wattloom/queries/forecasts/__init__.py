"""Next-day and next-week forecasts, and their backtests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom import schemas
from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.operators.rollups import daily_totals
from wattloom.operators.silver import imputed_readings
from wattloom.plans.forecasts import FORECAST_TABLE, publish_forecast
from wattloom.plans.lake import Lake
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import create_scratch_folder

NIGHTLY_RUNS = tuple(datetime(2024, 3, day, 1) for day in (2, 3, 4))


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(imputed_readings(Dataset(spark, data_dir).readings()))
