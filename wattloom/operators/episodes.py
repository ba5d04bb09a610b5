"""Periods derived from runs of consecutive meter readings: outages, stuck sensors and household assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattloom.operators.runs import as_pieces, first_in_run, merge_runs
from wattloom.settings import STANDARD_RULES


def household_periods(readings: DataFrame) -> DataFrame:
    """Return one row per continuous meter-to-household assignment. The current one has a null ``valid_to``."""
    segments = as_pieces(readings, col("household_id")).withColumnRenamed(
        "units_consumed", "total_kwh"
    )
    return merge_runs(segments, [F.sum("total_kwh").alias("total_kwh")]).select(
        "meter_id",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("state").alias("household_id"),
        "readings",
        "total_kwh",
    )


def find_stuck_runs(readings: DataFrame, least_run: int = 6) -> DataFrame:
    """Return runs of at least ``least_run`` consecutive valid readings with the same positive value.

    Invalid readings are skipped, so imputed values neither form nor end a run.
    """
    segments = as_pieces(readings.filter("is_valid"), col("units_consumed_raw"))
    runs = merge_runs(
        segments, keep=(col("state") > 0) & (col("readings") >= least_run)
    )
    return runs.select(
        "meter_id",
        "run_start",
        "run_end",
        "readings",
        col("state").alias("units_consumed"),
    )


def outages(measured: DataFrame, least_run: int = STANDARD_RULES.zero_run) -> DataFrame:
    """Return one row per run of at least ``least_run`` consecutive zero readings.

    ``lost_kwh`` assumes that consumption would have continued at the meter's pre-outage rolling mean.
    """
    runs = merge_runs(
        as_pieces(measured, col("units_consumed") == 0),
        [first_in_run("household_id"), first_in_run("rolling_avg_7d")],
        keep=col("readings") >= least_run,
        states=col("state"),
    )
    return runs.select(
        "meter_id",
        col("run_start").alias("outage_start"),
        col("run_end").alias("outage_end"),
        "household_id",
        "readings",
        col("next_start").alias("restored_at"),
        (col("readings") * col("rolling_avg_7d")).alias("lost_kwh"),
    )
