"""Data quality queries: rejected and late records, missing readings, and faulty meters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.functions.clock import SECONDS_PER_DAY, HOURS_PER_WEEK
from wattloom.operators import audit, coverage, episodes, recovery, sketches
from wattloom.operators.cleaning import parse_readings
from wattloom.operators.households import find_household_issues, join_households
from wattloom.operators.silver import build_flagged_readings, imputed_readings
from wattloom.settings import ALLOWED_LATENESS_SECONDS
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import materialize, create_scratch_folder
from wattloom.sources.tables import MonthlyTable, Table


def quarantine_bad_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every reading that Silver would drop or mark invalid, with its rejection reason and source file."""
    rejected_df = audit.find_rejected_readings(Dataset(spark, data_dir).readings())
    path = f"{output_dir or create_scratch_folder(spark)}/quarantine"
    quarantine_table = MonthlyTable(spark, path, rejected_df.schema, ["ingestion_time"])
    quarantine_table.replace(rejected_df)
    return quarantine_table.read()


def recover_quarantined_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write recoverable quarantined readings as a corrections batch, and report what each would add."""
    root = output_dir or create_scratch_folder(spark)
    parsed_df = parse_readings(Dataset(spark, data_dir).readings())
    recovered_df = materialize(
        recovery.recover_readings(
            quarantine_bad_readings(spark, data_dir, root), parsed_df
        )
    )
    Table(spark, f"{root}/corrections", schemas.ARRIVALS).replace(
        recovery.recovered_to_arrivals(recovered_df)
    )
    return recovered_df


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines that repeat a header or do not have exactly four fields."""
    return audit.find_malformed_lines(
        Dataset(spark, data_dir).table("reading_file_lines")
    )


def silver_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned readings, and how many of them were invalid, imputed or flagged."""
    return audit.summarize_quality(
        build_flagged_readings(Dataset(spark, data_dir).readings())
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's ingested rows into dropped, superseded and kept counts."""
    return audit.reconcile_loads(Dataset(spark, data_dir).readings())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how duplicate readings differ, and where an invalid one superseded a valid one."""
    return audit.summarize_duplicates(
        parse_readings(Dataset(spark, data_dir).readings())
    )


def arrival_lateness(
    spark: SparkSession, data_dir: str, allowed_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Compute each reading's delay from event time to ingestion time, and flag late arrivals."""
    return audit.compute_lateness(
        parse_readings(Dataset(spark, data_dir).readings()), allowed_seconds
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily lateness quantiles, for choosing and monitoring a watermark."""
    return sketches.estimate_lateness_quantiles(arrival_lateness(spark, data_dir))


def watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings would have been dropped by watermarks from six hours to two weeks."""
    return audit.compute_watermark_losses(arrival_lateness(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of valid readings per house type and month, for setting validation thresholds."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_reading_quantiles(
        join_households(imputed_readings(dataset.readings()), dataset.households())
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters reporting in each city, per day and per trailing week."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_active_meters(
        parse_readings(dataset.readings()), dataset.households()
    )


def household_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown households, households without readings, and invalid household attributes."""
    dataset = Dataset(spark, data_dir)
    return find_household_issues(
        imputed_readings(dataset.readings()), dataset.households()
    )


def meter_household_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each meter's household assignments."""
    return imputed_readings(
        Dataset(spark, data_dir).readings(), per_meter=episodes.household_periods
    )


def fill_missing_hours(
    spark: SparkSession, data_dir: str, max_gap_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return each meter's readings, with forward-filled rows added for missing hours."""
    filled_df = coverage.fill_hourly_gaps(
        imputed_readings(Dataset(spark, data_dir).readings()), max_gap_hours
    )
    return filled_df.select(
        "meter_id",
        "household_id",
        "timestamp",
        "units_consumed",
        "is_imputed",
        "is_added",
    )


def gap_filled_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, gap-filled to avoid undercounting and split into measured, imputed and added energy."""
    return coverage.summarize_filled_days(fill_missing_hours(spark, data_dir))


def impute_by_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate invalid readings from both neighbours, alongside the forward-filled value and its age."""
    return imputed_readings(
        Dataset(spark, data_dir).readings(), per_meter=coverage.interpolate_invalid
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's ranges of missing hours, so that they can be requested for backfill."""
    return coverage.find_gaps(imputed_readings(Dataset(spark, data_dir).readings()))


def meter_completeness(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2023, 12, 25),
    last_date: date = date(2024, 3, 3),
) -> DataFrame:
    """Count the hours with a measured reading per meter and day, including days with no data."""
    return coverage.compute_completeness(
        Dataset(spark, data_dir).readings(), first_date, last_date
    )


def silent_meters(
    spark: SparkSession, data_dir: str, allowed_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find meters whose latest reading is older than ``allowed_seconds`` (one day by default)."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_silent_meters(
        dataset.readings(), dataset.households(), allowed_seconds
    )


def stuck_meter_runs(
    spark: SparkSession, data_dir: str, least_run: int = 6
) -> DataFrame:
    """Find runs of consecutive readings in which a meter reports the same non-zero value."""
    bronze_df = Dataset(spark, data_dir).readings()
    return imputed_readings(
        bronze_df,
        per_meter=lambda readings_df: episodes.find_stuck_runs(readings_df, least_run),
    )
