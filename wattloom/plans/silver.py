"""Silver layer: one cleaned, enriched and anomaly-flagged row per meter and timestamp."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.concurrency import run_concurrently
from wattloom.operators.audit import quality_counts
from wattloom.operators.cleaning import READING_KEY, parse_readings
from wattloom.operators.households import HOUSEHOLD_ATTRIBUTES
from wattloom.operators.series import profile_fleet
from wattloom.operators.silver import build_silver_by_meter
from wattloom.operators.sizing import small_splits
from wattloom.plans.bronze import Bronze
from wattloom.settings import STANDARD_RULES, AnomalyRules
from wattloom.sources.tables import (
    DEFAULT_FORMAT,
    BucketedMonthlyTable,
    Version,
    checksum,
)


class SilverTable(BucketedMonthlyTable):
    """The Silver table, bucketed by meter and partitioned by month.

    Each row stores the ingestion time of the record kept by deduplication, so new loads merge without rereading Bronze.
    The table state records the rules, household checksum and Bronze version that the rows were built from.
    """

    private_columns = ("ingestion_time",)

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schemas.SILVER}, ingestion_time timestamp_ntz",
            READING_KEY,
            table_format,
        )


def build_silver(
    bronze: Bronze,
    households_df: DataFrame,
    silver: SilverTable,
    rules: AnomalyRules = STANDARD_RULES,
) -> dict[str, int]:
    """Rebuild Silver from the active Bronze rows. Return the total, invalid, imputed and flagged row counts."""
    return write_silver(
        bronze.read_in_force(), households_df, silver, rules, bronze.version
    )


def write_silver(
    bronze_df: DataFrame,
    households_df: DataFrame,
    silver: SilverTable,
    rules: AnomalyRules = STANDARD_RULES,
    source_version: Version | None = None,
) -> dict[str, int]:
    """Rebuild Silver like :func:`build_silver`, but from any DataFrame of Bronze rows."""
    fleet_profile, checksum_value = run_concurrently(
        silver.spark,
        lambda: profile_fleet(bronze_df),
        lambda: household_checksum(households_df),
    )
    silver_df = build_silver_by_meter(
        parse_readings(bronze_df), fleet_profile, households_df, rules
    )
    lineage = {
        "source": source_version,
        "rules": asdict(rules),
        "households": checksum_value,
    }
    with small_splits(bronze_df.sparkSession):
        return silver.replace(
            silver_df, quality_counts(), shuffle=fleet_profile.busy is None, **lineage
        )


def household_checksum(households_df: DataFrame) -> int:
    """Return a checksum of household IDs and attributes for change detection."""
    return households_df.agg(
        checksum(["household_id", *HOUSEHOLD_ATTRIBUTES])
    ).collect()[0][0]
