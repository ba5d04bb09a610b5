"""Billing and capacity planning queries: consumption by household and time of use."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import billing
from wattloom.operators.households import compare_declared_to_actual, join_households
from wattloom.operators.silver import build_flagged_readings, imputed_readings
from wattloom.sources.dataset import Dataset


def billing_determinants(
    spark: SparkSession,
    data_dir: str,
    day_band: range = billing.DAY_BAND,
    peak_band: range = billing.PEAK_BAND,
) -> DataFrame:
    """Compute each household's monthly energy by time-of-use band, peak hourly demand and imputed portion."""
    return billing.compute_billing_determinants(
        imputed_readings(Dataset(spark, data_dir).readings()), day_band, peak_band
    )


def declared_vs_actual_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each household's declared daily consumption with its metered consumption."""
    data = Dataset(spark, data_dir)
    return compare_declared_to_actual(
        imputed_readings(data.readings()), data.households()
    )


def household_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each household's monthly consumption among households with the same house type and city."""
    data = Dataset(spark, data_dir)
    return billing.rank_among_peers(
        imputed_readings(data.readings()), data.households()
    )
