"""Gold layer: the five business tables."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull

from wattloom import schemas
from wattloom.concurrency import map_concurrently
from wattloom.functions.clock import month_start, format_month
from wattloom.functions.numbers import TOLERANCE
from wattloom.operators import rollups
from wattloom.operators.alerts import build_anomaly_alerts
from wattloom.operators.anomalies import flag_count
from wattloom.operators.series import roll_up_by_meter
from wattloom.operators.sizing import small_splits
from wattloom.settings import STANDARD_RULES, AnomalyRules
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import (
    DEFAULT_FORMAT,
    BucketedMonthlyTable,
    BucketedTable,
    ChronologicalTable,
    MonthlyTable,
    PartitionedTable,
    Table,
)

HOURLY = "hourly_consumption"
DAILY = "daily_consumption"
MONTHLY = "monthly_consumption"
TRENDS = "consumption_trends"
ALERTS = "anomaly_alerts"


@dataclass(frozen=True)
class GoldSpec:
    """A Gold table's schema, file layout and sort order, and the names of its period and energy columns."""

    schema: str
    layout: type[PartitionedTable]
    order: tuple[str, ...]
    period: str
    energy: str


GOLD_SPECS = {
    HOURLY: GoldSpec(
        schemas.HOURLY,
        BucketedMonthlyTable,
        ("meter_id", "hour_start"),
        "hour_start",
        "sum_kwh",
    ),
    DAILY: GoldSpec(
        schemas.DAILY, MonthlyTable, ("date", "meter_id"), "date", "total_kwh_daily"
    ),
    MONTHLY: GoldSpec(
        schemas.MONTHLY,
        BucketedTable,
        ("household_id", "month"),
        "month",
        "total_kwh_monthly",
    ),
    TRENDS: GoldSpec(
        schemas.TRENDS, BucketedTable, ("meter_id", "date"), "date", "total_kwh_daily"
    ),
    ALERTS: GoldSpec(
        schemas.ALERTS,
        ChronologicalTable,
        ("timestamp", "meter_id"),
        "timestamp",
        "units_consumed",
    ),
}


def get_gold_table(
    spark: SparkSession, root: str, name: str, table_format: str = DEFAULT_FORMAT
) -> PartitionedTable:
    """Return the named Gold table, stored in its own directory under ``root``."""
    spec = GOLD_SPECS[name]
    return spec.layout(spark, f"{root}/{name}", spec.schema, spec.order, table_format)


def get_gold_tables(
    spark: SparkSession, root: str, table_format: str = DEFAULT_FORMAT
) -> dict[str, PartitionedTable]:
    """Return all five Gold tables under ``root``, keyed by name."""
    return {
        name: get_gold_table(spark, root, name, table_format) for name in GOLD_SPECS
    }


def compute_gold_rows(
    silver_df: DataFrame, rules: AnomalyRules = STANDARD_RULES
) -> dict[str, DataFrame]:
    """Derive the five Gold DataFrames from persisted Silver rows, keyed by table name.

    Silver is scanned four times, each with column pruning: for per-meter sizes, hourly aggregates, alerts, and the daily
    aggregates shared by the other three tables. The hourly output is partitioned by meter to match its table layout.
    """
    with small_splits(silver_df.sparkSession):
        daily_df = materialize(rollups.meter_days(silver_df, rollups.TREND_ATTRIBUTES))
    return {
        HOURLY: roll_up_by_meter(silver_df, rollups.hourly_consumption),
        DAILY: rollups.daily_consumption(daily_df),
        MONTHLY: rollups.monthly_consumption(daily_df),
        TRENDS: rollups.consumption_trends(daily_df),
        ALERTS: build_anomaly_alerts(silver_df, rules),
    }


def build_gold(
    silver: Table, gold: Mapping[str, Table], rules: AnomalyRules = STANDARD_RULES
) -> dict[str, int]:
    """Rebuild the five Gold tables from the Silver table and return the row count of each."""
    return prepare_gold(silver, gold, rules)()


def prepare_gold(
    silver: Table, gold: Mapping[str, Table], rules: AnomalyRules
) -> Callable[[], dict[str, int]]:
    """Compute the intermediate results shared by the Gold tables and return a callable that writes the tables."""
    gold_dfs = compute_gold_rows(silver.read(), rules)
    lineage = {"source": silver.version, "rules": asdict(rules)}

    def write_table(name: str) -> int:
        return gold[name].replace(gold_dfs[name], shuffle=name != HOURLY, **lineage)[
            "total_rows"
        ]

    def write_all_tables() -> dict[str, int]:
        with small_splits(silver.spark):
            return map_concurrently(silver.spark, GOLD_SPECS, write_table)

    return write_all_tables


def summarize_gold(gold: Mapping[str, Table]) -> DataFrame:
    """Return one row per Gold table with its row count and total energy."""
    summary_dfs = (
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(GOLD_SPECS[name].energy)).alias("total_kwh"),
        )
        for name, table in gold.items()
    )
    return reduce(DataFrame.union, summary_dfs)


def reconcile_gold(silver: Table, gold: Mapping[str, Table]) -> DataFrame:
    """Reconcile monthly energy totals and anomaly counts between the Silver and Gold tables.

    Mismatches occur when a table has missed an update, or after a backfill of only some dates.
    """
    sources = [
        (
            silver,
            "timestamp",
            {
                "silver_kwh": F.sum("units_consumed"),
                "silver_flags": F.sum(flag_count()),
            },
        ),
        (
            gold[DAILY],
            "date",
            {
                "daily_kwh": F.sum("total_kwh_daily"),
                "daily_anomalies": F.sum("anomaly_count"),
            },
        ),
        (gold[MONTHLY], "month", {"monthly_kwh": F.sum("total_kwh_monthly")}),
        (gold[ALERTS], "timestamp", {"alerts": count("*")}),
    ]
    monthly_dfs = (
        table.read()
        .groupBy(month_start(col(period_col)).alias("month"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        for table, period_col, aggregations in sources
    )
    energy_cols = ["silver_kwh", "daily_kwh", "monthly_kwh"]
    anomaly_cols = ["silver_flags", "daily_anomalies", "alerts"]
    energy_matches = greatest(*energy_cols) - least(
        *energy_cols
    ) <= TOLERANCE * greatest(*energy_cols)
    return (
        reduce(lambda left, right: left.join(right, "month", "full"), monthly_dfs)
        .fillna(0)
        .select(format_month(col("month")).alias("month"), *energy_cols, *anomaly_cols)
        .withColumn(
            "is_balanced",
            energy_matches & (greatest(*anomaly_cols) == least(*anomaly_cols)),
        )
    )
