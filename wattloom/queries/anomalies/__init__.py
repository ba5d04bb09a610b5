"""Anomaly queries: outages, baselines, incidents, dashboards, and rule evaluation against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.clock import SECONDS_PER_HOUR
from wattloom.operators import alerts, baselines, episodes, evaluation, supply
from wattloom.operators.households import join_households
from wattloom.operators.rollups import daily_totals
from wattloom.operators.silver import (
    build_flagged_readings,
    imputed_readings,
    build_measured_readings,
    build_silver_readings,
)
from wattloom.settings import STANDARD_RULES, STRICT_RULES, AnomalyRules
from wattloom.sources.dataset import Dataset
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.tables import Table


def alerts_with_custom_settings(
    spark: SparkSession, data_dir: str, rules: AnomalyRules = STRICT_RULES
) -> DataFrame:
    """Generate alerts using custom thresholds and severity bands."""
    return _alerts(Dataset(spark, data_dir), rules)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outage with its time span, how it ended and the estimated undelivered energy."""
    return build_measured_readings(
        Dataset(spark, data_dir).readings(), per_meter=episodes.outages
    )


def area_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect supply failures: periods when a large share of a city's meters read zero simultaneously."""
    data = Dataset(spark, data_dir)
    hourly_df = build_flagged_readings(
        data.readings(),
        per_meter=lambda df: supply.flag_outage_hours(
            join_households(df, data.households())
        ),
    )
    return supply.find_area_outages(hourly_df)


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which meters are on the same supply line from their shared outages."""
    return supply.infer_supply_groups(
        outage_episodes(spark, data_dir), Dataset(spark, data_dir).households()
    )


def weekly_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each meter's baseline consumption for every hour of the week."""
    baseline_df = build_flagged_readings(
        Dataset(spark, data_dir).readings(), per_meter=baselines.hour_of_week_baseline
    )
    table = Table(
        spark,
        f"{output_dir or create_scratch_folder(spark)}/weekly_baseline",
        baseline_df.schema,
    )
    table.replace(baseline_df)
    return table.read()


def clipped_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-of-week baselines that are robust to outliers."""
    return imputed_readings(
        Dataset(spark, data_dir).readings(), per_meter=baselines.clipped_baseline
    )


def deviations_from_past_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that deviate from the same hour in previous weeks."""
    return imputed_readings(
        Dataset(spark, data_dir).readings(), per_meter=baselines.off_past_weeks
    )


def sustained_consumption_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose consumption has halved for a week, which may indicate tampering, a fault or a vacant home."""
    return baselines.find_sustained_drops(
        daily_totals(imputed_readings(Dataset(spark, data_dir).readings()))
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, gap_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each meter's alerts into incidents, so a burst of alerts triggers only one notification."""
    return alerts.group_alerts_into_incidents(
        _alerts(Dataset(spark, data_dir)), gap_seconds
    )


def alert_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily alerts per city by type and severity, relative to the number of reporting meters."""
    data = Dataset(spark, data_dir)
    return alerts.count_daily_city_alerts(
        build_silver_readings(data.readings(), data.households())
    )


def top_alerting_meters(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the meters with the most severe alerts in each city and month, for field crews to inspect."""
    data = Dataset(spark, data_dir)
    return alerts.rank_meters_by_alerts(
        build_silver_readings(data.readings(), data.households()), count
    )


def detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three anomaly rules against the labelled readings."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluate_rules(
        build_measured_readings(data.readings()), _load_verdicts(data)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and accuracy over a range of thresholds, and flag the best threshold for each rule."""
    data = Dataset(spark, data_dir)
    return evaluation.sweep_thresholds(
        build_measured_readings(data.readings()), _load_verdicts(data)
    )


def severity_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often alerts of each magnitude are true positives."""
    data = Dataset(spark, data_dir)
    return evaluation.calibrate_severity(_alerts(data), _load_verdicts(data))


def sample_alerts_for_review(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a random sample of unlabelled alerts, stratified by type and severity, to expand the labelled set."""
    data = Dataset(spark, data_dir)
    return evaluation.sample_unlabelled(
        _alerts(data), _load_verdicts(data), per_stratum, seed
    )


def _alerts(data: Dataset, rules: AnomalyRules = STANDARD_RULES) -> DataFrame:
    return alerts.build_anomaly_alerts(
        build_silver_readings(data.readings(), data.households(), rules), rules
    )


def _load_verdicts(data: Dataset) -> DataFrame:
    return evaluation.final_verdicts(data.table("anomaly_labels"))
