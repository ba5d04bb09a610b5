"""Anomaly alerts, one per flagged reading and rule, and the derived views used by operations teams."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    element_at,
    equal_null,
    explode,
    floor,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from wattloom import schemas
from wattloom.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    format_month,
    seconds_between,
)
from wattloom.functions.frames import cumulative_frame
from wattloom.functions.numbers import TOLERANCE, round_half_up, sum_columns
from wattloom.operators.anomalies import FLAG_COLUMNS, flag_count, has_flag
from wattloom.operators.ranking import top_per_group
from wattloom.settings import STANDARD_RULES, AnomalyRules

ALERT_KEY = ["meter_id", "timestamp", "anomaly_type"]
SEVERITIES = ("LOW", "MEDIUM", "HIGH")


def build_anomaly_alerts(
    silver: DataFrame, rules: AnomalyRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per Silver reading and true flag, with its expected value, percentage deviation and severity."""
    anomaly_types = array_compact(
        array(*(when(col(flag), name) for name, flag in FLAG_COLUMNS.items()))
    )
    return (
        _add_severity_columns(silver.filter(has_flag()), rules)
        .withColumn("anomaly_type", explode(anomaly_types))
        .select(*schemas.column_names(schemas.ALERTS))
    )


def expected_value() -> Column:
    """Return the expected reading: the rolling mean, falling back to one hour of the declared daily consumption."""
    return coalesce("rolling_avg_7d", col("avg_daily_consumption") / HOURS_PER_DAY)


def deviation_pct(value: Column, expected: Column) -> Column:
    """Return the signed percentage deviation, rounded to two decimals; null unless ``expected`` is positive."""
    return when(
        expected > TOLERANCE, round_half_up((value - expected) / expected * 100, 2)
    )


def severity(percentage: Column, rules: AnomalyRules = STANDARD_RULES) -> Column:
    """Map the absolute value of a percentage deviation to a severity level; null maps to LOW."""
    abs_pct = F.abs(percentage)
    return (
        when(abs_pct >= rules.high_pct, "HIGH")
        .when(abs_pct >= rules.medium_pct, "MEDIUM")
        .otherwise("LOW")
    )


def diff_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the alerts that were RAISED, WITHDRAWN or REGRADED between two versions of the alert table."""
    before, after = (
        alerts.select(
            *ALERT_KEY,
            col("severity").alias(f"{prefix}_severity"),
            col("units_consumed").alias(f"{prefix}_units"),
        )
        for prefix, alerts in (("old", old), ("new", new))
    )
    change_type = when(isnull("old_severity"), "RAISED").when(
        isnull("new_severity"), "WITHDRAWN"
    )
    return (
        before.join(after, ALERT_KEY, "full")
        .filter(~equal_null("old_severity", "new_severity"))
        .select(
            *ALERT_KEY,
            change_type.otherwise("REGRADED").alias("change"),
            "old_severity",
            "new_severity",
            "old_units",
            "new_units",
        )
    )


def group_alerts_into_incidents(
    alerts: DataFrame, gap_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each meter's alerts into incidents; a gap of more than ``gap_seconds`` starts a new one.

    Alerts in the same ``gap_seconds``-wide time bucket always belong to the same incident. They are pre-aggregated,
    so a meter's window partition has only a few rows per day regardless of its alert volume.
    """
    severities = array(*map(lit, SEVERITIES))
    time_bucket = floor(epoch_seconds(col("timestamp")) / max(gap_seconds, 1))
    buckets = alerts.groupBy("meter_id", time_bucket).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("alerts"),
        count_distinct("timestamp").alias("readings"),
        *(bool_or(col("anomaly_type") == name).alias(name) for name in FLAG_COLUMNS),
        F.max(array_position(severities, col("severity"))).cast("int").alias("level"),
        F.max(F.abs("deviation_pct")).alias("largest_pct"),
    )

    meter_window = Window.partitionBy("meter_id").orderBy("first")
    gap = seconds_between(lag("last").over(meter_window), col("first"))
    return (
        buckets.withColumn("pause", gap)
        .withColumn(
            "incident",
            count_if(col("pause") > gap_seconds).over(cumulative_frame(meter_window)),
        )
        .groupBy("meter_id", "incident")
        .agg(
            F.min("first").alias("incident_start"),
            F.max("last").alias("incident_end"),
            F.sum("alerts").alias("alerts"),
            F.sum("readings").alias("readings"),
            concat_ws(
                ",", *(when(bool_or(name), name) for name in sorted(FLAG_COLUMNS))
            ).alias("anomaly_types"),
            element_at(severities, F.max("level")).alias("severity"),
            F.max("largest_pct").alias("max_abs_deviation_pct"),
        )
        .drop("incident")
    )


def count_daily_city_alerts(
    silver: DataFrame, rules: AnomalyRules = STANDARD_RULES
) -> DataFrame:
    """Count reporting meters, alerted meters, and alerts by type and by severity for each city and date."""
    type_counts = {
        f"{name.lower()}_alerts": count_if(flag) for name, flag in FLAG_COLUMNS.items()
    }
    counts = type_counts | {
        f"{name.lower()}_alerts": _count_alerts_with_severity(name)
        for name in reversed(SEVERITIES)
    }
    return (
        _add_severity_columns(silver, rules)
        .groupBy("city", to_date("timestamp").alias("date"), "meter_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("reporting_meters"),
            count_if(sum_columns(map(col, type_counts)) > 0).alias("alerted_meters"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def rank_meters_by_alerts(
    silver: DataFrame, top_n: int = 10, rules: AnomalyRules = STANDARD_RULES
) -> DataFrame:
    """Return the ``top_n`` meters per city and month, ranked by HIGH, then MEDIUM, then total alert count."""
    totals = {
        "high_alerts": _count_alerts_with_severity("HIGH"),
        "medium_alerts": _count_alerts_with_severity("MEDIUM"),
        "alerts": F.sum(flag_count()),
    }
    meter_totals = (
        _add_severity_columns(silver.filter(has_flag()), rules)
        .groupBy("city", format_month(col("timestamp")).alias("month"), "meter_id")
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            F.max("timestamp").alias("last_alert"),
        )
    )
    ranked = top_per_group(
        meter_totals, ["city", "month"], [*map(desc, totals), asc("meter_id")], top_n
    )
    return ranked.select("city", "month", "position", "meter_id", *totals, "last_alert")


def _count_alerts_with_severity(level: str) -> Column:
    """Count alerts of a severity by aggregating over readings; all alerts of a reading share its severity."""
    return F.sum(when(col("severity") == level, flag_count()).otherwise(0))


def _add_severity_columns(silver: DataFrame, rules: AnomalyRules) -> DataFrame:
    """Add ``expected_value``, ``deviation_pct`` and ``severity``.

    Rounding is slow, so the percentage is computed only for flagged rows.
    """
    percentage = when(
        has_flag(), deviation_pct(col("units_consumed"), expected_value())
    )
    with_deviation = silver.withColumns(
        {"expected_value": expected_value(), "deviation_pct": percentage}
    )
    return with_deviation.withColumn("severity", severity(col("deviation_pct"), rules))
