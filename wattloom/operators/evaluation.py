"""Evaluate the anomaly rules against verdicts from field staff, and sample unlabelled alerts for review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.operators import anomalies
from wattloom.operators.alerts import ALERT_KEY
from wattloom.operators.cleaning import READING_KEY
from wattloom.operators.ranking import top_per_group
from wattloom.settings import STANDARD_RULES, AnomalyRules
from wattloom.sources.scratch import materialize

NORMAL = "NORMAL"

# Thresholds to sweep for each rule: multiples of the rolling mean, run lengths and standard deviations, respectively.
CANDIDATE_THRESHOLDS = {
    "SPIKE": (2, 2.5, 3, 4, 5, 6),
    "ZERO_EXTENDED": (1, 2, 3, 4, 6, 12),
    "DEVIATION": (1.5, 2, 2.5, 3),
}

# Lower bounds of the deviation percentage bands used to compare alerts with verdicts.
CALIBRATION_BANDS = (0, 25, 50, 75, 100, 150, 200, 300, 500)


def final_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest valid verdict for each labelled reading, breaking ties by highest ``label_id``."""
    valid_labels = labels.withColumnRenamed("reading_at", "timestamp").filter(
        (col("meter_id") != "")
        & isnotnull("timestamp")
        & col("verdict").isin(NORMAL, *anomalies.FLAG_COLUMNS)
    )
    latest_labels = top_per_group(
        valid_labels, READING_KEY, [desc("reviewed_at"), desc("label_id")], 1
    )
    return latest_labels.select(*READING_KEY, "verdict")


def evaluate_rules(
    features: DataFrame, verdicts: DataFrame, rules: AnomalyRules = STANDARD_RULES
) -> DataFrame:
    """Compute each rule's true positives, false negatives, false positives, recall and precision on labelled readings."""
    thresholds = {
        "SPIKE": [rules.spike_factor],
        "ZERO_EXTENDED": [rules.zero_run],
        "DEVIATION": [rules.deviation_sigmas],
    }
    true_positives = col("hits")
    return _score_thresholds(features, verdicts, thresholds, rules).select(
        "anomaly_type",
        true_positives,
        "misses",
        "false_alarms",
        try_divide(true_positives, true_positives + col("misses")).alias("recall"),
        try_divide(true_positives, true_positives + col("false_alarms")).alias(
            "precision"
        ),
    )


def sweep_thresholds(
    features: DataFrame,
    verdicts: DataFrame,
    thresholds: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS,
    rules: AnomalyRules = STANDARD_RULES,
) -> DataFrame:
    """Compute alert volume and F1 for each candidate threshold, and flag the best per rule (the largest on a tie)."""
    true_positives = col("hits")
    f1 = when(
        true_positives > 0,
        2 * true_positives / (2 * true_positives + col("misses") + col("false_alarms")),
    ).otherwise(0.0)
    rank_window = Window.partitionBy("anomaly_type").orderBy(
        desc("f1"), desc("threshold")
    )
    scores = _score_thresholds(features, verdicts, thresholds, rules).withColumn(
        "f1", f1
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def _score_thresholds(
    features: DataFrame,
    verdicts: DataFrame,
    thresholds: Mapping[str, Sequence[float]],
    rules: AnomalyRules,
) -> DataFrame:
    """Score every rule and threshold in a single pass. Only readings flagged by at least one candidate are joined."""
    predicates = {
        "SPIKE": lambda factor: anomalies.is_spike(factor, rules.spike_warm_up),
        "ZERO_EXTENDED": anomalies.is_zero_extended,
        "DEVIATION": anomalies.is_deviation,
    }
    candidates = [
        (name, float(threshold))
        for name, values in thresholds.items()
        for threshold in values
    ]
    flags = array(*(predicates[name](threshold) for name, threshold in candidates))
    flagged = features.select(*READING_KEY, flags.alias("flags")).filter(
        array_contains("flags", True)
    )

    def build_metrics(index: int, name: str, threshold: float):
        flag = col("flags")[index]
        verdict = col("verdict")
        true_positives = count_if(flag & (verdict == name))
        return struct(
            lit(name).alias("anomaly_type"),
            lit(threshold).alias("threshold"),
            count_if(flag).alias("flagged_rows"),
            true_positives.alias("hits"),
            (count_if(verdict == name) - true_positives).alias("misses"),
            count_if(flag & (verdict != name)).alias("false_alarms"),
        )

    metrics = array(
        *(
            build_metrics(index, *candidate)
            for index, candidate in enumerate(candidates)
        )
    )
    return (
        flagged.join(verdicts, READING_KEY, "full")
        .agg(metrics.alias("outcomes"))
        .select(inline("outcomes"))
    )


def calibrate_severity(
    alerts: DataFrame, verdicts: DataFrame, bands: Sequence[int] = CALIBRATION_BANDS
) -> DataFrame:
    """Count total, reviewed and confirmed alerts per anomaly type, absolute deviation band and severity."""
    abs_deviation_pct = zeroifnull(F.abs("deviation_pct"))
    band = coalesce(
        *(
            when(abs_deviation_pct >= lower, lower)
            for lower in sorted(bands, reverse=True)
        )
    )
    return (
        alerts.join(verdicts, READING_KEY, "left")
        .groupBy("anomaly_type", band.alias("band_from"), "severity")
        .agg(
            count("*").alias("alerts"),
            count("verdict").alias("reviewed"),
            count_if(col("verdict") != NORMAL).alias("confirmed"),
        )
        .withColumn("confirmed_share", try_divide("confirmed", "reviewed"))
    )


def sample_unlabelled(
    alerts: DataFrame, verdicts: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``per_stratum`` unlabelled alerts per anomaly type and severity.

    The alerts with the lowest seeded hashes are selected, so the sample is deterministic regardless of input
    order or task retries. ``weight`` scales sample counts up to the full stratum.
    """
    stratum_key = ["anomaly_type", "severity"]
    unlabelled = materialize(
        alerts.join(verdicts, READING_KEY, "left_anti").select(*ALERT_KEY, "severity")
    )
    stratum_sizes = unlabelled.groupBy(*stratum_key).agg(
        count("*").alias("stratum_size")
    )
    sample_order = [xxhash64(lit(seed), *ALERT_KEY), *map(col, READING_KEY)]
    stratum_size = col("stratum_size")
    return (
        top_per_group(unlabelled, stratum_key, sample_order, per_stratum)
        .join(stratum_sizes, stratum_key)
        .select(
            *stratum_key,
            col("position").alias("sample_no"),
            *READING_KEY,
            stratum_size,
            (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
        )
    )
