"""Rule-based quality filtering: two fixed thresholds, followed by outlier detection within peer groups.

Each document's statistics are transformed into a feature vector. A robust mean and covariance are estimated for each
language and source, and a document is rejected if its Mahalanobis distance exceeds a chi-square threshold.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from wattloom.llm.rows import row_key, text_or_empty, exclude_by_key
from wattloom.llm.text_statistics import text_statistics
from wattloom.operators.skew import salted_join
from wattloom.sources.scratch import materialize

# Feature expressions mapped to their minimum standard deviations, so that differences of that magnitude are never
# significant, even in a very uniform source. The square root and log transforms approximately stabilize the variance.
OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_digits / word_chars)": 0.10,
    "sqrt(n_dup_lines / n_lines)": 0.17,
    "sqrt(n_repeat_words / n_words)": 0.17,
    "sqrt(n_echo_words / n_words)": 0.08,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeated_percent: Maximum percentage of words in repeated 8-grams allowed by the base rules.
        support: Fraction of a group used for its robust estimate; the rest can be outliers without biasing it.
        tail: Tail probability, i.e. the fraction of a normally distributed group that would be rejected.
        min_peers: Minimum number of documents in a peer group that pass the base rules. A language and source with
            fewer falls back to its whole language, then to the whole corpus. If the corpus also has too few, only the
            base rules apply.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    support: float = 0.6
    tail: float = 1e-6
    min_peers: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics on each document's full text and apply the quality rules.

    Each input row produces one output row and counts once in the estimates, even if it is a duplicate or its ``doc_id``
    is null. A null text has no words and fails the base rules. A null language or source is grouped like any other
    value. Documents with equal distances are treated identically. Other columns are ignored, and empty input produces
    empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``text``, ``lang`` and ``source`` columns.
        rules: The thresholds to apply.

    Returns:
        ``doc_id``, the counts from :func:`~wattloom.llm.text_statistics.text_statistics`, ``base_failed``, the robust
        ``distance`` (null if the base rules failed or there are too few peers), ``kept`` and the row's ``key``.
    """
    doc_stats = docs.select(
        _quality_row_key(),
        _peer_group_ids().alias("groups"),
        text_statistics(text_or_empty()).alias("counts"),
    )
    count_columns = doc_stats.schema["counts"].dataType.names
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    feature_columns = {
        f"x_{i}": when(~col("base_failed"), expr(expression))
        for i, expression in enumerate(OUTLIER_FEATURES)
    }
    doc_stats = (
        materialize(doc_stats)
        .select("key", "groups", "counts.*")
        .withColumn(
            "base_failed", (col("n_words") < max(rules.min_words, 1)) | too_repetitive
        )
        .withColumns(feature_columns)
    )

    peer_groups = materialize(_select_peer_groups(doc_stats, rules.min_peers))
    groups_to_fit = materialize(
        peer_groups.select("group", col("peers").alias("size")).dropna().distinct()
    )
    members = doc_stats.filter("NOT base_failed").select(
        explode("groups").alias("group"), *feature_columns
    )
    members = materialize(salted_join(members, groups_to_fit, ["group"], "semi"))
    models = materialize(
        peer_groups.join(
            fit_robust_covariance(members, [*OUTLIER_FEATURES.values()], rules.support),
            "group",
        )
    )

    max_distance = math.sqrt(chi_square_quantile(1 - rules.tail, len(OUTLIER_FEATURES)))
    return (
        salted_join(doc_stats, models, ["groups"], "left")
        .withColumn(
            "distance", sqrt(squared_mahalanobis_distance(len(OUTLIER_FEATURES)))
        )
        .withColumn(
            "kept",
            ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True)),
        )
        .select("key.doc_id", *count_columns, "base_failed", "distance", "kept", "key")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    return exclude_by_key(
        docs, evaluate_quality(docs, rules).filter("NOT kept"), _quality_row_key()
    )


def _quality_row_key() -> Column:
    return row_key(_peer_group_ids())


def _peer_group_ids() -> Column:
    """Return a document's group ids at three levels: language and source, language only, and the whole corpus."""
    json_options = {"ignoreNullFields": "false"}
    group_keys = [
        to_json(struct(*columns), json_options)
        for columns in (("lang", "source"), ("lang",))
    ]
    return array(*(xxhash64(group_key) for group_key in (*group_keys, lit("{}"))))


def _select_peer_groups(doc_stats: DataFrame, min_peers: int) -> DataFrame:
    """For each language and source, select the most specific ``group`` with enough ``peers``, if there is one.

    ``size`` is the row count of that language and source.
    """
    source_counts = doc_stats.groupBy("groups").agg(
        count("*").alias("rows"), count_if(~col("base_failed")).alias("fit")
    )
    group_levels = materialize(
        source_counts.select("*", posexplode("groups").alias("level", "group"))
    )
    eligible_groups = group_levels.groupBy("group").agg(
        F.sum("fit").alias("peers"), count("*").alias("size")
    )
    eligible_groups = eligible_groups.filter(col("peers") >= max(min_peers, 1))
    return (
        salted_join(group_levels, eligible_groups, ["group"], spread_by="groups")
        .groupBy("groups")
        .agg(
            F.max("rows").alias("size"),
            *(min_by(name, "level").alias(name) for name in ("group", "peers")),
        )
    )
