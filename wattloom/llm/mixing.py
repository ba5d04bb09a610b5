"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes ``r * t * p`` expected tokens to each
domain. The rates minimize the squared error between the domain totals and their targets, with each domain weighted by
the inverse of its available tokens. They are fitted by projected gradient descent: each step is one aggregation over
the materialized posteriors and collects only one total per domain to the driver. Rates are initialized uniformly, so
they differ no more than the targets require.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wattloom.llm.domains import DomainClassifier
from wattloom.llm.rows import pack_rows, repeat_rows, row_key, sparse_join
from wattloom.sources.scratch import materialize

# The rate expression grows with each step, so materialize it at this interval to keep the query plan small.
STEPS_PER_TABLE = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimizer settings.

    Attributes:
        weights: Relative token share of each domain. Unlisted domains get weight 0. Domains unknown to the classifier
            have their share redistributed to the others; if all are unknown, the rates are uniform.
        token_share: Size of the mixture, as a multiple of the corpus token count.
        max_rate: Upper bound on a document's expected number of copies. Targets that would require a higher rate are
            met as closely as possible.
        tolerance: Convergence threshold. Fitting stops when a step changes no domain total by more than this fraction
            of the mixture size.
        max_steps: Maximum number of gradient descent steps.
        seed: Seed for the stochastic rounding of rates to copy counts.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 2e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or min(self.token_share, self.max_rate) <= 0
        ):
            raise ValueError(
                "weights must not be negative, and token_share and max_rate must be positive"
            )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Compute each document's sampling rate and sample its number of copies.

    Each input row produces one output row and counts towards the available tokens, even if it is a duplicate or has a
    null ``doc_id``. Rows with the same ID and text get the same copy count. A text that is null or has no words adds
    nothing to any domain and gets rate 0. Other columns are ignored, and empty input gives empty output.

    Returns:
        A DataFrame with ``doc_id``, ``tokens`` (word count), ``posteriors`` by domain, the most likely ``domain`` (ties
        broken by name), ``rate``, ``copies`` (the rate after unbiased stochastic rounding) and the row ``key``.
    """
    posteriors = array(*(f"p_{i}" for i in range(len(classifier.domains))))
    domain_names = lit(classifier.domains)
    return repeat_rows(_sample_copy_counts(docs, classifier, config), "rows").select(
        "key.doc_id",
        "tokens",
        map_from_arrays(domain_names, posteriors).alias("posteriors"),
        element_at(
            domain_names, array_position(posteriors, array_max(posteriors)).cast("int")
        ).alias("domain"),
        "rate",
        "copies",
        "key",
    )


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat or drop each row of ``docs`` per its :func:`compute_mixing_rates` copy count, keeping all columns."""
    copy_overrides = materialize(
        _sample_copy_counts(docs, classifier, config)
        .filter("copies <> 1")
        .select("key", "copies")
    )
    joined_df = sparse_join(
        pack_rows(docs, row_key()), copy_overrides, "key", "left"
    ).fillna({"copies": 1})
    return repeat_rows(joined_df, "copies").select("row.*")


def fit_rates(
    posteriors: DataFrame, weights: list[float], config: MixtureConfig
) -> DataFrame:
    """Fit sampling rates by projected gradient descent and add them as a ``rate`` column.

    ``posteriors`` should be materialized and have ``rows``, ``tokens`` and one ``p_i`` column per entry in ``weights``.

    Scaling documents by token count and residuals by each domain's available tokens bounds the curvature by 1, so a
    step size of 1 never overshoots. With hard assignments and no active bounds, the fit converges in one step.
    """

    def compute_expected_tokens(df: DataFrame) -> list[float]:
        totals = df.agg(
            *(expr(f"sum(rate * rows * tokens * p_{i})") for i in range(len(weights)))
        )
        return [total or 0.0 for total in totals.collect()[0]]

    initial_rate = min(config.token_share, config.max_rate)
    rates_df = posteriors.withColumn("rate", lit(float(initial_rate)))
    totals = compute_expected_tokens(rates_df)
    available_tokens = [total / initial_rate for total in totals]
    token_budget = config.token_share * sum(available_tokens)
    for step in range(1, config.max_steps + 1 if token_budget and sum(weights) else 0):
        residuals = (
            token_budget * weight / sum(weights) - total
            for weight, total in zip(weights, totals)
        )
        update_sql = " + ".join(
            f"p_{i} * {residual / max(available_tokens[i], 1)!r}D"
            for i, residual in enumerate(residuals)
        )
        rates_df = rates_df.withColumn(
            "rate",
            least(
                expr(f"greatest(rate + {update_sql}, 0D)"), lit(float(config.max_rate))
            ),
        )
        if step % STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df)
        prev_totals, totals = totals, compute_expected_tokens(rates_df)
        if (
            max(abs(curr - prev) for curr, prev in zip(totals, prev_totals))
            <= config.tolerance * token_budget
        ):
            break
    return rates_df.withColumn(
        "rate", when(col("tokens") > 0, col("rate")).otherwise(0.0)
    )


def _sample_copy_counts(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    weights = [config.weights.get(domain, 0.0) for domain in classifier.domains]
    rates_df = fit_rates(materialize(classifier.posteriors(docs)), weights, config)
    return rates_df.withColumn(
        "copies", floor(col("rate") + _deterministic_uniform(config.seed))
    )


def _deterministic_uniform(seed: int) -> Column:
    """Hash the row key and seed to a uniform value in [0, 1), so task retries produce the same sample."""
    return shiftrightunsigned(xxhash64("key", lit(seed)), 24) / 2.0**40
