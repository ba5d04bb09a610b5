"""A multinomial naive Bayes domain classifier over hashed words, trained and applied with joins and aggregations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    pmod,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from wattloom.llm.rows import row_key, text_or_empty
from wattloom.llm.text_statistics import split_words
from wattloom.sources.scratch import materialize

# Feature hashing bounds the model size regardless of the vocabulary size.
NUM_HASH_BUCKETS = 1 << 15

# Fallback label for examples whose domain is not among the requested domains.
OTHER_DOMAIN = "(other)"

# Weight of the global word distribution in each domain's, so that unseen words give small domains no advantage.
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A trained classifier: ``domains``, their log priors, and a log ratio ``weight_i`` per ``bucket`` and domain."""

    domains: list[str]
    priors: list[float]
    weights: DataFrame

    @classmethod
    def train(
        cls, examples_df: DataFrame, domains: Sequence[str]
    ) -> "DomainClassifier":
        """Train on the full word counts of ``examples_df``, which has ``text`` and ``domain`` columns.

        Examples with a null domain are ignored, and unlisted domains are grouped under :data:`OTHER_DOMAIN`. The model
        includes only domains that have examples; if there are none, it always predicts :data:`OTHER_DOMAIN`.
        """
        domain = when(col("domain").isin(list(domains)), col("domain")).otherwise(
            OTHER_DOMAIN
        )
        examples_df = examples_df.filter("domain IS NOT NULL").select(
            domain.alias("domain"), "text"
        )
        # Append a null sentinel to each example, so the null bucket counts the examples in the same pass.
        words_df = examples_df.select(
            "domain",
            explode(array_append(split_words(text_or_empty()), None)).alias("word"),
        )
        bucket = when(col("word").isNotNull(), _bucket()).alias("bucket")
        counts_df = materialize(words_df.groupBy("domain", bucket).count())
        count_aggs = (
            F.sum(when(condition, col("count")))
            for condition in (isnull("bucket"), isnotnull("bucket"))
        )
        domain_totals = sorted(
            counts_df.groupBy("domain").agg(*count_aggs).collect()
        ) or [(OTHER_DOMAIN, 1, 0)]

        global_freq = F.sum("count") / max(
            sum(n_words or 0 for _, _, n_words in domain_totals), 1
        )
        domain_freqs = [
            F.sum(when(col("domain") == name, col("count"))) / (n_words or 1)
            for name, _, n_words in domain_totals
        ]
        log_ratios = (
            ln((1 - SMOOTHING) * zeroifnull(freq) / global_freq + SMOOTHING)
            for freq in domain_freqs
        )
        weights_df = (
            counts_df.dropna()
            .groupBy("bucket")
            .agg(*(ratio.alias(f"weight_{i}") for i, ratio in enumerate(log_ratios)))
        )
        return cls(
            [name for name, _, _ in domain_totals],
            [math.log(n_examples) for _, n_examples, _ in domain_totals],
            materialize(weights_df),
        )

    def posteriors(self, docs_df: DataFrame, max_evidence_words: int = 24) -> DataFrame:
        """Return the row count (``rows``), word count (``tokens``) and domain probabilities (``p_i``) per ``key``.

        Every word is scored. Because words are far from independent, their mean log ratio is scaled by at most
        ``max_evidence_words``, which avoids overconfidence on mixed-domain texts. A text with no words gets the priors.
        """
        indices = range(len(self.domains))
        mean_weights_df = (
            docs_df.select(row_key(), "text")
            .select("key.*", "text")
            .select(
                "doc_id",
                "content",
                posexplode_outer(split_words(text_or_empty())).alias(
                    "position", "word"
                ),
            )
            .withColumn("bucket", _bucket())
            .join(broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", "content")
            .agg(
                count_if(zeroifnull("position") == 0).alias("rows"),
                zeroifnull(F.max("position") + 1).cast("long").alias("tokens"),
                *(avg(zeroifnull(f"weight_{i}")).alias(f"weight_{i}") for i in indices),
            )
        )
        logits = [
            self.priors[i]
            + least("tokens", lit(max_evidence_words)) * col(f"weight_{i}")
            for i in indices
        ]
        scores_df = mean_weights_df.withColumn("best", array_max(array(*logits)))
        scores_df = scores_df.withColumns(
            {f"p_{i}": exp(logits[i] - col("best")) for i in indices}
        )
        total = expr(" + ".join(f"p_{i}" for i in indices))
        probabilities = ((col(f"p_{i}") / total).alias(f"p_{i}") for i in indices)
        return scores_df.select(
            struct("doc_id", "content").alias("key"), "rows", "tokens", *probabilities
        )


def _bucket() -> Column:
    return pmod(F.hash("word"), lit(NUM_HASH_BUCKETS))
