"""Queries that run the operators with their production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    when,
    xxhash64,
)

from wattloom.llm.decontamination import find_contamination
from wattloom.llm.domains import DomainClassifier
from wattloom.llm.licences import load_builtin_catalogue, scan_licences
from wattloom.llm.main_text import extract_main_text
from wattloom.llm.mixing import MixtureConfig, compute_mixing_rates
from wattloom.llm.near_duplicates import find_near_duplicate_groups
from wattloom.llm.quality_classifier import score_quality, train_quality_classifier
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.repeats import remove_repeated_substrings
from wattloom.llm.rows import text_or_empty
from wattloom.llm.sharding import assign_shards

NUM_SHARDS = 8

# Target token fractions of the training mixture: high-quality text in each language, with junk excluded.
DOMAIN_WEIGHTS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14, "junk": 0.0}

MIN_GOOD_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_domain_classifier_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DomainClassifier:
    """Train a domain classifier, labelling low-quality documents as junk and the rest by their language.

    At most ``max_examples`` ids are sampled by hash. This bounds the broadcast size, so no text is shuffled.
    """
    quality_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    sampled_labels = (
        quality_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    domain = when(col("quality") == 0, "junk").otherwise(col("lang"))
    examples = (
        docs.select("doc_id", "text", "lang")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("domain", domain)
    )
    return DomainClassifier.train(examples, [*DOMAIN_WEIGHTS])


def bounded_load_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Row counts of the eight shards differ by at most one."""
    content = text_or_empty().cast("binary")
    size = (length(content) + 1).cast("long").alias("size")
    checksum = crc32(content).alias("text_crc32")
    assignments = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", size, checksum),
        NUM_SHARDS,
    )
    balance_criterion = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def attention_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_classifier(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, at a Jaccard similarity of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_columns = (
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what remains of each document after removing all repeated substrings of at least 400 bytes."""
    summary_columns = (
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", *summary_columns
    )


def licence_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and an SPDX expression of the known licences it matches or mentions."""
    scan_results = scan_licences(
        read_table(spark, data_dir, "documents"), load_builtin_catalogue(spark)
    )
    licence_columns = (
        _array_size("licences").alias("n_licences"),
        array_join("licences", " AND ").alias("licences"),
    )
    return scan_results.select(
        "doc_id", "canonical_sha256", "is_licence", *licence_columns
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a mixture the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    rates = compute_mixing_rates(
        docs,
        train_domain_classifier_from_labels(
            docs, read_table(spark, data_dir, "labels")
        ),
        MixtureConfig(DOMAIN_WEIGHTS),
    )
    posteriors = (
        coalesce(col("posteriors")[name], lit(0.0)).alias(f"p_{name}")
        for name in DOMAIN_WEIGHTS
    )
    return rates.select("doc_id", "tokens", "domain", *posteriors, "rate", "copies")


def robust_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the peer-group outlier check."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *base_columns, "kept", "distance"
    )


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")
