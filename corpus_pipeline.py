"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the directory containing the other tables. Every stage
but the last returns ``documents`` rows unmodified; the last adds ``shard`` and ``slot``. Handling of nulls, ties and
duplicate rows is documented on each stage's operator. Extra columns pass through, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.mixing import MixtureConfig, resample_documents
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.quality_rules import drop_low_quality
from wattloom.llm.queries import (
    DOMAIN_WEIGHTS,
    NUM_SHARDS,
    train_domain_classifier_from_labels,
    read_table,
)
from wattloom.llm.sharding import assign_shards
from wattloom.sources.scratch import materialize

# Upsampling would undo the deduplication, so the target weights are reached by downsampling only.
MIXTURE = MixtureConfig(DOMAIN_WEIGHTS, token_share=0.75, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of near-duplicates (5-gram similarity >= 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain weights, using a domain classifier trained on the labelled documents."""
    return resample_documents(
        docs,
        train_domain_classifier_from_labels(docs, read_table(spark, sf_dir, "labels")),
        MIXTURE,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to one of eight shards whose row counts differ by at most one."""
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
