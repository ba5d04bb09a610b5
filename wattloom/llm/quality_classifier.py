"""Attention-based quality classifier that models each document as a bag of passages.

Passage encoding and scoring are distributed with Spark and cover every passage of every document. Only the small
network is trained on the driver, using a sample whose size the caller limits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from wattloom.llm.attention import GatedAttention, TrainingConfig
from wattloom.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    pieces,
    positions_within_groups,
)
from wattloom.llm.passages import NUM_FEATURES, encode_passages
from wattloom.llm.rows import row_key
from wattloom.sources.scratch import materialize


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    training_config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train the classifier on full documents and their document-level labels.

    Documents are sampled by a hash of ``doc_id``, so the sample is independent of row order. Null labels and labels
    with no matching document are ignored, multiple labels for a document are averaged, and duplicate rows count once.
    If there are no valid labels, the model scores every document 0.5. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``label`` columns, where 1 is good and 0 is bad.
        max_documents: Maximum number of labelled documents to train on.
        max_passages: Maximum total number of passages in the sample. Each takes about 150 bytes on the driver. A
            document that exceeds the remaining budget is skipped, never truncated.
        training_config: Hyperparameters of the network.
    """
    sample_order = (xxhash64("doc_id"), "doc_id")
    mean_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(row_key(), "label", "text")
    )
    schema = (
        sample.drop("text").schema.add("n_passages", "long").add("passages", "binary")
    )
    encoded = (
        sample.mapInArrow(_encode_batches, schema)
        .dropDuplicates(["key"])
        .withColumn("doc_id", col("key.doc_id"))
    )
    encoded = materialize(encoded.withColumn("draw", xxhash64("key")))

    selected_hashes = []
    remaining_budget = max_passages
    for key_hash, num_passages in (
        encoded.orderBy(*sample_order, "draw")
        .select("draw", "n_passages")
        .limit(max_documents)
        .collect()
    ):
        if num_passages <= remaining_budget:
            selected_hashes.append(key_hash)
            remaining_budget -= num_passages
    selected_hashes = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    bags = (
        encoded.join(broadcast(selected_hashes), "draw")
        .drop("key")
        .toArrow()
        .sort_by("draw")
    )
    instances = binary_to_matrix(
        bags["passages"].combine_chunks(), np.uint8, NUM_FEATURES
    )
    return GatedAttention.fit(
        instances,
        bags["n_passages"].to_numpy(),
        bags["label"].to_numpy(),
        training_config,
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed from the full ``text`` alone and without a shuffle.

    Also adds ``n_passages`` (the passage count), ``top_passage`` (the zero-based index of the first passage with the
    highest attention weight) and ``top_attention`` (that weight). A text that is null or has no words is scored as one
    empty passage. Rows are scored independently, so duplicates are preserved and empty input produces empty output.
    Existing columns with these names are overwritten; all others pass through.
    """
    output_fields = {
        "score": "double",
        "n_passages": "long",
        "top_passage": "long",
        "top_attention": "double",
    }

    def score_chunk(texts: pa.Array) -> pa.StructArray:
        passages, counts = encode_passages(texts)
        result = model.forward(passages, counts)
        offsets = np.cumsum(counts) - counts
        max_attention = np.maximum.reduceat(result.attention, offsets)
        top_positions = np.where(
            result.attention == np.repeat(max_attention, counts),
            positions_within_groups(counts),
            len(passages),
        )
        return pa.StructArray.from_arrays(
            [
                result.scores,
                counts,
                np.minimum.reduceat(top_positions, offsets),
                max_attention,
            ],
            [*output_fields],
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    score_chunk(chunk["text"])
                    for chunk in pieces([pa.record_batch({"text": texts})])
                ]
            )

    score_struct = arrow_udf(
        score_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in output_fields.items()),
    )("text")
    return docs.withColumn("score", score_struct).withColumns(
        {name: col("score")[name] for name in output_fields}
    )


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        passages, counts = encode_passages(chunk["text"])
        with_counts = chunk.drop_columns(["text"]).append_column(
            "n_passages", pa.array(counts)
        )
        yield with_counts.append_column("passages", matrix_to_binary(passages, counts))
