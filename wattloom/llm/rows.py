"""DataFrame helpers shared by the text operators. All of them run entirely in the JVM."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from wattloom.functions.frames import preceding_frame, cumulative_frame
from wattloom.operators.skew import fits_broadcast, split_by_bloom_filter
from wattloom.sources.scratch import materialize

# Materialized tables up to this size are broadcast directly, since their Bloom filter could be even larger.
BROADCAST_THRESHOLD_BYTES = 10 << 20

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a ``key`` that identifies a document even if its ``doc_id`` is null or shared with a different text."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content")).alias("key")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return df.withColumn(
        count_col, explode(array_repeat(lit(True), col(count_col).cast("int")))
    ).drop(count_col)


def create_literal_table(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame whose records are embedded in the query plan as a literal."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    least_limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Run an ``inner``, ``semi``, ``left`` or ``anti`` join with a materialized table that few rows of ``df`` match.

    Above the broadcast threshold, a Bloom filter lets rows that cannot match bypass the shuffle, which matters when
    they contain full texts.
    """
    if fits_broadcast(lookup_df, least_limit):
        return df.join(broadcast(lookup_df), on, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, on)
    joined = candidates.join(lookup_df, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all columns of ``docs`` into a ``row`` struct, to avoid clashes with internal columns."""
    return docs.select(key, struct("*").alias("row"))


def exclude_by_key(docs: DataFrame, excluded: DataFrame, key: Column) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded``, preserving all columns."""
    return sparse_join(
        pack_rows(docs, key),
        materialize(excluded.select("key").distinct()),
        "key",
        "anti",
    ).select("row.*")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open ranges ``[start, stop)`` into a sorted ``spans`` array per ``key``."""
    key_window = Window.partitionBy("key").orderBy("start", "stop")
    is_run_start = coalesce(
        col("start") > F.max("stop").over(preceding_frame(key_window)), lit(True)
    )
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(cumulative_frame(key_window)))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "stop")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
