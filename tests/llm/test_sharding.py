"""Tests for consistent hashing with bounded loads."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    same_rows,
)
from wattloom.llm import sharding
from wattloom.llm.sharding import assign_shards


def get_shard_assignments(spark, num_keys, num_shards, **options):
    sharded_df = assign_shards(
        spark.range(num_keys).toDF("doc_id"), num_shards, **options
    )
    return {row.doc_id: row.shard for row in sharded_df.collect()}


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert same_rows(
        [(row.shard, row.slot) for row in rows],
        [(s, n) for s in sizes for n in range(sizes[s])],
    )


def test_assignments_match_brute_force_ring_traversal(spark):
    num_cells = 1 << 20
    keys_df = spark.range(301).toDF("doc_id")
    ring = sharding.build_hash_ring(5, 3)
    cell_by_key = dict(
        keys_df.select("doc_id", pmod(xxhash64("doc_id"), lit(num_cells))).collect()
    )
    candidates = sorted(
        (
            (position - cell * sharding.RING_SIZE // num_cells) % sharding.RING_SIZE,
            key,
            shard,
        )
        for key, cell in cell_by_key.items()
        for position, shard in ring
    )
    expected = {}
    remaining_capacity = [61, 60, 60, 60, 60]
    for _, key, shard in candidates:
        if key not in expected and remaining_capacity[shard]:
            expected[key] = shard
            remaining_capacity[shard] -= 1
    assert (
        get_shard_assignments(spark, 301, 5, virtual_nodes=3, cells=num_cells)
        == expected
    )


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    baseline = get_shard_assignments(spark, 9_000, 8)
    with_extra_shard = get_shard_assignments(spark, 9_000, 9)
    with_extra_rows = get_shard_assignments(spark, 9_090, 8)
    assert (
        sum(baseline[key] != with_extra_shard[key] for key in baseline)
        < 1.5 * 9_000 / 9
    )
    assert sum(baseline[key] != with_extra_rows[key] for key in baseline) < 90


def test_slack_bounds_shard_load(spark):
    assert (
        max(
            Counter(
                get_shard_assignments(
                    spark, 800, 8, slack=0.1, virtual_nodes=1
                ).values()
            ).values()
        )
        == 110
    )


def test_edge_case_rows_are_all_sharded_with_columns_preserved(spark, tmp_path):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS + make_document_rows("abcdefghij")
    )
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("stale")), 4, cells=2)
    assert_balanced_and_contiguous(sharded_df.collect(), 4)
    assert same_rows(sharded_df.drop("shard", "slot").collect(), docs_df.collect())
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 4
    )


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_df = session.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    rows = (
        assign_shards(keys_df, 8, cells=1_024)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_balanced_and_contiguous(rows, 8)
    assert (
        len(rows) == 30_000 and max(Counter(row.task for row in rows).values()) < 5_000
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
