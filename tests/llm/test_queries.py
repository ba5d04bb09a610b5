"""Tests for the predefined queries and the corpus pipeline, using the shared tables and edge-case rows."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm import definitions, queries
from wattloom.sources.scratch import materialize


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, definitions.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_rows(query(spark, medium_dir), connection.sql(sql).to_arrow_table())


def test_repeated_substrings_match_brute_force_on_shared_documents(spark, medium_dir):
    docs = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            docs, brute_force.repeats([row.text for row in docs], 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert same_rows(queries.repeated_substrings(spark, medium_dir).collect(), expected)


def test_quality_scores_meet_min_recall_on_held_out_labels(spark, medium_dir):
    scores_df = queries.attention_quality_scores(spark, medium_dir)
    held_out_rows = (
        scores_df.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out_rows)
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [row.predicted for row in held_out_rows if row.quality == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_expected_token_shares_match_domain_weights(spark, medium_dir):
    rows = queries.domain_mixing_rates(spark, medium_dir).collect()
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.tokens * row[f"p_{domain}"] for row in rows
        )
        assert expected_tokens / sum(row.tokens for row in rows) == pytest.approx(
            weight, abs=0.003
        )


def test_shards_report_size_and_checksum_per_document(spark, sample_dir):
    bytes_by_doc_id = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    sharded_df = queries.bounded_load_shards(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert same_rows(
        sharded_df.collect(),
        [
            (doc_id, len(text) + 1, zlib.crc32(text))
            for doc_id, text in bytes_by_doc_id.items()
        ],
    )


@pytest.fixture
def side_tables(tmp_path):
    """Return a directory containing a synthetic benchmark item and labels for the first 100 document IDs."""
    pq.write_table(
        make_arrow_table([(1, prose(500, 30))], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    labels = [*((doc_id, 1) for doc_id in range(100)), (None, 0), (9007, None)]
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_each_pipeline_stage_drops_expected_documents(at_scale, side_tables):
    valid_rows = make_document_rows(map(prose, range(70))) + make_document_rows(
        (prose(n, 120, "de") for n in range(30)), first_id=70, lang="de"
    )
    invalid_rows = make_document_rows(
        [
            prose(100).upper(),
            prose(1),
            replace_random_words(prose(2), 0, 1),
            f"{prose(103)} {prose(500, 30)}",
        ],
        first_id=100,
    )
    docs_df = make_documents_df(at_scale, valid_rows + invalid_rows + EDGE_CASE_ROWS)
    columns, dropped_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_rows, docs_df = docs_df.collect(), materialize(
            stage(at_scale, docs_df, side_tables)
        )
        assert docs_df.columns == columns + ["shard", "slot"] * (name == "sharding")
        output_counts = Counter(row[: len(columns)] for row in docs_df.collect())
        assert not output_counts - Counter(map(tuple, input_rows))
        dropped_by_stage[name] = [
            row[:1]
            for row in (Counter(map(tuple, input_rows)) - output_counts).elements()
        ]
    assert same_rows(
        dropped_by_stage["quality_rules"],
        [(100,), (9001,), (9002,), (9003,), (9004,), (None,)],
    )
    assert same_rows(dropped_by_stage["near_dedup"], [(101,), (102,), (9006,), (9007,)])
    assert (dropped_by_stage["decontamination"], dropped_by_stage["sharding"]) == (
        [(103,)],
        [],
    )
    assert dropped_by_stage["mixing"] and not {
        (doc_id,) for doc_id in range(70, 100)
    } & set(dropped_by_stage["mixing"])


def test_each_pipeline_stage_handles_empty_input(spark, side_tables):
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda stage: stage[1](
                spark, make_documents_df(spark, []), side_tables
            ).collect(),
            corpus_pipeline.PIPELINE_STAGES,
        )
    assert list(results) == [[]] * len(corpus_pipeline.PIPELINE_STAGES)
