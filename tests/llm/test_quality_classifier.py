"""Tests for the attention-based quality classifier."""

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm.attention import GatedAttention, TrainingConfig
from wattloom.llm.quality_classifier import score_quality, train_quality_classifier

LABELS_SCHEMA = "doc_id bigint, label int"


def text_of(number):
    """Generate a text of eight passages, deliberately corrupting one of them when `number` is odd."""
    words = prose(number, 8 * 64).split()
    corrupted_passage = number // 2 % 8
    return " ".join(
        f"{word}###" if number % 2 and index // 64 == corrupted_passage else word
        for index, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((number, 1 - number % 2) for number in range(120)),
        (0, 1),
        (None, 1),
        (9001, 0),
        (9002, None),
        (777, 0),
    ]
    return train_quality_classifier(
        make_documents_df(
            spark, make_document_rows(map(text_of, range(120))) + EDGE_CASE_ROWS
        ),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = rng.integers(256, size=(9, 5), dtype=np.uint8), np.array([1, 3, 5])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(
        *bags, labels, TrainingConfig(embedding=4, attention=3, steps=20)
    )

    def compute_perturbed_loss(name, delta):
        scores = (
            GatedAttention(network.weights | {name: network.weights[name] + delta})
            .forward(*bags)
            .scores
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in network.gradients(*bags, labels).items():
        step = rng.normal(0, 1e-5, gradient.shape)
        assert compute_perturbed_loss(name, step) - compute_perturbed_loss(
            name, -step
        ) == pytest.approx(2 * (gradient * step).sum(), 1e-4, 1e-15)


def test_attention_trained_on_document_labels_locates_corrupted_passage_in_unseen_documents(
    spark, model
):
    unseen_df = make_documents_df(
        spark, make_document_rows(map(text_of, range(200, 260)), first_id=200)
    )
    rows = score_quality(unseen_df, GatedAttention.from_json(model.to_json())).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 2 == 0) for row in rows)
    assert all(
        row.top_passage == row.doc_id // 2 % 8 and row.top_attention > 0.5
        for row in rows
        if row.doc_id % 2
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    rows = score_quality(docs_df.coalesce(1), model).collect()
    assert same_rows([row[: len(docs_df.columns)] for row in rows], docs_df.collect())
    assert all(0 <= row.score <= 1 for row in rows)
    assert max(row.n_passages for row in rows) == 40_000 // 64
    repartitioned_scores = {
        row.text: row.score
        for row in score_quality(
            docs_df.select("text").repartition(11), model
        ).collect()
    }
    assert [row.score for row in rows] == pytest.approx(
        [repartitioned_scores[row.text] for row in rows]
    )
    assert repartitioned_scores[None] == repartitioned_scores[""]


def test_score_defaults_to_half_without_usable_training_examples(spark):
    docs_df = make_documents_df(spark, make_document_rows([text_of(0)]))
    empty_df = make_documents_df(spark, [])
    for training_df, limits in ((docs_df, {"max_passages": 7}), (empty_df, {})):
        untrained_model = train_quality_classifier(
            training_df, make_df(spark, [(0, 1)], LABELS_SCHEMA), **limits
        )
        assert [
            row.score for row in score_quality(docs_df, untrained_model).collect()
        ] == [0.5]
    assert score_quality(empty_df, untrained_model).collect() == []
