"""Tests for text statistics, robust covariance and the quality rules built on them."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm import robust_covariance
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.text_statistics import text_statistics


def test_text_statistics_match_brute_force(spark):
    rng, tokens = random.Random(0), ["a ", "a ", "b\n", "𝒳#\t", "<|>\r\n", " \n", " "]
    texts = [
        "".join(rng.choices(tokens[: 2 + length % 6], k=length))
        for length in range(150)
    ]
    texts += [row[1] or "" for row in EDGE_CASE_ROWS]
    stats_df = make_df(spark, [(text,) for text in texts], "text string").select(
        "text", text_statistics(col("text"))
    )
    for text, stats in stats_df.collect():
        assert stats[:5] == brute_force.base_statistics(text)


def test_robust_covariance_matches_reference_concentration_steps_and_tolerates_one_third_outliers(
    spark,
):
    rng = np.random.default_rng(0)
    std_floors = [0.05, 0.05]
    support_fraction = 0.6
    points = np.vstack(
        [
            rng.multivariate_normal([3, -2], [[1, 0.9], [0.9, 1]], 1_400),
            rng.normal([9, -8], 0.3, (700, 2)),
        ]
    )
    mean = np.median(points, axis=0)
    covariance = np.eye(2)
    for _ in range(50):
        distances = np.einsum(
            "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
        )
        inliers = points[np.argsort(distances)[: int(support_fraction * len(points))]]
        mean = inliers.mean(axis=0)
        covariance = np.cov(inliers.T, bias=True) + np.diag(np.square(std_floors))
    consistency_factor = support_fraction / robust_covariance.chi_square_cdf(
        robust_covariance.chi_square_quantile(support_fraction, 2), 4
    )
    precision = np.linalg.inv(
        consistency_factor * np.cov(inliers.T, bias=True)
        + np.diag(np.square(std_floors))
    )

    vectors_df = make_df(
        spark,
        [(1, *point) for point in points.tolist()] + 5 * [(2, 7.0, 7.0)],
        "group int, x_0 double, x_1 double",
    )
    gaussian_fit, constant_fit = (
        robust_covariance.fit_robust_covariance(
            vectors_df, std_floors, support_fraction
        )
        .orderBy("group")
        .collect()
    )
    assert gaussian_fit.mean == pytest.approx(mean, abs=0.02)
    assert gaussian_fit.precision == pytest.approx(precision.ravel(), rel=0.05)
    assert constant_fit.mean + constant_fit.precision == pytest.approx(
        [7, 7, 400, 0, 0, 400]
    )


def test_outliers_are_detected_per_language_and_source(at_scale):
    def make_corrupted_text(seed):
        # Deliberately corrupt the text with symbols, all caps or repeated words.
        words = prose(seed).split()
        return [
            " ### ".join(words),
            " ".join(words).upper(),
            "".join(f"{word} " * 3 for word in words),
        ][seed % 3]

    distinct_words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
    repeated_passage = prose(7, 15)
    valid_rows = [
        *make_document_rows(map(prose, range(100))),
        *make_document_rows(
            (prose(seed).upper() for seed in range(40)),
            first_id=100,
            source="telegrams",
        ),
        *make_document_rows(
            [
                prose(200),
                " ".join(distinct_words),
                f"{repeated_passage} {prose(8, 70)} {repeated_passage}",
            ],
            first_id=200,
            source="tiny",
        ),
        (203, prose(203), None, None),
    ]
    outlier_rows = make_document_rows(
        map(make_corrupted_text, range(30)), first_id=300
    ) + [
        (330, make_corrupted_text(0), "xx", None),
        (0, make_corrupted_text(1), "en", "web"),
    ]
    base_failed_rows = make_document_rows(
        [
            " ".join(distinct_words[:19]),
            f"{repeated_passage} {prose(8, 69)} {repeated_passage}",
        ],
        first_id=400,
    )
    result_df = evaluate_quality(
        make_documents_df(
            at_scale, valid_rows + outlier_rows + base_failed_rows + EDGE_CASE_ROWS
        )
    ).select("doc_id", "base_failed", "kept")
    assert same_rows(
        result_df.collect(),
        [(row[0], False, True) for row in valid_rows]
        + [(row[0], False, False) for row in outlier_rows]
        + [(row[0], True, False) for row in base_failed_rows]
        + [
            (row[0], len(row[1] or "") < 99, len(row[1] or "") > 99)
            for row in EDGE_CASE_ROWS
        ],
    )


def test_only_base_rules_apply_when_group_is_too_small(spark):
    result_df = evaluate_quality(
        make_documents_df(spark, make_document_rows([prose(1).upper(), "short"]))
    ).select("doc_id", "distance", "kept")
    assert same_rows(result_df.collect(), [(0, None, True), (1, None, False)])
