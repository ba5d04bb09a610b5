"""Tests for domain mixing with soft domain membership."""

from collections import Counter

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
from wattloom.llm.domains import OTHER_DOMAIN, DomainClassifier
from wattloom.llm.mixing import (
    MixtureConfig,
    fit_rates,
    resample_documents,
    compute_mixing_rates,
)

EXAMPLES_SCHEMA = "text string, domain string"
SHARES = np.random.default_rng(0).dirichlet([0.3, 0.2, 0.1], 60)
TOKEN_COUNTS = np.random.default_rng(1).integers(10, 1_000, 60)


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (prose(seed, 300, lang), lang)
        for lang in ("en", "de", "fr")
        for seed in range(1_000, 1_020)
    ]
    return DomainClassifier.train(
        make_df(
            spark, [*examples, (None, "en"), ("unlabelled", None)], EXAMPLES_SCHEMA
        ),
        ["en", "de", "es"],
    )


def fitted_rates(spark, weights, **config_kwargs):
    rows = [
        (1, int(tokens), *map(float, shares))
        for tokens, shares in zip(TOKEN_COUNTS, SHARES)
    ]
    posteriors_df = make_df(
        spark, rows, "rows bigint, tokens bigint, p_0 double, p_1 double, p_2 double"
    ).coalesce(1)
    return np.array(
        [
            row.rate
            for row in fit_rates(
                posteriors_df, weights, MixtureConfig({}, **config_kwargs)
            ).collect()
        ]
    )


def test_rates_match_least_norm_solution_when_bounds_are_inactive(spark):
    weights = np.array([0.48, 0.32, 0.2])
    domain_tokens = SHARES.T * TOKEN_COUNTS
    expected = 1 + SHARES @ np.linalg.solve(
        domain_tokens @ SHARES, weights * TOKEN_COUNTS.sum() - domain_tokens.sum(axis=1)
    )
    assert fitted_rates(spark, weights.tolist(), tolerance=1e-6) == pytest.approx(
        expected, abs=1e-4
    )


def test_infeasible_targets_converge_to_optimal_rates_within_bounds(spark):
    weights = np.array([0.0, 0.3, 0.7])
    domain_tokens = SHARES.T * TOKEN_COUNTS
    rates = fitted_rates(spark, weights.tolist(), max_rate=2)
    residuals = weights * TOKEN_COUNTS.sum() - domain_tokens @ rates
    loss = residuals**2 @ (1 / domain_tokens.sum(axis=1))
    gradient = -2 * (residuals / domain_tokens.sum(axis=1)) @ domain_tokens
    assert (rates.min(), rates.max()) == (0, 2)
    # The loss is convex, so its linear approximation bounds how much any feasible rates could improve it.
    assert gradient @ (rates - np.where(gradient > 0, 0, 2)) < 1e-3 * loss


def test_resampling_matches_target_proportions(spark, classifier):
    doc_counts = {"en": 300, "de": 100, "fr": 40}
    rows = [
        row
        for lang, count in doc_counts.items()
        for row in make_document_rows(
            (prose(n, 50, lang) for n in range(count)), lang=lang
        )
    ]
    docs = make_documents_df(spark, rows)
    resampled_df = resample_documents(
        docs, classifier, MixtureConfig({"en": 1, "de": 1, "es": 5})
    )
    lang_counts = Counter(row.lang for row in resampled_df.collect())
    assert resampled_df.columns == docs.columns
    assert (lang_counts["en"], lang_counts["de"], lang_counts["fr"]) == pytest.approx(
        (220, 220, 0), abs=20
    )


def test_assigns_soft_posteriors_to_mixed_texts_and_rates_to_edge_case_rows(
    spark, classifier
):
    rows = [
        (1, f"{prose(1_000, 300)} {prose(1_000, 300, 'de')}", None, None),
        *EDGE_CASE_ROWS,
    ]
    rate_rows = compute_mixing_rates(
        make_documents_df(spark, rows),
        classifier,
        MixtureConfig({"en": 1}, max_steps=2),
    ).collect()
    assert same_rows([(row.doc_id,) for row in rate_rows], [row[:1] for row in rows])
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1)
        and abs(row.copies - row.rate) < 1
        for row in rate_rows
    )
    assert all(row.rate == 0 for row in rate_rows if row.tokens == 0)
    by_id = {row.doc_id: row for row in rate_rows}
    assert min(by_id[1].posteriors["en"], by_id[1].posteriors["de"]) > 0.2
    assert (by_id[9009].tokens, by_id[9009].domain, by_id[9006].tokens) == (
        40_000,
        "en",
        120,
    )


def test_rates_are_uniform_without_training_examples(spark):
    untrained = DomainClassifier.train(make_df(spark, [], EXAMPLES_SCHEMA), ["en"])
    rates_df = compute_mixing_rates(
        make_documents_df(spark, make_document_rows(["a b", "c"])),
        untrained,
        MixtureConfig({"en": 1}, token_share=2),
    )
    assert [(row.domain, row.rate, row.copies) for row in rates_df.collect()] == 2 * [
        (OTHER_DOMAIN, 2, 2)
    ]
