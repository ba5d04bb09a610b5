"""Tests for HyperMinHash sketches and near-duplicate grouping."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm import hyperminhash
from wattloom.llm.near_duplicates import find_near_duplicate_groups


def make_sketches(hash_sets):
    sizes = np.array([len(hashes) for hashes in hash_sets])
    return (
        hyperminhash.compute_sketches(
            np.concatenate(hash_sets),
            np.repeat(np.arange(len(hash_sets)), sizes),
            len(hash_sets),
        ),
        sizes,
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101010_111 << 36
    (registers,), _ = make_sketches(
        [np.array([min_hash + (1 << 52), min_hash], np.uint64)]
    )
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [9, 90, 9_000])
def test_pairs_at_threshold_have_unbiased_estimates_and_become_lsh_candidates(size):
    unions = np.random.default_rng(size).integers(
        2**64, size=(100, size * 10 // 9), dtype=np.uint64
    )
    registers, sizes = make_sketches([*unions[:, :size], *unions[:, -size:]])
    band_keys = hyperminhash.compute_band_keys(
        registers, *hyperminhash.choose_lsh_bands(0.8)
    )
    assert hyperminhash.estimate_similarity(registers, sizes)[0].diagonal(
        100
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (band_keys[:100] == band_keys[100:]).any(axis=1).all() and not (
        band_keys[:99] == band_keys[1:100]
    ).any()
    assert np.array_equal(
        np.triu(hyperminhash.may_be_similar(registers, sizes, 0.8), 1),
        np.eye(200, k=100),
    )


def test_collision_correction_removes_bias_for_disjoint_sets():
    registers, sizes = make_sketches(
        list(
            np.random.default_rng(0).integers(2**64, size=(300, 5_000), dtype=np.uint64)
        )
    )
    pairs = np.triu_indices(300, 1)
    collision_rate = (
        hyperminhash.expected_collisions(sizes)[pairs].mean() / hyperminhash.NUM_BUCKETS
    )
    assert (
        abs(hyperminhash.estimate_similarity(registers, sizes)[0][pairs].mean())
        < 0.1 * collision_rate
    )


@pytest.mark.parametrize("block_documents", [256, 5])
def test_groups_match_brute_force_regardless_of_block_size(at_scale, block_documents):
    chain_words = prose(1, 400).split()
    numbered_words = [f"w{i}" for i in range(24)]
    texts = [
        *(
            replace_random_words(prose(2, 200), seed, 1 + seed % 7)
            for seed in range(50)
        ),
        *(
            replace_random_words(
                replace_random_words(prose(2, 200), seed, 1 + seed % 7), -seed, 1
            )
            for seed in range(50)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -8)),
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:20], numbered_words[5:])
        ),
        *(f"{prose(3, 60)} {prose(seed, 30)}" for seed in range(10, 30)),
        *30 * [prose(4)],
        *["Two words", "two\nWORDS", "É", "é", None, "", "", " "],
    ]
    actual = find_near_duplicate_groups(
        make_documents_df(at_scale, make_document_rows(texts)),
        block_documents=block_documents,
    ).collect()
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), "0.8")
    assert same_rows(
        actual,
        [(doc_id, *result, doc_id == result[1]) for doc_id, result in expected.items()],
    )


def test_assigns_component_and_kept_flag_to_every_edge_case_row(spark):
    duplicate_rows = make_document_rows(
        [
            prose(9005),
            prose(9006),
            prose(9008),
            replace_random_words(prose(9009, 40_000), 0, 50),
        ],
        first_id=9100,
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
    ).select("doc_id", "component_id", "kept")
    expected_originals = [(doc_id, doc_id, True) for doc_id, *_ in EDGE_CASE_ROWS]
    expected_duplicates = [
        (9100, 9100, True),
        (9101, 9006, False),
        (9102, 9007, False),
        (9103, 9009, False),
    ]
    assert same_rows(groups_df.collect(), expected_originals + expected_duplicates)
