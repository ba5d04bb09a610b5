"""Tests for prefix-free parsing and repeated substring removal."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm import prefix_free
from wattloom.llm.repeats import remove_repeated_substrings

WIDTH, DEPTH = 12, 24
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"abracadabra, ", b"\xff" * 9]), min_size=24
).map(b"".join)


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    expected = zip(rows, brute_force.repeats([row[1] for row in rows], min_bytes))
    assert same_rows(
        remove_repeated_substrings(
            make_documents_df(spark, rows), min_bytes, **options
        ).collect(),
        [
            (
                row[0],
                num_bytes := len((row[1] or "").encode()),
                num_bytes - len(deduplicated),
                spans,
                deduplicated,
            )
            for row, (spans, deduplicated) in expected
        ],
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(min_size=24))
def test_triggers_are_content_defined_with_bounded_gaps(text):
    triggers = prefix_free.find_triggers(np.frombuffer(text, np.uint8), WIDTH).tolist()
    trigger_strings = {text[start : start + WIDTH] for start in triggers}
    assert triggers == [
        start
        for start in range(len(text))
        if text[start : start + WIDTH] in trigger_strings
    ]
    assert np.diff(
        [-1, *triggers, len(text) - WIDTH + 1]
    ).max() <= prefix_free.max_trigger_gap(WIDTH)


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES)
def test_dictionary_and_parse_yield_sorted_suffixes(text):
    triggers = prefix_free.find_triggers(np.frombuffer(text, np.uint8), WIDTH).tolist()
    prefixes = [
        text[previous + 1 : start] for previous, start in zip([-1, *triggers], triggers)
    ]
    seen_starts = []
    for offset, order, matches_previous in prefix_free.compute_corpus_suffix_order(
        prefixes, [text[t : t + DEPTH] for t in triggers], WIDTH, DEPTH
    ):
        starts = [triggers[context_index] - offset for context_index in order]
        suffixes = [text[start : start + DEPTH] for start in starts]
        assert suffixes == sorted(suffixes)
        assert matches_previous.tolist() == [
            a == b and len(a) == DEPTH for a, b in zip(suffixes, suffixes[1:])
        ]
        seen_starts += starts
    assert sorted(seen_starts) == list(range(triggers[-1] + 1))


def test_repeat_removal_matches_brute_force_on_boundary_cases(spark):
    passage = prose(1, 300).replace("\n", " ")
    texts = [
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "34"),
        *(f"{delimiter}{passage[1000:1399]}{delimiter}" for delimiter in "éè"),
        *(prose(2)[:300], prose(2)[300:600], prose(2)),
        *("a" * 400, "b" * 401, "xy" * 3_000, 2 * prose(3) + prose(4) + prose(3)),
        *(replace_random_words(prose(5, 600), seed, 4) for seed in range(5)),
        *(2 * ["short copy"]),
        prose(9009, 40_000)[-450:],
    ]
    assert_equals_brute_force(spark, make_document_rows(texts) + EDGE_CASE_ROWS, 400)


@pytest.mark.parametrize("max_part", [5_000, 2])
def test_splitting_oversized_partitions_preserves_result(at_scale, max_part):
    rng, passage = random.Random(0), prose(6, 12)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    texts = [
        make_noise() + passage[rng.randrange(25) : rng.randrange(40, 70)] + make_noise()
        for _ in range(300)
    ]
    assert_equals_brute_force(
        at_scale, make_document_rows(texts), 41, max_part=max_part
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
