"""Prefix-free parsing (Boucher et al., 2019) and the suffix ordering derived from it.

A trigger is a fixed-width string whose minimum rolling hash is at its first or last position. This depends only on the
string itself, and the gap between triggers is bounded (Edgar, 2021). A phrase spans from the start of one trigger to
the end of the next. Phrase suffixes that contain the full closing trigger are therefore prefix-free, so two text
suffixes are ordered by those phrase suffixes, with ties broken by the remainder of their parses.
"""

from collections.abc import Iterator

import numpy as np

from wattloom.llm.batches import GOLDEN_GAMMA

# The rolling hash reads this many bytes as one integer, so each step shifts one byte out and one in.
HASHED_BYTES = 8


def max_trigger_gap(width: int) -> int:
    """Return the number of consecutive windows of ``width`` bytes that is guaranteed to include a trigger."""
    return width - HASHED_BYTES


def find_triggers(text: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all triggers in a byte array."""
    if len(text) < width:
        return np.empty(0, np.int64)
    packed_windows = np.ndarray(
        len(text) - HASHED_BYTES + 1, "<u8", np.ascontiguousarray(text), strides=(1,)
    )
    hashes = (packed_windows * GOLDEN_GAMMA).view(np.uint32)[1::2].copy()
    gap = max_trigger_gap(width)
    rolling_min, span = hashes, 0
    while span < gap:
        step = min(span + 1, gap - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    return np.flatnonzero(
        (rolling_min == hashes[:-gap]) | (rolling_min == hashes[gap:])
    )


def parse_suffix_array(
    parse_suffixes: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of parse suffixes expanded to ``depth`` bytes.

    Phrases are prefix-free, so sorting the expanded bytes is equivalent to sorting the phrase sequences.
    """
    order = np.array(sorted(range(len(parse_suffixes)), key=parse_suffixes.__getitem__))
    padded_suffixes = _to_padded_matrix(
        [parse_suffixes[index] for index in order], depth
    )
    lengths = np.array([len(parse_suffixes[index]) for index in order])
    mismatches = padded_suffixes[1:] != padded_suffixes[:-1]
    padded_lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return order, np.concatenate(
        [[0], np.minimum(padded_lcp, np.minimum(lengths[1:], lengths[:-1]))]
    )


def dictionary_suffix_ranks(
    phrase_prefixes: list[bytes], trigger_ranks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ranks of the dictionary suffixes that start 0, 1, ... bytes before the closing trigger.

    Each phrase is given by its prefix (the bytes before that trigger) and the trigger's rank. The ranks at each offset
    are induced from those at the previous offset. Equal suffixes have equal ranks, and phrases that are too short for
    the offset have rank -1.
    """
    lengths = np.array([len(prefix) for prefix in phrase_prefixes])
    reversed_prefixes = _to_padded_matrix(
        [prefix[::-1] for prefix in phrase_prefixes], lengths.max()
    )
    ranks = trigger_ranks
    yield ranks
    for offset in range(lengths.max()):
        valid_indices = np.flatnonzero(lengths > offset)
        sort_keys = (
            reversed_prefixes[valid_indices, offset].astype(np.int64) << 32
            | ranks[valid_indices]
        )
        ranks = np.full(len(phrase_prefixes), -1)
        ranks[valid_indices] = np.unique(sort_keys, return_inverse=True)[1]
        yield ranks


def compute_corpus_suffix_order(
    phrase_prefixes: list[bytes], parse_suffixes: list[bytes], width: int, depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Combine the parse and dictionary suffix arrays to sort text suffixes by their first ``depth`` bytes.

    Context ``i`` is a phrase occurrence: ``phrase_prefixes[i]`` followed by ``parse_suffixes[i]``, which starts with
    the closing trigger. For each offset before that trigger, yields the offset, the context indices sorted by the text
    suffix starting there, and a mask of whether each context after the first shares a ``depth``-byte prefix with its
    predecessor. Suffixes at different offsets never share a prefix that long.
    """
    parse_order, lcp = parse_suffix_array(parse_suffixes, depth)
    trigger_ranks = np.cumsum(lcp < width)
    dictionary: dict[tuple[bytes, int], int] = {}
    phrases = zip(
        (phrase_prefixes[index] for index in parse_order), trigger_ranks.tolist()
    )
    preceding_phrase_ids = np.array(
        [dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases]
    )
    ranks_by_offset = dictionary_suffix_ranks(
        [prefix for prefix, _ in dictionary], np.array([rank for _, rank in dictionary])
    )
    for offset, phrase_ranks in enumerate(ranks_by_offset):
        ranks = phrase_ranks[preceding_phrase_ids]
        valid_indices = np.flatnonzero(ranks >= 0)
        order = valid_indices[np.argsort(ranks[valid_indices], kind="stable")]
        lcp_interval_ids = np.cumsum(lcp < depth - offset)
        yield offset, parse_order[order], (np.diff(ranks[order]) == 0) & (
            np.diff(lcp_interval_ids[order]) == 0
        )


def _to_padded_matrix(strings: list[bytes], length: int) -> np.ndarray:
    joined = b"".join(string.ljust(length, b"\0") for string in strings)
    return np.frombuffer(joined, np.uint8).reshape(len(strings), length)
