"""Brute-force reference implementations of the text operators, in plain Python and not intended to scale."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list, n: int) -> list[tuple]:
    """Return all n-grams. A non-empty list with fewer than ``n`` tokens yields a single, shorter n-gram."""
    return [
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    ]


def to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(run[0], run[-1] + 1) for run in runs]


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_near_duplicates(
    texts: dict[int, str | None], threshold: str
) -> dict[int, tuple[int, int]]:
    """Map each document id to its shingle count and the smallest id in its connected component.

    Jaccard similarity is checked for every pair of documents that share a shingle.
    """
    shingle_sets = {
        doc_id: set(ngrams(words((text or "").translate(LOWER_ASCII)), 5))
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            intersection_sizes[pair] += count
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for (a, b), count in intersection_sizes.items():
        if (
            count * denominator
            >= numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def contamination(
    texts: list[str | None], benchmark_items: list[tuple]
) -> list[tuple[int, list, list]]:
    """Return the word count, matched spans and matched benchmark item ids for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in ngrams(tokenize(text), 10):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for tokens in map(tokenize, texts):
        match_mask = [False] * len(tokens)
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(tokens) - n + 1):
                if (ngram := tuple(tokens[start : start + n])) in item_ids_by_ngram:
                    match_mask[start : start + n] = [True] * n
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(tokens), to_spans(match_mask), sorted(matched_ids - {None}))
        )
    return results


def repeats(texts: list[str | None], min_length: int) -> list[tuple[list, bytes]]:
    """Remove repeated substrings of at least ``min_length`` bytes; return each text's removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + min_length])
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[hash(data[start : start + min_length])] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        results.append(
            (
                to_spans(list(removal_mask)),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results
