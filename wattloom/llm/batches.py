"""Array views of the texts in an Arrow batch, for the operators that use numpy inside their tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so a task takes on about this much text at a time.
MAX_CHUNK_BYTES = 1 << 20

# An odd 64-bit multiplier (2^64 over the golden ratio), and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedBatch(NamedTuple):
    """The words of several texts, end to end."""

    spellings: pa.Array
    hashes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about :data:`PIECE_BYTES` of ``text``. No text is ever cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // MAX_CHUNK_BYTES, prepend=-1)
        )
        for first, length in zip(firsts, np.diff(firsts, append=len(sizes))):
            yield batch.slice(first, length)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets at which the texts start and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split at ASCII white space. A word's hash ignores the case of A to Z; a null text has no words."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    spellings = split.flatten().filter(filled)
    owners = pc.list_parent_indices(split).filter(filled).to_numpy().astype(np.int64)
    coded = pc.ascii_lower(spellings).cast(pa.large_binary()).dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedBatch(
        spellings,
        hashes[coded.indices.to_numpy()],
        owners,
        np.bincount(owners, minlength=len(texts)),
    )


def hash_word_ngrams(
    words: TokenizedBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of every run of ``width`` words. A text with fewer words, but not none, is one run."""
    place = positions_within_groups(words.counts)
    remaining = words.counts[words.owners] - place
    hashes = words.hashes.copy()
    for step in range(1, min(width, len(hashes))):
        hashes[:-step] = np.where(
            remaining[:-step] > step,
            hashes[:-step] * GOLDEN_GAMMA + words.hashes[step:],
            hashes[:-step],
        )
    whole = (remaining >= width) | (place == 0)
    return mix64(hashes[whole]), words.owners[whole]


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """0 to ``count - 1`` for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def matrix_to_binary(
    matrix: np.ndarray, rows_per_value: np.ndarray | None = None
) -> pa.Array:
    """A binary column whose values are the bytes of one matrix row each, or of so many rows each."""
    counts = (
        np.ones(len(matrix), np.int64) if rows_per_value is None else rows_per_value
    )
    offsets = np.concatenate(
        [[0], np.cumsum(counts) * matrix.shape[1] * matrix.itemsize]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def binary_to_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The matrix behind :func:`binary_rows`."""
    return flatten_to_bytes(values)[0].view(dtype).reshape(-1, width)
