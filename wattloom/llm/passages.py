"""Split texts into passages and encode each passage as a compact uint8 feature vector."""

import string

import numpy as np
import pyarrow as pa

from wattloom.llm.batches import (
    flatten_to_bytes,
    positions_within_groups,
    mix64,
    split_words,
    hash_word_ngrams,
)

PASSAGE_WORDS = 64
REPEAT_WINDOW = 4

# Each lowercase letter and punctuation mark has its own class, followed by one class each for uppercase letters,
# digits, UTF-8 lead bytes of non-ASCII characters, and all other bytes.
BYTE_GROUPS = [
    *(character.encode() for character in string.ascii_lowercase + string.punctuation),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0xC0, 0x100)),
]
BYTE_CLASSES = np.array(
    [
        next(
            (class_id for class_id, group in enumerate(BYTE_GROUPS) if byte in group),
            len(BYTE_GROUPS),
        )
        for byte in range(256)
    ]
)
NUM_LENGTH_CLASSES = 16
NUM_WORD_CLASSES = 64
NUM_FEATURES = len(BYTE_GROUPS) + 1 + NUM_LENGTH_CLASSES + NUM_WORD_CLASSES + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of :data:`NUM_FEATURES` bytes per passage, and the passage count of each text.

    Each text is split evenly into passages of up to :data:`PASSAGE_WORDS` words; a text with no words yields one empty
    passage. The features are the square roots of:

    - the relative frequencies of byte classes, word lengths and hashed words;
    - the fraction of words that are equal to the previous word;
    - the fraction of words that are repeated within the passage;
    - the fraction of word n-grams that are repeated within the text;
    - the passage length as a fraction of the maximum.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    num_passages = passage_counts.sum()
    word_positions = positions_within_groups(words.counts)
    text_lengths = words.counts[words.owners]
    passage_ids = (np.cumsum(passage_counts) - passage_counts)[
        words.owners
    ] + word_positions * passage_counts[words.owners] // text_lengths

    def compute_frequencies(
        group_ids: np.ndarray, class_ids: np.ndarray, num_classes: int
    ) -> np.ndarray:
        histogram = np.bincount(
            group_ids * num_classes + class_ids, minlength=num_passages * num_classes
        ).reshape(num_passages, num_classes)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    word_bytes, offsets = flatten_to_bytes(words.spellings)
    word_lengths = np.diff(offsets)
    is_ngram_start = (text_lengths - word_positions >= REPEAT_WINDOW) | (
        word_positions == 0
    )
    features = [
        compute_frequencies(
            np.repeat(passage_ids, word_lengths),
            BYTE_CLASSES[word_bytes],
            len(BYTE_GROUPS) + 1,
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(word_lengths, NUM_LENGTH_CLASSES) - 1,
            NUM_LENGTH_CLASSES,
        ),
        compute_frequencies(
            passage_ids,
            (words.hashes % np.uint64(NUM_WORD_CLASSES)).astype(np.int64),
            NUM_WORD_CLASSES,
        ),
        compute_frequencies(
            passage_ids,
            (words.hashes == np.roll(words.hashes, 1)) & (word_positions > 0),
            2,
        )[:, 1:],
        compute_frequencies(passage_ids, _is_repeated(words.hashes, passage_ids), 2)[
            :, 1:
        ],
        compute_frequencies(
            passage_ids[is_ngram_start],
            _is_repeated(*hash_word_ngrams(words, REPEAT_WINDOW)),
            2,
        )[:, 1:],
        np.bincount(passage_ids, minlength=num_passages)[:, None] / PASSAGE_WORDS,
    ]
    return np.rint(np.sqrt(np.hstack(features)) * 255).astype(np.uint8), passage_counts


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes ^ mix64(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[duplicate_positions]] = repeated[order[duplicate_positions + 1]] = (
        True
    )
    return repeated
