"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes, stored as rows of a numpy matrix.

The top bits of a hash select its bucket. Each bucket has a 16-bit register that stores the leading zero count of its
minimum hash and the ten bits after the first set bit, using a quarter of the space of a MinHash value. A register value
of 0 marks an empty bucket.
"""

import math

import numpy as np

from wattloom.llm.batches import GOLDEN_GAMMA, mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used as the value within a bucket; a float64 represents this many exactly.
VALUE_BITS = 53

# Maximum LSH false negative rate: the probability that a pair at the similarity threshold shares no band.
MISS_PROBABILITY = 1e-5

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 5.5


def compute_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the registers of ``n_sets`` sets from each element's hash and set index."""
    values = (hashes & np.uint64((1 << VALUE_BITS) - 1)).astype(np.float64)
    min_values = np.full(n_sets * NUM_BUCKETS, np.inf)
    np.minimum.at(
        min_values,
        set_indices * NUM_BUCKETS
        + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
        values,
    )
    is_filled = np.isfinite(min_values)
    fraction, bit_length = np.frexp(np.maximum(min_values[is_filled], 1))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(n_sets * NUM_BUCKETS, np.uint16)
    registers[is_filled] = (VALUE_BITS - bit_length + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(n_sets, NUM_BUCKETS)


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the band count and width, choosing the widest, then fewest, bands that meet :data:`MISS_PROBABILITY`."""
    for band_width in range(NUM_BUCKETS, 0, -1):
        n_bands = (
            1
            if threshold == 1
            else math.log(MISS_PROBABILITY)
            / math.log1p(-max(threshold**band_width, 1e-9))
        )
        if math.ceil(n_bands) * band_width <= NUM_BUCKETS:
            return math.ceil(n_bands), band_width
    return NUM_BUCKETS, 1


def compute_band_keys(
    registers: np.ndarray, n_bands: int, band_width: int
) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each sketch. The sketched sets must be non-empty.

    Sketches are densified first (Shrivastava, 2017): each empty register copies the first filled register in its own
    fixed probe order. Otherwise short texts sharing a single shingle would collide on a band.
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    densified = registers[:, : n_bands * band_width].astype(np.uint64)
    empty_rows, empty_cols = np.nonzero(densified == 0)
    for source_buckets in probe_order:
        if not len(empty_rows):
            break
        fill_values = registers[empty_rows, source_buckets[empty_cols]]
        densified[empty_rows, empty_cols] = fill_values | (
            source_buckets[empty_cols].astype(np.uint64) + np.uint64(1)
        ) << np.uint64(16)
        empty_rows = empty_rows[fill_values == 0]
        empty_cols = empty_cols[fill_values == 0]
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(registers), 1))
    for offset in range(band_width):
        keys = mix64(keys * GOLDEN_GAMMA + densified[:, offset::band_width])
    return keys.view(np.int64)


def estimate_similarity(
    registers: np.ndarray, set_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise Jaccard similarity estimates and the number of buckets each estimate is based on.

    Different hashes can produce equal registers, so the expected number of collisions for these ``set_sizes`` is
    subtracted from the match count.
    """
    is_filled = (registers > 0).astype(np.float32)
    union_buckets = (
        is_filled.sum(axis=1)[:, None] + is_filled.sum(axis=1) - is_filled @ is_filled.T
    )
    masked_registers = np.where(registers > 0, registers, 1)
    match_counts = np.stack(
        [(registers == row).sum(axis=1, dtype=np.uint16) for row in masked_registers]
    )
    return (match_counts - expected_collisions(set_sizes)) / np.maximum(
        union_buckets, 1
    ), union_buckets


def expected_collisions(set_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal, non-empty registers for each pair of disjoint sets of these sizes."""
    bounds = 0.5 ** np.arange(VALUE_BITS + 1) / NUM_BUCKETS
    leading_zero_probs = np.diff(np.exp(np.outer(set_sizes, np.log1p(-bounds))), axis=1)
    return (
        NUM_BUCKETS * (leading_zero_probs @ leading_zero_probs.T) / (1 << MANTISSA_BITS)
    )


def may_be_similar(
    registers: np.ndarray, set_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the sketch pairs that could reach ``threshold``, given their sizes and estimated similarity."""
    similarity, union_buckets = estimate_similarity(registers, set_sizes)
    margin = (
        STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / union_buckets)
        + 1 / union_buckets
    )
    passes_size_filter = np.minimum.outer(set_sizes, set_sizes) >= np.floor(
        threshold * np.maximum.outer(set_sizes, set_sizes)
    )
    return passes_size_filter & (similarity >= threshold - margin)
