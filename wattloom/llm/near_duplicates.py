"""Near-duplicate detection on HyperMinHash sketches, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on an LSH band of registers share a bucket. A bucket's leader is its smallest document
   id, and buckets with the same leader are merged into one neighbourhood.
3. Neighbourhoods are partitioned into tiles of bounded size. Within a tile, the sketches select candidate pairs, only
   the candidates' texts are fetched, and pairs are verified until the tile's connected components are known. Candidate
   pairs are never materialized as rows.
4. In neighbourhoods with several tiles, members outside the main component are compared with all other members.

A group of near duplicates of any size is therefore processed in linear time. Only documents that resemble a large group
without belonging to it are compared with every member, and that work is also distributed across tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattloom.llm import hyperminhash
from wattloom.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    pieces,
    split_words,
    hash_word_ngrams,
)
from wattloom.llm.rows import pack_rows, row_key, split_by_bloom_filter, sparse_join
from wattloom.operators.graphs import connected_components
from wattloom.operators.skew import salted_join
from wattloom.sources.scratch import materialize_and_clean_up, materialize

# Approximate maximum number of shingles per neighbourhood block. A single large document can exceed it.
SHINGLES_PER_BLOCK = 1_000_000

TILE_KEYS = ["leader", "block", "other_block"]
SKETCHES_SCHEMA = "key struct<doc_id: long, content: long>, n_shingles long, fingerprint binary, registers binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_documents: int = 256,
) -> DataFrame:
    """Group documents that are transitively connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, compared by 64-bit hash. Words are
    split on ASCII whitespace, and ASCII case is ignored. A shorter text forms a single shingle; a text that is null or
    has no words has no shingles and matches nothing. The false negative rate is about 1 in 100,000 for a pair exactly
    at the threshold, and far lower for more similar pairs.

    The output has one row per input row. Rows with the same ``doc_id`` belong to the same group. A row with a null id
    matches nothing, has a null group and is kept. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        threshold: Minimum similarity (inclusive) for a pair to match. Must be in (0, 1].
        shingle_words: Number of words per shingle.
        block_documents: Approximate number of documents on each side of a task's pairwise comparison. Does not affect
            the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (true for that document).
    """
    if not 0 < threshold <= 1 or min(shingle_words, block_documents) < 1:
        raise ValueError(
            "need 0 < threshold <= 1, and positive shingle_words and block_documents"
        )
    return materialize_and_clean_up(
        docs.sparkSession,
        partial(_compute_groups, docs, threshold, shingle_words, block_documents),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id.

    All columns are preserved. If several rows have the group's smallest id, a content hash breaks the tie.
    """
    groups = find_near_duplicate_groups(docs, **options).filter("doc_id IS NOT NULL")
    duplicate_keys = (
        groups.groupBy(col("doc_id").alias("key"), "kept")
        .count()
        .filter("count > 1 OR NOT kept")
    )
    duplicate_keys = materialize(duplicate_keys.select("key", "kept"))
    packed_rows = pack_rows(docs, col("doc_id").cast("long").alias("key"))
    deduplicated = sparse_join(packed_rows, duplicate_keys, "key", "anti")
    tied_keys = duplicate_keys.filter("kept")
    if not tied_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
        )
        first_rows = (
            sparse_join(packed_rows, tied_keys, "key", "semi")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        deduplicated = deduplicated.unionByName(first_rows.drop("place"))
    return deduplicated.select("row.*")


def _compute_groups(
    docs: DataFrame, threshold: float, shingle_words: int, block_documents: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text").select(row_key(), "text")
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, shingle_words), SKETCHES_SCHEMA)
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
    if not valid_sketches.groupBy("key").count().filter("count > 1").isEmpty():
        valid_sketches = valid_sketches.dropDuplicates(["key"])
        texts = texts.dropDuplicates(["key"])
    distinct, duplicate_edges = _select_representatives(valid_sketches)
    members = _build_neighbourhoods(distinct, threshold, block_documents)
    find_edges = partial(
        _find_edges,
        distinct=distinct,
        texts=texts,
        threshold=threshold,
        shingle_words=shingle_words,
    )

    edges = find_edges(materialize(_build_diagonal_tiles(members)))
    components = materialize(connected_components(edges.union(duplicate_edges)))
    cross_tiles = materialize(
        _build_cross_tiles(members.filter("blocks > 1"), components)
    )
    if not cross_tiles.isEmpty():
        components = materialize(_merge_components(components, find_edges(cross_tiles)))

    shingle_counts = sketches.select("key.doc_id", "n_shingles")
    component = coalesce("component", "doc_id")
    return shingle_counts.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _select_representatives(valid_sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct non-empty shingle set, and edges from each duplicate to its representative."""
    duplicate_groups = valid_sketches.groupBy("fingerprint").agg(
        count("*").alias("size"), F.min("key.doc_id").alias("first")
    )
    duplicate_groups = materialize(duplicate_groups.filter("size > 1"))
    duplicates = salted_join(
        valid_sketches.select("key", "fingerprint"),
        duplicate_groups,
        ["fingerprint"],
        spread_by="key",
    )
    duplicates = materialize(
        duplicates.filter("key.doc_id <> first").select("key", "first")
    )
    distinct = sparse_join(
        valid_sketches.drop("fingerprint"), duplicates.select("key"), "key", "anti"
    )
    return distinct, duplicates.select(
        col("key.doc_id").alias("a"), col("first").alias("b")
    )


def _build_neighbourhoods(
    distinct: DataFrame, threshold: float, block_documents: int
) -> DataFrame:
    """Return the members of each ``leader``'s neighbourhood.

    ``weight`` is the fraction of a block that a member occupies, and ``blocks`` is the neighbourhood's block count.
    """
    with_bands = distinct.mapInArrow(
        partial(_add_band_keys, threshold),
        distinct.drop("registers").schema.toDDL() + ", bands array<long>",
    )
    bands = with_bands.select("key", "n_shingles", explode("bands").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        count("*").alias("size"), F.min("key.doc_id").alias("leader")
    )
    buckets = materialize(buckets.filter("size > 1"))
    weight = least(
        greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / block_documents)),
        lit(1.0),
    )
    members = salted_join(
        split_by_bloom_filter(bands, buckets, "bucket")[0],
        buckets,
        ["bucket"],
        spread_by="key",
    )
    members = materialize(
        members.select("leader", "key", weight.alias("weight")).distinct()
    )
    neighbourhood_sizes = members.groupBy("leader").agg(
        count("*").alias("size"), ceil(F.sum("weight")).alias("blocks")
    )
    large_neighbourhoods = materialize(neighbourhood_sizes.filter("blocks > 1"))
    return (
        salted_join(members, large_neighbourhoods, ["leader"], "left", spread_by="key")
        .drop("size")
        .fillna({"blocks": 1})
    )


def _assign_block(num_blocks_col: str) -> Column:
    return array(pmod(xxhash64("key", "leader"), num_blocks_col))


def _all_blocks(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself.

    The leader is replicated to every block so that a near-duplicate group spanning several blocks stays connected.
    """
    blocks = when(col("key.doc_id") == col("leader"), _all_blocks("blocks")).otherwise(
        _assign_block("blocks")
    )
    return members.select("leader", explode(blocks).alias("block"), "key").withColumns(
        {
            "other_block": col("block"),
            "probes": lit(True),
            "component": col("key.doc_id"),
        }
    )


def _build_cross_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each block of members outside the main component with each block of all members."""
    assigned_members = members.join(
        components, col("key.doc_id") == col("node"), "left"
    )
    assigned_members = materialize(
        assigned_members.select(
            *members.columns, coalesce("component", "key.doc_id").alias("component")
        )
    )
    component_stats = assigned_members.groupBy("leader", "component").agg(
        count("*").alias("size"), F.sum("weight").alias("weight")
    )
    neighbourhood_stats = component_stats.groupBy("leader").agg(
        F.sum("size").alias("size"),
        max_by("component", "weight").alias("main"),
        ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    assigned_members = salted_join(
        assigned_members,
        materialize(neighbourhood_stats.filter("stray_blocks > 0")),
        ["leader"],
        spread_by="key",
    )

    def explode_to_tiles(
        df: DataFrame, blocks: Column, other_blocks: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("block", explode(blocks)).withColumn(
            "other_block", explode(other_blocks)
        )
        return df.select(*TILE_KEYS, "key", "component", lit(is_probe).alias("probes"))

    probe_side = explode_to_tiles(
        assigned_members.filter("component <> main"),
        _assign_block("stray_blocks"),
        _all_blocks("blocks"),
        True,
    )
    return probe_side.unionByName(
        explode_to_tiles(
            assigned_members,
            _all_blocks("stray_blocks"),
            _assign_block("blocks"),
            False,
        )
    )


def _find_edges(
    tiles: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return edges ``(a, b)`` between components, with the same connectivity as the verified pairs in the tiles."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        return _find_candidates(tile, threshold)

    def verify_tile_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidates(
            tile, Fraction(threshold).limit_denominator(10**6), shingle_words
        )

    tiles = tiles.select(*TILE_KEYS, "key", "component", "probes")
    schema = tiles.drop("probes").schema.toDDL() + ", seat long, partners binary"
    candidates = materialize(
        sparse_join(distinct, tiles, "key")
        .groupBy(*TILE_KEYS)
        .applyInArrow(find_tile_candidates, schema)
    )
    return (
        sparse_join(texts, candidates, "key")
        .groupBy(*TILE_KEYS)
        .applyInArrow(verify_tile_candidates, "a long, b long")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, whose endpoints are the components' smallest nodes."""
    component_mapping = materialize(connected_components(edges))
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    targets = materialize(
        component_sizes.join(component_mapping.toDF("component", "target"), "component")
    )
    with_targets = salted_join(
        components, targets, ["component"], "left", spread_by="node"
    )
    return (
        with_targets.select("node", coalesce("target", "component").alias("component"))
        .unionByName(component_mapping)
        .distinct()
    )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, text_indices = hash_word_ngrams(split_words(texts), shingle_words)
    sorted_hashes = (
        np.sort(shingles)
        for shingles in np.split(
            hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
    )
    return [
        (
            shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            if len(shingles)
            else shingles
        )
        for shingles in sorted_hashes
    ]


def _sketch_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        shingle_sets = _compute_shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = hyperminhash.compute_sketches(
            np.concatenate(shingle_sets),
            np.repeat(np.arange(len(shingle_sets)), sizes),
            len(shingle_sets),
        )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "registers": matrix_to_binary(registers),
            }
        )


def _add_band_keys(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_bands, band_width = hyperminhash.choose_lsh_bands(threshold)
    for batch in batches:
        keys = hyperminhash.compute_band_keys(
            binary_to_matrix(batch["registers"], np.uint16, hyperminhash.NUM_BUCKETS),
            num_bands,
            band_width,
        )
        key_lists = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_bands, dtype=np.int32), keys.ravel()
        )
        yield batch.drop_columns(["registers"]).append_column("bands", key_lists)


def _find_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the members that may be similar to a member of another component.

    ``seat`` is the candidate's index within the tile, and ``partners`` is a bitmap of the indices to compare it with.
    """
    registers = binary_to_matrix(
        tile["registers"].combine_chunks(), np.uint16, hyperminhash.NUM_BUCKETS
    )
    component_ids = tile["component"].to_numpy()
    is_probe = tile["probes"].to_numpy()
    pair_mask = hyperminhash.may_be_similar(
        registers, tile["n_shingles"].to_numpy(), threshold
    )
    pair_mask &= component_ids[:, None] != component_ids
    pair_mask = (
        np.triu(pair_mask)
        if is_probe.all()
        else pair_mask & np.outer(is_probe, ~is_probe)
    )
    candidate_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    pair_bitmaps = matrix_to_binary(
        np.packbits(pair_mask[np.ix_(candidate_indices, candidate_indices)], axis=1)
    )
    candidates = tile.select([*TILE_KEYS, "key", "component"]).take(candidate_indices)
    return candidates.append_column(
        "seat", pa.array(np.arange(len(candidate_indices)))
    ).append_column("partners", pair_bitmaps)


def _verify_candidates(
    tile: pa.Table, threshold: Fraction, shingle_words: int
) -> pa.Table:
    """Verify candidate pairs against their full shingle sets, skipping pairs that are already connected."""
    tile = tile.sort_by("seat")
    shingle_sets = [
        shingle_set
        for chunk in pieces(tile.to_batches())
        for shingle_set in _compute_shingle_sets(chunk["text"], shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids.astype(np.int32), np.cumsum(sizes)[:-1])
    pair_mask = np.unpackbits(
        binary_to_matrix(
            tile["partners"].combine_chunks(), np.uint8, -(-len(shingle_sets) // 8)
        ),
        1,
        len(shingle_sets),
    )

    old_components = tile["component"].to_numpy()
    new_components = old_components.copy()
    last_seen_in = np.full(len(vocabulary), -1, np.int32)
    for index, shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(
            pair_mask[index] & (new_components != new_components[index])
        )
        if len(candidates):
            last_seen_in[shingles] = index
            in_both = (
                last_seen_in[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                == index
            )
            intersection_sizes = np.add.reduceat(
                in_both,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            is_similar = (
                intersection_sizes * threshold.denominator
                >= (sizes[index] + sizes[candidates] - intersection_sizes)
                * threshold.numerator
            )
            if is_similar.any():
                components_to_merge = np.append(
                    new_components[candidates[is_similar]], new_components[index]
                )
                new_components[np.isin(new_components, components_to_merge)] = (
                    components_to_merge.min()
                )
    return pa.table(
        {
            "a": old_components[old_components != new_components],
            "b": new_components[old_components != new_components],
        }
    )
