"""Remove long repeated substrings from a corpus, using a suffix array built by prefix-free parsing.

Every substring of length ``min_bytes`` contains a trigger, and equal substrings contain the same first trigger at the
same offset. The suffix array therefore splits into independent partitions, one per trigger: the phrases that end with
it and the parse suffixes that start with it (see :mod:`wattloom.llm.prefix_free`). A *context* is one such occurrence:
the ``lead`` of a phrase up to its closing trigger, plus the ``tail`` of ``min_bytes`` starting at that trigger. It
represents the suffixes that start in its lead.

1. Parse the texts into contexts, keeping only positions and digests.
2. Drop triggers that occur only once, since they cannot be in a repeat. Identical contexts match in full, and are
   deduplicated before sorting.
3. For triggers with several distinct contexts, fetch the context bytes once and sort the suffixes in corpus order.
4. Join the matches back to every occurrence and remove the matched spans.

The sorting cost therefore scales with the amount of distinct text, regardless of how often it is repeated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wattloom.llm import prefix_free
from wattloom.llm.batches import flatten_to_bytes, pieces
from wattloom.llm.rows import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    row_key,
    split_by_bloom_filter,
    sparse_join,
    text_or_empty,
)
from wattloom.operators.skew import salted_join
from wattloom.sources.scratch import materialize

# Number of offset ranges that an oversized suffix array partition is split into.
FAN_OUT = 4

PARSE_SCHEMA = "key struct<doc_id: long, content: long>, start int, lead int, length int, trigger long, digest long"
MATCH_SCHEMA = "trigger long, digest long, nearest int, farthest int"
CONTEXT_KEY = ["trigger", "digest"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_part: int = 5_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    Texts are processed as UTF-8 bytes, and null is treated as empty. A substring never crosses document boundaries, but
    its duplicate may be in the same document and overlap it. All occurrences are removed, including the first, and
    duplicates are detected on the original input. Contexts with the same trigger are considered equal if an additional
    64-bit digest matches.

    Each input row produces one output row and is treated as a separate document regardless of its ``doc_id``, so
    duplicate rows count as repeats of each other. Other columns are ignored. Empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a repeat to remove; at least 20.
        max_part: Maximum number of contexts per suffix array partition. Larger partitions are split, which does not
            affect the result.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (maximal byte ranges, zero-based) and the ``kept``
        bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte character.
    """
    if min_bytes < 20 or max_part < 1:
        raise ValueError("min_bytes must be at least 20, and max_part positive")
    width = min_bytes // 2
    text_bytes = text_or_empty().cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("long"), "text").select(
        row_key(), text_bytes
    )
    parsed = materialize(
        texts.mapInArrow(partial(_parse_contexts, width, min_bytes), PARSE_SCHEMA)
    )

    occurrences = _filter_shared_triggers(parsed.filter("trigger IS NOT NULL"))
    contexts = occurrences.groupBy(*CONTEXT_KEY).agg(
        count("*").alias("size"),
        F.min(struct("key", "start", "lead", "length")).alias("first"),
    )
    contexts = materialize(contexts)
    matches = _find_match_offsets(contexts, texts, width, min_bytes, max_part)
    intra_doc_spans = parsed.filter("trigger IS NULL").select(
        "key", "start", expr("start + length AS stop")
    )
    removed_spans = materialize(
        merge_spans(
            _locate_match_spans(occurrences, contexts, matches, min_bytes).unionByName(
                intra_doc_spans
            )
        )
    )

    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return sparse_join(texts, removed_spans, "key", "left", least_limit=0).select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        when(col("spans").isNull(), col("text"))
        .otherwise(_remove_spans(col("text"), spans))
        .alias("kept"),
    )


def _filter_shared_triggers(parsed: DataFrame) -> DataFrame:
    """Return the materialized occurrences of triggers that appear more than once."""
    shared_triggers = materialize(
        parsed.groupBy("trigger").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        salted_join(
            split_by_bloom_filter(parsed, shared_triggers, "trigger")[0],
            shared_triggers,
            ["trigger"],
            "semi",
        )
    )


def _find_match_offsets(
    contexts: DataFrame, texts: DataFrame, width: int, min_bytes: int, max_part: int
) -> DataFrame:
    """Return rows with the ``nearest`` and ``farthest`` offsets before a context's trigger at which a repeat starts."""
    triggers = materialize(
        contexts.groupBy("trigger").agg(count("*").alias("size")).filter("size > 1")
    )
    matches = _match_all_offsets(
        contexts.filter("size > 1"), col("first.lead"), col("first.length"), min_bytes
    )
    parts = _attach_context_bytes(
        contexts, triggers.filter(col("size") <= max_part), texts
    ).withColumn("part", col("trigger"))

    skewed = triggers.filter(col("size") > max_part)
    if not skewed.isEmpty():
        skewed = _attach_context_bytes(contexts, skewed, texts).withColumn(
            "offset", lit(0)
        )
        num_offsets = prefix_free.max_trigger_gap(width)
        while True:
            duplicates, ranges, num_offsets = _split_skewed_contexts(
                skewed, num_offsets, min_bytes
            )
            matches = matches.union(
                _match_all_offsets(
                    duplicates,
                    F.length("lead"),
                    F.length("lead") + F.length("tail"),
                    min_bytes,
                )
            )
            needs_split = (col("size") > max_part) & lit(num_offsets > 1)
            parts = parts.union(ranges.filter(~needs_split).select(parts.columns))
            skewed = ranges.filter(needs_split)
            if skewed.isEmpty():
                break
    sorted_parts = parts.repartition("part").sortWithinPartitions("part")
    return matches.union(
        sorted_parts.mapInArrow(
            partial(_match_suffixes, width, min_bytes), MATCH_SCHEMA
        )
    )


def _attach_context_bytes(
    contexts: DataFrame, triggers: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the ``lead`` and ``tail`` bytes for each context of the given triggers."""
    selected = salted_join(
        contexts.select(*CONTEXT_KEY, "first.*"),
        triggers,
        ["trigger"],
        "semi",
        spread_by="digest",
    )
    slices_by_doc = selected.groupBy("key").agg(
        collect_list(struct(*CONTEXT_KEY, "start", "lead", "length")).alias("cuts")
    )
    return (
        sparse_join(texts, materialize(slices_by_doc), "key", least_limit=0)
        .select("text", inline("cuts"))
        .select(
            *CONTEXT_KEY,
            expr("substring(text, start + 1, lead) AS lead"),
            expr("substring(text, start + lead + 1, length - lead) AS tail"),
        )
    )


def _split_skewed_contexts(
    skewed: DataFrame, num_offsets: int, min_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split contexts covering ``num_offsets`` offsets from ``offset`` into narrower ranges with smaller partitions.

    All substrings in a range share the bytes around the trigger, and share more of them as the range narrows. These
    bytes are hashed into the new ``part`` key, so at the finest level a partition is a single substring. Returns the
    ranges that have an exact duplicate, the distinct ranges with the ``size`` of their partition, and the new number
    of offsets per range.
    """
    step = -(-num_offsets // FAN_OUT)
    nearest = col("offset")
    farthest = col("offset") + step - 1

    def lead_suffix(length: Column) -> Column:
        return substring(
            "lead", greatest(F.length("lead") - length, lit(0)) + 1, length
        )

    ranges = materialize(
        skewed.withColumn(
            "offset", explode(sequence(nearest, nearest + num_offsets - 1, lit(step)))
        )
        .filter(
            (F.length("lead") >= nearest) & (F.length("tail") >= min_bytes - farthest)
        )
        .select(
            *CONTEXT_KEY,
            "offset",
            xxhash64(
                nearest,
                lead_suffix(nearest),
                substring("tail", 1, min_bytes - farthest),
            ).alias("part"),
            lead_suffix(farthest).alias("lead"),
            substring("tail", 1, min_bytes - nearest).alias("tail"),
        )
    )
    dedup_key = ["part", "offset", "lead", "tail"]
    distinct_ranges = materialize(
        ranges.groupBy(dedup_key).agg(
            count("*").alias("size"), F.min(struct(*CONTEXT_KEY)).alias("first")
        )
    )
    part_sizes = materialize(
        distinct_ranges.groupBy("part").agg(count("*").alias("size")).filter("size > 1")
    )
    duplicates = salted_join(
        ranges,
        distinct_ranges.filter("size > 1").drop("first"),
        dedup_key,
        "semi",
        spread_by="digest",
    )
    return (
        duplicates,
        salted_join(
            distinct_ranges.select("first.*", *dedup_key),
            part_sizes,
            ["part"],
            spread_by="digest",
        ),
        step,
    )


def _match_all_offsets(
    contexts: DataFrame, lead_length: Column, length: Column, min_bytes: int
) -> DataFrame:
    """Return matches covering every offset at which a context contains a full ``min_bytes`` substring."""
    nearest = min_bytes - (length - lead_length)
    return contexts.filter(length >= min_bytes).select(
        *CONTEXT_KEY, nearest.alias("nearest"), lead_length.alias("farthest")
    )


def _locate_match_spans(
    occurrences: DataFrame, contexts: DataFrame, matches: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the matched byte range at each occurrence. It is contiguous because every match covers the trigger."""
    offset_bounds = matches.groupBy(*CONTEXT_KEY).agg(
        F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")
    )
    offset_bounds = materialize(
        offset_bounds.join(contexts.select(*CONTEXT_KEY, "size"), CONTEXT_KEY)
    )
    trigger_pos = col("start") + col("lead")
    return salted_join(occurrences, offset_bounds, CONTEXT_KEY).select(
        "key",
        (trigger_pos - col("farthest")).alias("start"),
        (trigger_pos - col("nearest") + min_bytes).alias("stop"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Casts between binary and string preserve bytes, even invalid UTF-8."""
    starts = concat(array(lit(0)), spans.getField("stop"))
    stops = concat(spans.getField("start"), array(F.length(text)))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _parse_contexts(
    width: int, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct contexts, plus null-trigger rows for the ranges of contexts repeated within it."""
    for chunk in pieces(batches):
        text, doc_bounds = flatten_to_bytes(chunk["text"])
        triggers = prefix_free.find_triggers(text, width)
        doc_indices = np.searchsorted(doc_bounds, triggers, "right") - 1
        starts = np.maximum(
            np.concatenate([[0], triggers + 1])[:-1], doc_bounds[doc_indices]
        )
        stops = np.minimum(triggers + min_bytes, doc_bounds[doc_indices + 1])
        triggers, doc_indices, starts, stops = (
            column[stops - starts >= min_bytes]
            for column in (triggers, doc_indices, starts, stops)
        )
        if not len(triggers):
            continue
        trigger_hashes = _hash_substrings(text, triggers, triggers + width)
        digests = _hash_substrings(text, starts, stops)

        order = np.lexsort((trigger_hashes, digests, doc_indices))
        is_duplicate = (
            np.diff(np.stack([trigger_hashes, digests, doc_indices])[:, order]) == 0
        ).all(axis=0)
        distinct = np.sort(order[np.concatenate([[True], ~is_duplicate])])
        duplicates = np.union1d(order[:-1][is_duplicate], order[1:][is_duplicate])
        is_range_start = np.concatenate(
            [[True], starts[duplicates[1:]] >= stops[duplicates[:-1]]]
        )[: len(duplicates)]
        row_indices = np.concatenate([distinct, duplicates[is_range_start]])
        row_stops = np.concatenate(
            [stops[distinct], stops[duplicates[np.roll(is_range_start, -1)]]]
        )
        is_range = np.arange(len(row_indices)) >= len(distinct)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices[row_indices]),
                "start": (starts - doc_bounds[doc_indices])[row_indices].astype(
                    np.int32
                ),
                "lead": (triggers - starts)[row_indices].astype(np.int32),
                "length": (row_stops - starts[row_indices]).astype(np.int32),
                "trigger": pa.array(trigger_hashes[row_indices], mask=is_range),
                "digest": pa.array(digests[row_indices], mask=is_range),
            }
        )


def _hash_substrings(
    text: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    substrings = map(
        text.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    ).view(np.int64)


def _match_suffixes(
    width: int, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield match offsets for suffixes that share a ``min_bytes`` prefix with an adjacent suffix in corpus order."""
    for contexts in _regroup_batches_by_part(batches):
        leads, tails = (contexts[name].to_numpy().tolist() for name in ("lead", "tail"))
        nearest = np.full(len(leads), min_bytes, np.int32)
        farthest = np.full(len(leads), -1, np.int32)
        for offset, order, matches_previous in prefix_free.compute_corpus_suffix_order(
            leads, tails, width, min_bytes
        ):
            repeated = np.concatenate(
                [order[:-1][matches_previous], order[1:][matches_previous]]
            )
            nearest[repeated], farthest[repeated] = (
                np.minimum(nearest[repeated], offset),
                offset,
            )
        matches = (
            contexts.select(CONTEXT_KEY)
            .append_column("nearest", [nearest])
            .append_column("farthest", [farthest])
        )
        yield from matches.filter(farthest >= 0).to_batches()


def _regroup_batches_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``part`` into tables so that no partition is split across tables."""
    pending = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        last_part_start = np.searchsorted(parts, parts[-1])
        if last_part_start or (pending and pending[-1]["part"][-1].as_py() != parts[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_part_start)])
            pending = []
        pending.append(batch.slice(last_part_start))
    if pending:
        yield pa.Table.from_batches(pending)
