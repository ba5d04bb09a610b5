"""Benchmark decontamination as a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of positional word shingles. A document span missing at most ``k`` of them
must contain one of any ``k + 1``, so only the ``k + 1`` rarest in the corpus are used as join keys. Length and position
filters prune most candidates, and the rest are verified word by word. Full texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from wattloom.llm.rows import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    row_key,
    split_by_bloom_filter,
    text_or_empty,
    exclude_by_key,
)
from wattloom.operators.skew import salted_join, lookup_join
from wattloom.sources.scratch import materialize

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A word is a run of letters, digits and non-ASCII characters. Java regexes match listed characters faster than ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find every occurrence of a benchmark item window in the documents, ignoring punctuation and ASCII case.

    Each input row produces one output row based on its own text, even if its ``doc_id`` is null or duplicated.
    Documents and items with null text or no words never match. An item with a null id still produces matches but is
    not listed; rows that share an ``item_id`` are listed once. Other columns are ignored, and either input may be empty.

    Args:
        docs_df: DataFrame with ``doc_id`` and ``text`` columns.
        items_df: DataFrame of benchmark items with ``item_id`` and ``text`` columns; may be of any size.
        window_words: Number of consecutive item words that count as contamination. A shorter item is one window.
        shingle_words: Number of words per shingle.
        containment: Fraction of a window's shingles that must match at their expected positions. At 1, the window
            must occur verbatim, and ``shingle_words`` affects only performance.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a match), ``spans`` (those words as zero-based
        ranges), the sorted ``item_ids``, ``contaminated`` and the row's ``key``.
    """
    item_windows_df, matches_df = _find_window_matches(
        docs_df, items_df, window_words, shingle_words, containment
    )
    matches_df = materialize(matches_df)
    items_by_window_df = materialize(
        item_windows_df.groupBy("window").agg(collect_set("item_id").alias("item_ids"))
    )
    matched_items_df = (
        lookup_join(
            matches_df.select("key", "window").distinct(),
            items_by_window_df,
            ["window"],
            "inner",
            spread_by="key",
        )
        .select("key", explode("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contaminated_df = merge_spans(
        matches_df.select("key", "start", "stop").distinct()
    ).join(matched_items_df, "key", "left")
    # Case doesn't affect word boundaries, so words can be counted without lowercasing.
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return (
        docs_df.select(row_key(), n_words.alias("n_words"))
        .join(materialize(contaminated_df), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            total_span_length(spans).alias("n_hit"),
            spans.alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("spans").isNotNull().alias("contaminated"),
            "key",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that :func:`find_contamination` would flag, keeping all columns.

    Matches are never joined back to their items, so a template shared by many items costs the same as a single item.
    """
    _, matches_df = _find_window_matches(
        docs_df, items_df, window_words, shingle_words, containment
    )
    return exclude_by_key(docs_df, matches_df, row_key())


def _find_window_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized item windows and all of their matches in the documents."""
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "need 1 <= shingle_words <= window_words and 0 < containment <= 1"
        )
    item_windows_df = materialize(_build_item_windows(items_df, window_words))
    window_shingles_df = materialize(
        _explode_window_shingles(
            item_windows_df.select("window").distinct(), shingle_words, containment
        )
    )
    widths = sorted(
        row.width for row in window_shingles_df.select("width").distinct().collect()
    ) or [shingle_words]
    doc_shingles_df = _explode_document_shingles(docs_df, widths)
    prefix_index_df = materialize(
        _build_prefix_index(window_shingles_df, doc_shingles_df)
    )
    return item_windows_df, _verify_candidates(
        split_by_bloom_filter(doc_shingles_df, prefix_index_df, "token")[0],
        prefix_index_df,
        window_words,
    )


def _tokenize() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        lit(WORD_PATTERN),
        0,
    ).alias("words")


def _ngram_starts(n_words: Column, ngram_size: Column | int) -> Column:
    """Return the zero-based start position of each n-gram, or ``[0]`` if there are fewer than ``ngram_size`` words."""
    return sequence(lit(0), greatest(n_words - ngram_size, lit(0)))


def _build_item_windows(items_df: DataFrame, window_words: int) -> DataFrame:
    return (
        items_df.select("item_id", _tokenize())
        .withColumn("start", explode(_ngram_starts(size("words"), window_words)))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("window")
        )
        .filter(size("window") > 0)
    )


def _explode_window_shingles(
    windows_df: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per window shingle, with its ``offset`` and the number of mismatches allowed (``may_lack``)."""
    n_shingles = size("window") - col("width") + 1
    min_matches = ceil(n_shingles * lit(containment).cast("decimal(7, 6)"))
    return (
        windows_df.withColumn("width", least(size("window"), lit(shingle_words)))
        .withColumn("may_lack", n_shingles - min_matches.cast("int"))
        .withColumn("offset", explode(_ngram_starts(size("window"), col("width"))))
        .withColumn(
            "token", xxhash64(F.slice("window", col("offset") + 1, col("width")))
        )
    )


def _explode_document_shingles(docs_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per document shingle. The exploded rows share their ``words`` array until a shuffle copies it."""
    return (
        docs_df.select(row_key(), _tokenize())
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(_ngram_starts(size("words"), col("width"))))
        .withColumn(
            "token", xxhash64(F.slice("words", col("position") + 1, col("width")))
        )
        .drop("width")
    )


def _build_prefix_index(
    window_shingles_df: DataFrame, doc_shingles_df: DataFrame
) -> DataFrame:
    """Map each ``token`` to its corpus frequency and the windows whose prefix (rarest shingles) contains it."""
    frequencies_df = (
        split_by_bloom_filter(
            doc_shingles_df.select("token"), window_shingles_df, "token"
        )[0]
        .groupBy("token")
        .agg(count("*").alias("size"))
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("size"), "token", "offset")
    )
    return (
        window_shingles_df.join(frequencies_df, "token", "left")
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= may_lack + 1 AND size > 0")
        .groupBy("token", "size")
        .agg(
            collect_list(struct("window", "width", "may_lack", "offset")).alias(
                "windows"
            )
        )
    )


def _verify_candidates(
    doc_shingles_df: DataFrame, prefix_index_df: DataFrame, window_words: int
) -> DataFrame:
    """Probe the prefix index and return the verified matches as word ranges ``[start, stop)`` per document ``key``."""
    left_context_size = least("position", lit(window_words))
    probes_df = doc_shingles_df.select(
        "key",
        "token",
        "position",
        size("words").alias("n_words"),
        F.slice(
            "words",
            col("position") - left_context_size + 1,
            left_context_size + window_words,
        ).alias("nearby"),
    )
    candidates_df = (
        salted_join(probes_df, prefix_index_df, ["token"])
        .select(*probes_df.columns, inline("windows"))
        .withColumn("start", col("position") - col("offset"))
        .withColumn("stop", col("start") + size("window"))
    )

    def is_mismatch(offset: Column) -> Column:
        doc_shingle = F.slice(
            "nearby", left_context_size - col("offset") + offset + 1, col("width")
        )
        return doc_shingle != F.slice("window", offset + 1, col("width"))

    is_long_enough = col("n_words") >= size("window")
    is_in_bounds = (col("start") >= 0) & (col("stop") <= col("n_words"))
    n_mismatches = size(
        F.filter(_ngram_starts(size("window"), col("width")), is_mismatch)
    )
    is_match = when(is_long_enough & is_in_bounds, n_mismatches <= col("may_lack"))
    return candidates_df.filter(is_match).select("key", "window", "start", "stop")
