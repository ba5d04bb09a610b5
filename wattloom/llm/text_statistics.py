"""Document-level text statistics as column expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    flatten,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattloom.functions.vectors import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"

# Size of the word n-grams used to measure repetition. Must be a power of two.
REPEAT_WINDOW = 8


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    * ``n_words`` and ``word_chars``: the number of words and the total code points in them.
    * ``n_symbols``, ``n_capitals`` and ``n_digits``: characters in each class.
    * ``n_lines`` and ``n_dup_lines``: lines that contain a word, and those of them that duplicate an earlier line.
    * ``n_repeat_words``: words covered by an n-gram of :data:`REPEAT_WINDOW` words that occurs more than once.
    * ``n_echo_words``: words equal to the preceding word.
    """

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def build_stats(tokenized: Column) -> Column:
        stats = {
            "n_words": size(tokenized.words),
            "word_chars": length(concat_ws("", tokenized.words)),
            "n_symbols": count_chars(SYMBOL_PATTERN),
            "n_dup_lines": size(tokenized.lines)
            - size(array_distinct(tokenized.lines)),
            "n_repeat_words": let(
                _window_hashes(tokenized.words), _count_repeated_words
            ),
            "n_echo_words": size(
                array_remove(
                    zip_with(
                        *_pair_with_offset(tokenized.words, 1), lambda a, b: a == b
                    ),
                    False,
                )
            ),
            "n_lines": size(tokenized.lines),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_digits": count_chars("[0-9]+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_stats
    )


def _pair_with_offset(values: Column, offset: int) -> tuple[Column, Column]:
    """Return two equal-length arrays that pair each element with the one ``offset`` positions after it."""
    num_pairs = greatest(size(values) - offset, lit(0))
    return F.slice(values, 1, num_pairs), F.slice(values, offset + 1, num_pairs)


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words, computed from the hashes of its two halves."""
    halves = words if width == 2 else _window_hashes(words, width // 2)
    return let(
        halves,
        lambda half: zip_with(
            *_pair_with_offset(half, width // 2), lambda a, b: xxhash64(a, b)
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows. Sorting by hash makes duplicate windows adjacent."""

    def find_duplicate_starts(windows: Column) -> Column:
        pairs = zip_with(
            *_pair_with_offset(windows, 1),
            lambda a, b: when(a.hash == b.hash, array(a.start, b.start))
        )
        return sort_array(flatten(F.filter(pairs, lambda pair: pair.isNotNull())))

    def count_covered_words(starts: Column) -> Column:
        increments = zip_with(
            *_pair_with_offset(starts, 1), lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        return aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)

    windows = sort_array(
        transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
    )
    return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
        let(let(windows, find_duplicate_starts), count_covered_words)
    )
