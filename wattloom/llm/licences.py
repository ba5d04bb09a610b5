"""Detect licences by normalizing text to a canonical form, hashing it, and joining the digests to a catalogue.

Normalization follows the SPDX matching guidelines. It lowercases the text, removes whitespace, punctuation, comment
markers, list numbers and copyright lines, and standardizes spelling variants.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattloom.functions.vectors import let
from wattloom.llm.known_licences import known_licences
from wattloom.llm.rows import create_literal_table, repeat_rows, row_key, text_or_empty
from wattloom.operators.skew import lookup_join
from wattloom.sources.csv_files import file_name
from wattloom.sources.scratch import materialize

# Maps each spelling variant to its canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns expect lowercased lines. A wrapped line that only happens to start with "copyright" must not match.
COPYRIGHT_LINE_PATTERN = r"^[^\p{L}\p{N}(©]*+(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy))|©|\(c\)\s*+\d{4})"
LIST_NUMBER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
WORD_PATTERN = r"[\p{L}\p{N}]+|&"
RIGHTS_RESERVED = "allrightsreserved"


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load :mod:`wattloom.llm.known_licences` as a DataFrame with ``licence`` and ``text`` columns."""
    return create_literal_table(
        spark, known_licences(), "licence: string, text: string"
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, named by ID (e.g. ``GPL-3.0-only.txt``)."""
    licence_id = regexp_replace(file_name(), r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        licence_id.alias("licence"), col("value").alias("text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licence texts and notices.

    A multi-paragraph licence is also detected inside a longer document, such as in a source file header, if all its
    paragraphs appear consecutively. Matching is exact after normalization: a text that differs by a single word does
    not match, and neither does a sentence that only mentions a licence.

    Each input row produces one output row based on its own text, even if its ``doc_id`` is null or duplicated.
    Null and empty texts match nothing. Catalogue entries that share a digest are all reported; entries with a null ID
    or no words are ignored. Other columns are ignored, and either DataFrame may be empty.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        catalogue: ``licence`` and ``text`` rows, e.g. from :func:`load_builtin_catalogue` or :func:`read_catalogue`.

    Returns:
        A DataFrame with ``doc_id``, ``canonical_sha256`` (digest of the normalized full text), ``is_licence`` (whether
        the full text matches a licence) and ``licences`` (sorted IDs of all detected licences).
    """
    units = posexplode(
        let(_normalize_lines(text_or_empty()), _build_match_units)
    ).alias("unit", "canonical")
    units = docs.select(row_key(), "text").select("key", units)
    digests = units.select("key", "unit", sha2("canonical", 256).alias("digest"))
    is_full_text = col("unit") == 0
    # Consecutive parts of a licence share the same start offset (unit - part), so they group into one occurrence.
    occurrences = (
        lookup_join(
            digests, materialize(_build_catalogue_index(catalogue)), ["digest"], "left"
        )
        .filter(is_full_text | isnotnull("places"))
        .select("key", "unit", "digest", inline_outer("places"))
        .groupBy("key", "licence", "wording", "parts", col("unit") - col("part"))
        .agg(
            count_if(is_full_text).alias("copies"),
            collect_set(when(is_full_text, col("digest"))).alias("digests"),
            (size(collect_set("part")) == col("parts")).alias("complete"),
        )
    )
    results = occurrences.groupBy("key").agg(
        F.max("copies").alias("copies"),
        flatten(collect_set("digests"))[0].alias("canonical_sha256"),
        bool_or(expr("copies > 0 AND parts <=> 1")).alias("is_licence"),
        sort_array(collect_set(when(col("complete"), col("licence")))).alias(
            "licences"
        ),
    )
    return repeat_rows(results, "copies").select(
        "key.doc_id", "canonical_sha256", "is_licence", "licences"
    )


def _build_catalogue_index(catalogue: DataFrame) -> DataFrame:
    """Build an inverted index from each full-text or paragraph ``digest`` to its catalogue locations (``places``)."""
    lines = col("lines")
    location = struct(
        "licence", xxhash64("cut").alias("wording"), size("cut").alias("parts"), "part"
    )
    return (
        catalogue.select("licence", _normalize_lines(text_or_empty()).alias("lines"))
        .select(
            "licence",
            explode(
                array(array(_canonical_full_text(lines)), _split_paragraphs(lines))
            ).alias("cut"),
        )
        .select("*", posexplode("cut").alias("part", "canonical"))
        .filter("licence IS NOT NULL AND canonical <> ''")
        .groupBy(sha2("canonical", 256).alias("digest"))
        .agg(collect_set(location).alias("places"))
    )


def _normalize_lines(text: Column) -> Column:
    """Split text into lines and concatenate each line's words in canonical spelling. Copyright lines become null."""
    spellings = create_map(
        *(lit(word) for pair in CANONICAL_SPELLINGS.items() for word in pair)
    )

    def normalize_line(line: Column) -> Column:
        words = regexp_extract_all(
            regexp_replace(line, LIST_NUMBER_PATTERN, ""), lit(WORD_PATTERN), 0
        )
        normalized = transform(
            words,
            lambda word: when(
                word.isin(*CANONICAL_SPELLINGS), spellings[word]
            ).otherwise(word),
        )
        return when(~line.rlike(COPYRIGHT_LINE_PATTERN), concat_ws("", normalized))

    return transform(split(lower(text), "\n"), normalize_line)


def _strip_copyright(lines: Column) -> Column:
    """Remove the copyright statement: nulled copyright lines and any "All rights reserved" line."""
    return F.filter(lines, lambda line: line != RIGHTS_RESERVED)


def _canonical_full_text(lines: Column) -> Column:
    return coalesce(
        let(
            concat_ws("", _strip_copyright(lines)), lambda body: when(body != "", body)
        ),
        concat_ws("", lines),
    )


def _split_paragraphs(lines: Column) -> Column:
    delimited_lines = transform(
        _strip_copyright(lines), lambda line: when(line == "", "\n").otherwise(line)
    )
    return array_remove(split(concat_ws("", delimited_lines), "\n"), "")


def _build_match_units(lines: Column) -> Column:
    """Build an array of the canonical full text, its paragraphs and its lines, with an empty string between groups.

    Paragraphs or lines that would only duplicate the full text are omitted.
    """

    def delimit_if_multiple(units: Column) -> Column:
        return when(size(units) > 1, array_prepend(units, "")).otherwise(array())

    non_empty_lines = F.filter(lines, lambda line: line != "")
    return concat(
        array(_canonical_full_text(lines)),
        let(_split_paragraphs(lines), delimit_if_multiple),
        let(non_empty_lines, delimit_if_multiple),
    )
