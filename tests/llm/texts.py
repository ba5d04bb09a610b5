"""Helpers for building small synthetic text datasets in tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re in ed nd ha at",
    "de": "ch ung ei ver sch ge keit zu ü lich",
    "fr": "é eau ou le que ç ai",
}

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = "key row kept words spans size salt rate copies position cell count filter_word odd.name".split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate random text with 10 words per sentence and 40 words per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\r\n\x0b\x0c ", "en", None),
    (9004, "Éa b 𝒳 İK\x00z", None, None),
    (None, prose(9005), "en", "web"),
    (None, None, None, None),
    *2 * [(9006, prose(9006), "en", "web")],
    (9007, prose(9007), "en", "web"),
    (9007, prose(9008), "en", "web"),
    (9009, prose(9009, 40_000), "en", "web"),
]


def make_document_rows(
    texts: Iterable[str | None],
    first_id: int = 0,
    lang: str = "en",
    source: str = "web",
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"extra {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame that also includes every column in `CLASHING_COLUMNS`."""
    return with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def same_rows(actual: Iterable, expected: Iterable) -> bool:
    """Return True if both inputs contain the same rows, counting duplicates and ignoring order."""

    def normalize(value: object) -> object:
        return (
            [normalize(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        )

    return sorted(map(repr, normalize(list(actual)))) == sorted(
        map(repr, normalize(list(expected)))
    )
