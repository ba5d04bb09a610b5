"""Chat formatting by prefix-target expansion: one training example per assistant turn.

A turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Within roles and texts, a ``<`` followed by any
number of backslashes and a ``|`` is escaped with one more backslash. This prevents content from being parsed as a
special token, leaves all other content unchanged, and can be reversed with :func:`unescape`.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from wattloom.functions.frames import cumulative_frame
from wattloom.functions.vectors import let
from wattloom.llm.rows import text_or_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

# Output size is quadratic in conversation length, so long conversations are split into chunks of this many examples.
EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape every sequence that looks like the start of a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_target_examples(
    turns_df: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and a loss mask covering only that reply.

    Every row is a turn; duplicates are kept. Turns are ordered by ``turn`` with nulls last, then by role and text.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, text is never truncated, and empty input gives empty output. A conversation is aggregated only as far as
    its longest example requires, and must fit in a single string.

    Args:
        turns_df: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        target_role: The role whose turns are trained on.
        keep_unanswered: If a conversation doesn't end with a reply, also emit a final example with all of its
            turns and an empty loss mask.

    Returns:
        ``conv_id``, ``n_turns`` (number of turns in the example), ``text``, ``trainable``, and the loss mask as the
        zero-based code point range ``[loss_start, loss_stop)``.
    """
    conversations_df = _format_conversations(turns_df, target_role, keep_unanswered)
    is_long = size("cuts") > EXAMPLES_PER_TASK
    chunks_df = conversations_df.filter(~is_long).unionByName(
        _split_long_conversations(conversations_df.filter(is_long))
    )
    return chunks_df.select("conv_id", "text", inline("cuts")).select(
        "conv_id",
        "n_turns",
        substring("text", 1, col("loss_stop") + len(END)).alias("text"),
        "trainable",
        "loss_start",
        "loss_stop",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        fields = split(turn, f"{re.escape(SEPARATOR)}|{re.escape(END)}")
        return let(
            fields,
            lambda parts: struct(
                unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    return transform(
        F.filter(split(text, re.escape(START)), lambda turn: turn != ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_stop") - col("loss_start"))
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Parse formatted examples and compute per-conversation checksums for reconciliation against the source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) describe the longest example.
    ``loss_chars`` and ``loss_sha256`` describe the text covered by all loss masks, in order. ``formatted_chars`` is
    the total length of all ``n_examples`` examples.
    """
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_df = examples_df.withColumn("turns", parse_turns(col("text"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("digest"),
        extract_trainable_text().alias("trained"),
        length("text").alias("chars"),
    )
    trainable_text = array_join(
        sort_array(collect_list(struct("n_turns", "trained"))).trained, ""
    )
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        max_by("digest", "n_turns").alias("turns_sha256"),
        length(trainable_text).cast("long").alias("loss_chars"),
        sha2(trainable_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _format_conversations(
    turns_df: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect the boundaries of its examples in ``cuts``."""
    role = coalesce("role", lit(""))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    formatted_turn = concat(
        lit(START), escape(col("role")), lit(SEPARATOR), "escaped", lit(END)
    )
    turn_offsets_df = (
        turns_df.select(
            "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
        )
        .repartition("conv_id")
        .withColumn("escaped", escape(col("text")))
        .withColumn("block", formatted_turn)
        .withColumns(
            {
                "n_turns": row_number().over(turn_window),
                "loss_stop": (
                    F.sum(length("block")).over(cumulative_frame(turn_window))
                    - len(END)
                ).cast("int"),
                "is_last": lead("role").over(turn_window).isNull(),
                "trainable": col("role") == target_role,
            }
        )
    )
    loss_start = col("loss_stop") - when(col("trainable"), length("escaped")).otherwise(
        0
    )
    boundary = struct(
        "n_turns", "trainable", loss_start.alias("loss_start"), "loss_stop"
    )
    ends_example = col("trainable") | (col("is_last") & lit(keep_unanswered))
    return turn_offsets_df.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "block"))).block, ""
        ).alias("text"),
        sort_array(collect_list(when(ends_example, boundary))).alias("cuts"),
    )


def _split_long_conversations(conversations_df: DataFrame) -> DataFrame:
    """Split ``cuts`` into chunks and repartition them across tasks, each with only the text prefix it needs."""
    chunk_starts = sequence(lit(1), size("cuts"), lit(EXAMPLES_PER_TASK))
    return (
        conversations_df.withColumn("first", explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", col("first"), EXAMPLES_PER_TASK))
        .withColumn(
            "text", substring("text", 1, array_max("cuts.loss_stop") + len(END))
        )
        .repartition("conv_id", "first")
        .drop("first")
    )
