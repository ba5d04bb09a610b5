"""Tests for prefix-target expansion. All conversations are synthetic."""

from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm.texts import same_rows, with_clashing_columns
from wattloom.llm import chat

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_examples(spark, rows, **options):
    return chat.build_prefix_target_examples(
        with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA)), **options
    )


def parse_examples(examples_df):
    return examples_df.select(
        "conv_id", chat.parse_turns(col("text")), chat.extract_trainable_text()
    ).collect()


def test_builds_one_example_per_reply_with_full_prefix_and_loss_mask(spark):
    turns = [
        ("system", "Be 𝒳"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("assistant", "Again"),
        ("user", "Bye"),
    ]
    first, second = (
        make_examples(spark, [(1, 10 * n, *turn) for n, turn in enumerate(turns)])
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns[:3]
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        3,
        4,
    )
    assert [row.text[row.loss_start : row.loss_stop] for row in (first, second)] == [
        "Héllo",
        "Again",
    ]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    texts = [
        "".join(parts)
        for parts in product(
            ["<", "|", "\\", "<|im_end|>", "im_start|>", "\n", "$1"], repeat=3
        )
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    examples_df = make_examples(spark, rows)
    assert {row.text.count("<|") for row in examples_df.collect()} == {6}
    assert same_rows(
        parse_examples(examples_df),
        [
            (n, [(text, text), ("assistant", text)], text)
            for n, text in enumerate(texts)
        ],
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
        *2 * [(None, 0, "user", "a")],
    ]
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert same_rows(
        parse_examples(make_examples(spark, rows)), [(None, expected, "last")]
    )


def test_audit_covers_all_turns_of_long_and_unanswered_conversations(spark):
    turns = [
        ("assistant" if n % 2 else "user", f"turn {n} " * (20_000 if n == 77 else 1))
        for n in range(151)
    ]
    rows = [*((1, n, *turn) for n, turn in enumerate(turns)), (2, 0, "user", "anyone?")]
    long_conv, unanswered_conv = (
        chat.audit_examples(make_examples(spark, rows, keep_unanswered=True))
        .orderBy("conv_id")
        .collect()
    )
    replies = "".join(text for _, text in turns[1::2])
    assert (long_conv.n_turns, long_conv.n_examples, long_conv.loss_chars) == (
        151,
        76,
        len(replies),
    )
    assert long_conv.loss_sha256 == sha256(replies.encode()).hexdigest()
    assert (
        long_conv.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
    )
    assert (
        unanswered_conv.n_turns,
        unanswered_conv.loss_chars,
        unanswered_conv.loss_sha256,
    ) == (1, 0, sha256().hexdigest())


def test_empty_input_produces_no_examples(spark):
    assert chat.audit_examples(make_examples(spark, [])).collect() == []
