"""Tests for the prefix-filtered join against benchmark items. All items are synthetic."""

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    same_rows,
    with_clashing_columns,
)
from wattloom.llm.decontamination import drop_contaminated, find_contamination

WORDS = [f"wörd{i}" for i in range(30)]
ITEMS = [
    (1, " ".join(WORDS)),
    (10, " ".join(WORDS[5:16])),
    *2 * [(2, "Short item")],
    (3, "solo"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "nameless leak here"),
    (7, " ".join(prose(9009, 40_000).split()[-10:])),
]


def make_items_df(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id bigint, text string"))


def test_find_contamination_matches_brute_force(at_scale):
    texts = [
        *(
            " ".join(WORDS[start:stop])
            for start, stop in ((0, 9), (0, 10), (20, 30), (4, 17))
        ),
        f"{prose(1)} {', '.join(WORDS[:10]).title()}! {prose(2)} {'_'.join(WORDS[:12])}",
        " ".join(WORDS[:10]).upper(),
        " ".join(WORDS[5:10] + WORDS[:5]),
        " ".join(WORDS[:10] + WORDS[20:]),
        *("la " * count for count in (9, 10, 500)),
        *("short", "a SHORT-item", "solo", "solos", "the nameless leak here"),
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, "solo solo", None, None), (9007, "solo", "en", "web")]
    )
    actual = (
        find_contamination(
            make_documents_df(at_scale, rows), make_items_df(at_scale, ITEMS)
        )
        .drop("key")
        .collect()
    )
    expected = zip(rows, brute_force.contamination([row[1] for row in rows], ITEMS))
    assert same_rows(
        actual,
        [
            (row[0], n, sum(b - a for a, b in spans), spans, ids, bool(spans))
            for row, (n, spans, ids) in expected
        ],
    )


def test_lower_containment_threshold_tolerates_edits_at_any_position(spark):
    edit_positions = [(0,), (4,), (9,), (0, 9), (2, 7)]
    texts = [
        " ".join("other" if i in positions else WORDS[i] for i in range(10))
        for positions in edit_positions
    ]
    result_df = find_contamination(
        make_documents_df(spark, make_document_rows(texts)),
        make_items_df(spark, [(1, " ".join(WORDS[:10]))]),
        containment=0.625,
    )
    assert [row.contaminated for row in result_df.orderBy("doc_id").collect()] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = (
        find_contamination(
            make_documents_df(spark, make_document_rows(["solo"])),
            make_items_df(spark, []),
        )
        .drop("key")
        .collect()
    )
    assert tuple(row) == (0, 1, 0, [], [], False)


def test_drop_contaminated_keeps_exactly_the_clean_rows_when_many_items_share_a_template(
    at_scale,
):
    template = "choose the best answer to the following question and explain why"
    items = ITEMS + [
        (item_id, f"{template} question{item_id}") for item_id in range(100, 1_100)
    ]
    texts = [
        f"{prose(1)} {template}",
        template.partition(" following")[0],
        prose(2),
        " ".join(WORDS[3:13]),
    ]
    rows = (
        2 * make_document_rows(texts) + EDGE_CASE_ROWS + [(9007, "solo", "en", "web")]
    )
    docs = make_documents_df(at_scale, rows)
    reference_results = brute_force.contamination([row[1] for row in rows], items)
    contaminated_texts = {
        row[1] for row, (_, spans, _) in zip(rows, reference_results) if spans
    }
    assert len(contaminated_texts) == 4
    clean_rows = drop_contaminated(docs, make_items_df(at_scale, items)).collect()
    assert same_rows(
        clean_rows,
        [row for row in docs.collect() if row.text not in contaminated_texts],
    )
