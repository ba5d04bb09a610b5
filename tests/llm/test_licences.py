"""Tests for licence lookup by hash of the canonicalized text. All copyright holders are fictional."""

import textwrap
from hashlib import sha256

from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    same_rows,
)
from wattloom.llm.known_licences import APACHE_HEADER, FULL_TEXTS, GNU_GRANT, MIT
from wattloom.llm.licences import load_builtin_catalogue, read_catalogue, scan_licences

BSD = FULL_TEXTS["BSD-3-Clause"].replace("1.", "*").replace("2.", "(b)")

# (text, whether the entire text is a licence, expected licences)
CASES = [
    (MIT, True, ["MIT"]),
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n\r\n{MIT.upper()}",
        True,
        ["MIT"],
    ),
    (
        textwrap.indent(textwrap.fill(MIT, 22, break_long_words=False), " * "),
        True,
        ["MIT"],
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS"),
        True,
        ["MIT"],
    ),
    (MIT.replace("without restriction", "with restriction"), False, []),
    (
        f"© 2031 Nobody\nAll rights reserved.\n\n{BSD}",
        True,
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    ),
    (APACHE_HEADER.replace("http", "https"), True, ["Apache-2.0"]),
    (
        f"{prose(1, 40_000)}\nLicensed under CC BY-NC 4.0.\n{prose(2)}",
        False,
        ["CC-BY-NC-4.0"],
    ),
    (
        f"// SPDX-License-Identifier: ISC\n{prose(3)}\n\nReleased under\nthe MIT licence.\n",
        False,
        ["ISC", "MIT"],
    ),
    ("This is not released under the MIT License.", False, []),
]


def test_matching_ignores_only_legally_insignificant_differences(at_scale):
    docs = make_documents_df(
        at_scale, make_document_rows(text for text, *_ in CASES) + EDGE_CASE_ROWS
    )
    actual = (
        scan_licences(docs, load_builtin_catalogue(at_scale))
        .drop("canonical_sha256")
        .collect()
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)] + [
        (row[0], False, []) for row in EDGE_CASE_ROWS
    ]
    assert same_rows(actual, expected)


def test_handles_duplicate_and_null_catalogue_entries_and_empty_inputs(spark):
    entries = [
        ("B", "Our terms"),
        *2 * [("A", "our TERMS!")],
        (None, "our terms"),
        ("C", None),
        ("D", "..."),
    ]
    catalogue = make_df(spark, entries, "licence string, text string")
    docs = make_documents_df(spark, make_document_rows(["Our, terms", None]))
    assert same_rows(
        scan_licences(docs, catalogue).collect(),
        [
            (0, sha256(b"ourterms").hexdigest(), True, ["A", "B"]),
            (1, sha256().hexdigest(), False, []),
        ],
    )
    assert [
        row.licences for row in scan_licences(docs, catalogue.limit(0)).collect()
    ] == [[], []]
    assert scan_licences(docs.limit(0), catalogue).collect() == []


def test_embedded_licence_requires_all_paragraphs_contiguous_and_in_order(spark):
    def make_source_file(header: str) -> str:
        return f"/*\n * Copyright 2031 Nobody\n{textwrap.indent(header, ' * ', lambda _: True)} */\nint main() {{}}\n"

    grant, condition, disclaimer = MIT.split("\n\n")
    cases = [
        (make_source_file(MIT), ["MIT"]),
        (make_source_file(BSD), ["BSD-3-Clause"]),
        (
            make_source_file(APACHE_HEADER) + 2 * make_source_file(MIT),
            ["Apache-2.0", "MIT"],
        ),
        (
            make_source_file(
                GNU_GRANT.format(work="library", kind="Lesser General", version="2.1")
            ),
            ["LGPL-2.1-or-later"],
        ),
        (
            "\n".join(
                [
                    prose(1),
                    *(
                        part.replace("\n", " ")
                        for part in (grant, condition, disclaimer)
                    ),
                ]
            ),
            ["MIT"],
        ),
        (
            make_source_file(
                "\n\n".join([grant, condition, "Not for commercial use.", disclaimer])
            ),
            [],
        ),
        (make_source_file("\n\n".join([condition, grant, disclaimer])), []),
        (make_source_file("\n\n".join([grant, disclaimer])), []),
    ]
    docs = make_documents_df(spark, 3 * make_document_rows(text for text, _ in cases))
    actual = (
        scan_licences(docs, load_builtin_catalogue(spark))
        .drop("canonical_sha256")
        .collect()
    )
    assert same_rows(
        actual,
        3 * [(doc_id, False, licences) for doc_id, (_, licences) in enumerate(cases)],
    )


def test_reads_catalogue_from_directory_of_licence_files(spark, tmp_path):
    licence_text = "\n\n".join(map(prose, range(40)))
    (tmp_path / "Made Up-1.0+.txt").write_text(licence_text)
    docs = make_documents_df(
        spark,
        make_document_rows(
            [
                licence_text.upper(),
                f"Read me first.\n\n{licence_text}",
                licence_text[:-20],
            ]
        ),
    )
    actual = (
        scan_licences(docs, read_catalogue(spark, str(tmp_path)))
        .drop("canonical_sha256")
        .collect()
    )
    assert same_rows(
        actual,
        [(0, True, ["Made Up-1.0+"]), (1, False, ["Made Up-1.0+"]), (2, False, [])],
    )
