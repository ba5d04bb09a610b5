"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.llm.texts import prose, same_rows, with_clashing_columns
from wattloom.llm.main_text import composite_density, extract_main_text, main_text

LINES = [*prose(1, 160).split("\n"), "Short.", "Fish & <chips>"]
PARAGRAPHS = [f"<p>{html.escape(line)}</p>" for line in LINES]
BODY = "".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
MENU, NOTE = f"<ul>{LINKS}</ul>", prose(2, 20)
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{prose(n, 35)}</p><a href="#r">Reply</a></div>'
    for n in range(12)
)
MALFORMED_HTML_TOKENS = "<p> </p> <div> </div> <a/href=x> </a> <nav> <td> <svg> <!-- <![x < & x <main> <h1>".split()

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article></main>"
    f"<aside><p>{prose(3, 400)}</p></aside><footer>{NOTE}</footer>",
    "class names": f'<div class="cookie-notice">{NOTE}</div><div id="content" class="has-sidebar">{BODY}</div>'
    f'<div id="readerComments"><p>{prose(4, 900)}</p></div>',
    "nameless boxes": f"<div>{MENU}</div><div>{NOTE}</div><div><div>{BODY}</div><div>{COMMENTS}</div></div>"
    f"<div>{NOTE}</div>",
    "a table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>{NOTE}</table>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(map(html.escape, LINES))}</div><div>{NOTE}</div>",
    "boxes as paragraphs": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div>",
    "split by an advert": f'<div class="x">{"".join(PARAGRAPHS[:3])}</div><div class="y">{NOTE}</div>'
    f'<div class="x">{"".join(PARAGRAPHS[3:])}</div><div>{MENU}</div>',
    "sections": f"<div><section>{''.join(PARAGRAPHS[:4])}</section><section>{''.join(PARAGRAPHS[4:])}</section></div>",
    "furniture inside": f'<article>{PARAGRAPHS[0]}<div class="ad">{NOTE}</div><script>"<p>no</p>"</script><!-- no -->'
    f'{"".join(PARAGRAPHS[1:])}<form><label>Mail</label></form><p hidden>no</p><div>{MENU}</div></article>',
    "one form around all": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "unclosed tags": f"<title>Site</title><nav>{MENU}</nav><article>{BODY.replace('</p>', '<b>')}</article>"
    f"<footer>{NOTE}",
    "nothing but the body": f"{MENU}{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == "\n".join(LINES)


@pytest.mark.parametrize(
    "story",
    [
        f'<h1>Title</h1><div>{PARAGRAPHS[0]}</div><div><a href="/">{NOTE}</a></div>'
        f"<div>{''.join(PARAGRAPHS[1:])}</div>",
        f"<div><h1>Title</h1></div><div>{''.join(f'<div>{paragraph}</div>' for paragraph in PARAGRAPHS)}</div>",
    ],
    ids=["in two parts", "a box per paragraph"],
)
def test_headline_groups_anonymous_divs_into_one_article(story):
    page = f"<div>{MENU}</div><div>{story}<div>{COMMENTS}</div></div><div><p>{NOTE}</p></div>"
    assert main_text(page) == "\n".join(["Title", *LINES])


def test_decodes_entities_collapses_whitespace_and_preserves_block_order():
    page = """<article><h1> Caf&eacute;&#33; </h1><p>a\n\t<b>bold</b>ly <a href="/">linked</a>&#x20; word</p>
        <ul><li>one<li>two</ul><table><tr><td>cell</table><pre><code><span class="comment">x  y</span></code></pre>"""
    assert main_text(page) == "Café!\na boldly linked word\none\ntwo\ncell\nx y"


def test_composite_density_matches_formula_and_is_zero_for_link_only_text():
    expected = (
        400
        / 4
        * math.log(400 / 40 * 4 / 2, math.log(400 / 360 * 40 + 0.2 * 400 + math.e))
    )
    assert composite_density(400, 40, 4, 2, body_link_share=0.2) == pytest.approx(
        expected
    )
    assert composite_density(400, 400, 4, 4, body_link_share=0.2) == 0


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><tr><td>", "<ul><li>"])
def test_handles_deeply_nested_html(opening):
    assert main_text(opening * 20_000 + "<p>deep</p>") == "deep"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_TOKENS)))
def test_malformed_html_yields_whitespace_normalized_text(tokens):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(tokens)).split("\n")
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(5, 100_000)
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{MENU}</nav>", ""),
        *2 * [(3, "plain 𝒳", "plain 𝒳")],
    ]
    cases.append((4, "<p>" + long_text.replace("\n", "<p>"), long_text))
    pages_df = with_clashing_columns(
        make_df(spark, [case[:2] for case in cases], "page_id bigint, html string")
    )
    rows = (
        extract_main_text(pages_df.withColumn("text", lit(0)))
        .select("page_id", "text", "n_chars", "key")
        .collect()
    )
    assert same_rows(
        rows, [(page_id, text, len(text), "extra key") for page_id, _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
