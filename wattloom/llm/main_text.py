"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

Each element is scored by its characters per tag, penalized by its share of links. The element with the largest sum of
child densities is taken as the core of the article. The minimum density on its path to the body sets the threshold:
additional parts of the article must reach it, and link lists inside the article that do not exceed it are removed.
Elements marked as boilerplate by their tag, role, class or id are treated as empty throughout.
"""

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from wattloom.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
)

# Tags and role/class/id keywords used to classify page sections.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADER_WORDS = frozenset("hdr head header".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = (
    HEADER_WORDS
    | COMMENT_WORDS
    | frozenset(
        "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs "
        "complementary consent contentinfo cookie cookies copyright dialog foot footer ftr gdpr masthead menu menubar "
        "modal nav navbar navigation newsletter notice pagination popup promo related search share side sidebar social "
        "sponsor sponsored subscribe toolbar topbar widget".split()
    )
)
CONTENT_WORDS = frozenset(
    "article blog container content entry layout main post story wrap wrapper".split()
)

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore state, topic and auto-generated class names, since they do not indicate an element's purpose.
IGNORED_NAME_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]|.*\d[a-zA-Z]")

# An element with at least this share of the page's non-link text may wrap the article, regardless of its name.
WRAPPER_MIN_SHARE = 2 / 3

COMPETING_CANDIDATE_SHARE = 1 / 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined with
    newlines in document order; ``<br>`` ends a block. The whole page is parsed, however long or malformed. Null, empty
    and boilerplate-only pages produce an empty string. Ties in density sum go to the first element.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, but an existing ``text`` or ``n_chars`` column is overwritten.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (main_text(html.as_py() or "") for html in batch),
                pa.string(),
                size=len(batch),
            )

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batches, "string")("html")
    ).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    for element in _find_boilerplate(page):
        _clear_text(page, element)
    density = TextDensity(page)
    densest = _find_densest_element(page, density)
    threshold = min(density.composite[element.index] for element in densest.path())
    blocks = []
    for part in _find_article_parts(
        page, density, _expand_to_container(densest, page), threshold
    ):
        low_density = (
            element
            for element in page.within(part)
            if density.composite[element.index] <= threshold
        )
        for element in _filter_outermost(filter(density.is_link_list, low_density)):
            _clear_text(page, element)
        blocks.append([])
        for fragment in page.pieces[part.first_piece : part.end_piece]:
            if fragment is None:
                blocks.append([])
            else:
                blocks[-1].append(fragment)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


class ElementCounts:
    """Character, link character, tag and link counts for each element's subtree."""

    def __init__(self, page: Page) -> None:
        self.chars, self.link_chars, self.tags, self.links = (
            [0] * len(page.elements) for _ in range(4)
        )
        for fragment, owner_index in zip(page.pieces, page.owners):
            if fragment:
                self.chars[owner_index] += len(fragment.strip())
        for element in reversed(page.elements[1:]):
            index = element.index
            parent_index = element.parent.index
            if self.chars[index]:
                is_link = element.tag == "a" and "href" in element.attributes
                if is_link:
                    self.link_chars[index] = self.chars[index]
                self.chars[parent_index] += self.chars[index]
                self.link_chars[parent_index] += self.link_chars[index]
                self.tags[parent_index] += self.tags[index] + 1
                self.links[parent_index] += self.links[index] + is_link

    def plain_chars(self, element: Element) -> int:
        """Return the number of non-link characters in the element."""
        return self.chars[element.index] - self.link_chars[element.index]

    def is_link_list(self, element: Element) -> bool:
        """Return True for a container or list whose text is mostly from multiple links, or a link-only container."""
        n_links = self.links[element.index]
        n_plain_chars = self.plain_chars(element)
        if n_links < 2:
            return element.tag in CONTAINER_TAGS and n_links == 1 and not n_plain_chars
        return (
            element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol")
        ) and self.link_chars[element.index] > n_plain_chars


class TextDensity(ElementCounts):
    """Composite text density (``composite``) and sum of child densities (``sums``) for each element."""

    def __init__(self, page: Page) -> None:
        super().__init__(page)
        link_share = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        self.composite = [
            composite_density(*counts, link_share)
            for counts in zip(self.chars, self.link_chars, self.tags, self.links)
        ]
        self.sums = [0.0] * len(page.elements)
        for element in page.elements[1:]:
            self.sums[element.parent.index] += self.composite[element.index]
        # Treat text directly inside a container as an implicit paragraph.
        for fragment, owner_index in zip(page.pieces, page.owners):
            if fragment and page.elements[owner_index].tag in CONTAINER_TAGS:
                self.sums[owner_index] += composite_density(
                    len(fragment.strip()), 0, 0, 0, link_share
                )

    def best(self, elements: Iterable[Element]) -> Element:
        """Return the element with the largest density sum, taking the first on ties."""
        return max(elements, key=lambda element: self.sums[element.index])

    def rivals(self, element: Element, other: Element) -> bool:
        """Return True if ``element``'s density sum is high enough relative to ``other``'s for heuristics to decide."""
        return (
            self.sums[element.index]
            >= COMPETING_CANDIDATE_SHARE * self.sums[other.index]
        )


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, body_link_share: float
) -> float:
    """Compute characters per tag, scaled by a log factor that falls to 0 as links dominate the characters and tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    log_base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + body_link_share * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(links, 1), max(log_base, 2))
    )


def _find_boilerplate(page: Page) -> Iterator[Element]:
    """Find the outermost elements that are marked as boilerplate and do not wrap the article."""
    counts = ElementCounts(page)
    in_content, in_code = ([False] * len(page.elements) for _ in range(2))
    descendant_tags = [set() for _ in page.elements]
    for element in page.elements[1:]:
        in_content[element.index] = in_content[element.parent.index] or _is_content(
            element
        )
        in_code[element.index] = in_code[element.parent.index] or element.tag in (
            "pre",
            "code",
        )
    for element in reversed(page.elements[1:]):
        if _is_content(element) or element.tag == "h1":
            descendant_tags[element.parent.index].add(
                element.tag if element.tag in ("h1", "article") else "main"
            )
        descendant_tags[element.parent.index] |= descendant_tags[element.index]

    def is_boilerplate(element: Element) -> bool:
        tokens = (
            set()
            if in_code[element.index] or element.tag in HEADING_TAGS
            else _tokenize_names(element)
        )
        markers = (tokens & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)
        if _is_content(element):
            markers &= COMMENT_WORDS
        if in_content[element.index]:
            markers -= HEADER_WORDS
        content_tags = descendant_tags[element.index]
        if not markers or "main" in content_tags:
            return False
        is_large = counts.plain_chars(
            element
        ) >= WRAPPER_MIN_SHARE * counts.plain_chars(page.elements[0])
        has_article_elsewhere = (
            "article" in descendant_tags[0] - content_tags
            and not in_content[element.index]
        )
        if not is_large or has_article_elsewhere:
            return True
        if markers & COMMENT_WORDS:
            return "h1" not in content_tags
        return not (
            content_tags
            or tokens & CONTENT_WORDS
            or (element.tag == "form" and counts.links[element.index] > 1)
        )

    return _filter_outermost(filter(is_boilerplate, page.elements[1:]))


def _tokenize_names(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(attr) or "" for attr in ("role", "class", "id")
    )
    return {
        word.lower()
        for name in names.split()
        if not IGNORED_NAME_PATTERN.match(name)
        for word in NAME_WORD_PATTERN.findall(name)
    }


def _is_content(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _find_densest_element(page: Page, density: TextDensity) -> Element:
    """Find the element with the largest density sum, preferring those inside ``article`` or ``main`` content.

    If the article is short, a layout element can have the largest sum; the best container inside it is used instead.
    Similarly, an article with a headline is preferred to a somewhat denser element without one, like a comment thread.
    """
    densest = density.best(page.elements)
    content_roots = _filter_outermost(
        element
        for element in page.elements
        if _is_content(element) and density.plain_chars(element)
    )
    if candidates := [
        element for root in content_roots for element in page.within(root)
    ]:
        best_inner = density.best(candidates)
        if (
            _find_headlines(candidates)
            or densest.holds(best_inner)
            or density.rivals(best_inner, densest)
        ):
            return density.best(
                [
                    element
                    for element in page.within(best_inner)
                    if element.tag == "article"
                ]
                or [best_inner]
            )
    has_paragraphs = any(
        child.tag in HEADING_TAGS or child.tag == "p" for child in densest.children
    )
    if not has_paragraphs and (
        densest.parent is None or any(map(density.is_link_list, page.within(densest)))
    ):
        best_inner = density.best(
            [
                element
                for element in page.within(densest)[1:]
                if element.tag in CONTAINER_TAGS
            ]
            or [densest]
        )
        densest = best_inner if density.rivals(best_inner, densest) else densest
    headlines = _find_headlines(page.elements)
    articles = [
        h1.parent
        for h1 in headlines
        if density.plain_chars(h1.parent) > 2 * density.plain_chars(h1)
    ]
    if (
        articles
        and not any(article.holds(densest) for article in articles)
        and density.rivals(density.best(articles), densest)
    ):
        return density.best(articles)
    return densest


def _expand_to_container(element: Element, page: Page) -> Element:
    """Expand a paragraph, list, table or section to its enclosing article, falling back to its container."""
    path = element.path()
    if articles := [ancestor for ancestor in path if ancestor.tag == "article"]:
        return articles[0]
    container = next(
        ancestor
        for ancestor in path
        if ancestor.tag in CONTAINER_TAGS
        and (
            ancestor.tag != "td"
            or None in page.pieces[ancestor.first_piece : ancestor.end_piece]
        )
    )
    siblings_are_wrappers = container.parent and all(
        len(sibling.children) <= 1 for sibling in container.parent.children
    )
    return (
        container.parent
        if siblings_are_wrappers and container.parent.parent and container.children
        else container
    )


def _find_article_parts(
    page: Page, density: TextDensity, core: Element, threshold: float
) -> list[Element]:
    """Return the core element, its headline, and any other elements that belong to the article.

    These are siblings with the same tag and class, dense elements with that tag and class elsewhere on the page, and,
    if the core has no headline of its own, sibling paragraphs and dense groups of paragraphs.
    """

    def is_similar_to_core(element: Element) -> bool:
        signature = (element.tag, element.attributes.get("class"))
        return signature == (core.tag, core.attributes.get("class")) and bool(
            signature[1] or core.tag == "section"
        )

    def is_prose(element: Element) -> bool:
        subtree = page.within(element)
        if any(node.tag in CONTAINER_TAGS for node in subtree[1:]) or any(
            map(density.is_link_list, subtree)
        ):
            return False
        return (
            element.tag in TEXT_BLOCK_TAGS
            or density.composite[element.index] >= threshold
        )

    if core.parent is None:
        return [core]
    parts = [
        core,
        *(
            element
            for element in core.parent.children
            if is_similar_to_core(element) and core.tag != "article"
        ),
    ]
    high_density = (
        element
        for element in page.elements
        if density.composite[element.index] >= threshold
    )
    parts += [
        node
        for node in high_density
        if is_similar_to_core(node)
        and density.rivals(node, core)
        and not node.holds(core)
    ]

    search_root = core.parent.parent or core.parent
    if core.tag != "article" and not _find_headlines(page.within(core)):
        for headline in _find_headlines(page.elements[search_root.index : core.index])[
            -1:
        ]:
            between = page.elements[headline.end : core.index]
            if not any(
                density.is_link_list(element) and density.links[element.index] > 1
                for element in between
            ):
                following = (
                    element
                    for element in core.parent.children
                    if element.index > headline.index
                )
                parts += [headline, *filter(is_prose, following)]
    return list(_filter_outermost(sorted(parts, key=lambda element: element.index)))


def _find_headlines(elements: list[Element]) -> list[Element]:
    return [element for element in elements if element.tag == "h1"]


def _filter_outermost(elements: Iterable[Element]) -> Iterator[Element]:
    """Yield the elements that are not nested in another input element. The input must be in document order."""
    end = 0
    for element in elements:
        if element.index >= end:
            end = element.end
            yield element


def _clear_text(page: Page, element: Element) -> None:
    page.pieces[element.first_piece : element.end_piece] = [""] * (
        element.end_piece - element.first_piece
    )
