"""A lenient HTML parser that builds a tree of visible elements in linear time, regardless of nesting depth."""

import re
from collections import defaultdict
from html.parser import HTMLParser

# HTML tags, grouped by how they are parsed and rendered.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element. Its subtree spans elements ``[index, end)`` and text fragments ``[first_piece, end_piece)``."""

    def __init__(
        self,
        tag: str,
        attributes: dict,
        parent: "Element | None",
        index: int,
        first_piece: int,
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.index = index
        self.first_piece = first_piece
        self.children = []

    def holds(self, other: "Element") -> bool:
        """Return True if ``other`` is this element or one of its descendants."""
        return self.index <= other.index < self.end

    def path(self) -> list["Element"]:
        """Return this element followed by its ancestors, up to the body."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


class Page(HTMLParser):
    """A parsed HTML page.

    ``elements`` holds the visible elements in document order, starting with the body. ``pieces`` holds the text
    fragments, with None marking block boundaries.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        body = Element("body", {}, None, 0, 0)
        body.block_depth, body.shown = 0, True
        self.elements = [body]
        self.pieces = []
        self.owners = []
        self._open = [body]
        self._depths = defaultdict(lambda: [0])
        self.feed(html)
        self.close()
        self._close_from(1)
        body.end, body.end_piece = len(self.elements), len(self.pieces)

    def within(self, element: Element) -> list[Element]:
        """Return ``element`` and its descendants in document order."""
        return self.elements[element.index : element.end]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_implied(("p",), ("button", "noscript", "object", "template"))
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.handle_data(None)
        if tag in VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        element = Element(tag, attributes, parent, len(self.elements), len(self.pieces))
        element.block_depth = (
            len(self._open) if tag in BLOCK_TAGS else parent.block_depth
        )
        is_hidden = attributes and (
            "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.shown = parent.shown and tag not in NON_TEXT_TAGS and not is_hidden
        if element.shown:
            self.elements.append(element)
            parent.children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if depth and (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or tag == "a"
            or depth > self._open[-1].block_depth
        ):
            self._close_from(depth)
        elif tag == "p":
            self.handle_data(None)

    def handle_data(self, data: str | None) -> None:
        if self._open[-1].shown:
            self.pieces.append(data)
            self.owners.append(self._open[-1].index)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _end_implied(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        for tag in tags_to_close:
            depth = self._depths[tag][-1]
            if depth and all(
                self._depths[scope_tag][-1] < depth for scope_tag in scope_tags
            ):
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.end, element.end_piece = len(self.elements), len(self.pieces)
            if element.tag in BLOCK_TAGS:
                self.handle_data(None)
