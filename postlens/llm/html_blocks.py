"""Lenient HTML parser that splits a page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_BREAK_TAGS = _BLOCK_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a tag to the start tags that implicitly close it when its end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A DOM element with inherited state: its nearest block-level ``box``, and whether it is in a link or hidden."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in _BLOCK_TAGS else self
        self.in_link = bool(parent and parent.in_link) or (
            tag == "a" and "href" in attributes
        )
        self.unseen = (
            bool(parent and parent.unseen)
            or tag in _NON_TEXT_TAGS
            or (bool(attributes) and self._is_hidden())
        )

    def _is_hidden(self) -> bool:
        if self.tag in ("html", "body"):
            return False
        has_hidden_style = bool(_HIDDEN_STYLE.search(self.attributes.get("style", "")))
        return (
            has_hidden_style
            or "hidden" in self.attributes
            or self.attributes.get("aria-hidden") == "true"
        )


class Block(NamedTuple):
    """A run of text between breaks, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: its title, and its blocks and elements in document order."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def lowest_common_ancestor(left: Element, right: Element) -> Element:
    """Return the deepest element that contains both elements, which may be one of the two."""
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return left


def parse_page(html: str) -> Page:
    """Parse a full page in one pass, recovering from missing and unmatched tags much as browsers do."""
    builder, title, pos = _PageBuilder(), "", 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END:
            builder.open(tag, attributes)
        elif not attributes.endswith(('"/', "'/", " /")):
            end_tag = _RAW_TEXT_END[tag].search(html, pos)
            if tag == "title" and not title:
                title = " ".join(_unescape_html(html[pos : end_tag.start()]).split())
            pos = end_tag.end()
    builder.add_text(html[pos:])
    builder.end_block()
    return Page(title, builder.blocks, builder.elements)


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits.

    Eight digits are already out of the Unicode range, and thousands would exceed the ``int`` conversion limit.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


class _PageBuilder:
    """Tracks open elements and accumulates text into blocks."""

    def __init__(self):
        self._current = Element("", {}, None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._runs: list[tuple[str, Element]] = []
        self.elements = [self._current]
        self.blocks: list[Block] = []

    def add_text(self, text: str) -> None:
        if text and not self._current.unseen:
            self._runs.append((_unescape_html(text), self._current))

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if nonblank_runs := [
            (size, element) for text, element in runs if (size := len(text.strip()))
        ]:
            n_link_chars = sum(
                size for size, element in nonblank_runs if element.in_link
            )
            container = lowest_common_ancestor(
                nonblank_runs[0][1], nonblank_runs[-1][1]
            )
            text = " ".join("".join(text for text, _ in runs).split())
            self.blocks.append(
                Block(
                    text,
                    container,
                    n_link_chars / sum(size for size, _ in nonblank_runs),
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.box.tag, ()):
            self._leave(self._current.box)
        if tag == "a":
            self.close("a")
        self._break_at(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parsed_attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        self._current = Element(tag, parsed_attributes, self._current)
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def close(self, tag: str) -> None:
        if self._open[tag] and tag not in ("body", "html"):
            element = self._open[tag][-1]
            # An inline formatting end tag, such as </b>, never closes a block-level element opened inside it.
            if (
                tag in _BLOCK_TAGS
                or element.unseen
                or element.box is self._current.box
                or tag == "a"
            ):
                self._leave(element)
        self._break_at(tag)

    def _break_at(self, tag: str) -> None:
        if self._runs and tag in _BREAK_TAGS and not self._current.unseen:
            self.end_block()

    def _leave(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
