"""Parse HTML into block elements and text blocks in linear time, handling malformed markup much as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, which start a new line, and elements whose content is not visible text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section
    table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# The elements that each start tag implicitly closes, since HTML makes their end tags optional.
_CELLS = ("td", "th")
_ROWS = ("td", "th", "tr", "thead", "tbody")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
    "tbody": _ROWS,
    "tfoot": _ROWS,
}

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text><?[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``chars``, ``link_chars`` and ``points`` are populated during scoring, not parsing."""

    tag: str
    parent: "Element | None"
    attributes: dict[str, str] = field(default_factory=dict)
    has_controls: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0


@dataclass(frozen=True)
class TextBlock:
    """Text between two line breaks, with character references decoded and whitespace collapsed."""

    owner: Element
    text: str
    link_chars: int


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class Page:
    """A parsed HTML page.

    ``elements`` and ``blocks`` are in document order, so the root comes first and parents precede their children.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", None)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._link_in: Element | None = None
        self._unseen: list[tuple[str, Element]] = []
        for _, slash, tag, attributes, text in map(
            re.Match.groups, _MARKUP_PATTERN.finditer(html)
        ):
            if text:
                self._add_text(text)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._unseen:
            self._texts.append(_unescape_html(text))
            if self._link_in:
                self._link_chars += len(self._texts[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("button", "input", "select"):
            (
                self._current.parent if self._current.tag == "p" else self._current
            ).has_controls = True
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._current = Element(tag, self._current, _parse_attributes(attributes))
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag in ("br", "hr"):
            self._end_block()
        elif self._hides_content(tag, attributes):
            self._unseen.append((tag, self._current))
        elif tag == "a":
            self._link_in = self._current if "href" in attributes.lower() else None

    def _hides_content(self, tag: str, attributes: str) -> bool:
        if tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return False
        if self._unseen:
            return tag == self._unseen[-1][0]
        may_be_hidden = "hidden" in attributes or "none" in attributes
        return tag in NON_TEXT_TAGS or (
            may_be_hidden and is_hidden(_parse_attributes(attributes))
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            open_count = self._open[tag]
            while open_count and self._open[tag] == open_count:
                self._close()
        elif self._unseen and self._unseen[-1][0] == tag:
            self._unseen.pop()
        elif tag == "a":
            self._link_in = None

    def _close(self) -> None:
        """Close the current element, along with any link or hidden content left open inside it."""
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if self._link_in is closed:
            self._link_in = None
        while self._unseen and self._unseen[-1][1] is closed:
            self._unseen.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                TextBlock(self._current, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits are already outside the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
