"""A lenient, linear-time HTML parser that produces a flattened element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    attributes: dict[str, str]
    in_link: bool = False
    block_above: Element | None = None

    @property
    def block(self) -> Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self.block_above or self


class Page:
    """A parsed page: ``elements`` in document order and ``paragraphs`` of (element, text) runs.

    Parents precede their children. A paragraph is the content between two block boundaries.
    Comments, scripts, styles and the title are skipped, and character references are decoded.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", None, {})]
        self.paragraphs: list[list[tuple[Element, str]]] = [[]]
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, name, attributes = markup.groups()
            if name is None:
                continue
            tag = name.lower()
            if tag == "br":
                self._add_text(" ")
            elif slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
                position = end_tag.start() if end_tag else len(html)
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if text:
            self.paragraphs[-1].append((self._open[-1], text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            depth = max(map(self._depth, tags_to_close))
            if depth > max(map(self._depth, scope_tags), default=0):
                self._close_from(depth)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element = Element(
            tag, parent, attrs, in_link, None if tag in BLOCK_TAGS else parent.block
        )
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.paragraphs[-1]:
            self.paragraphs.append([])
        depth = self._depth(tag)
        if not depth:
            return
        # A misnested </b> or </font> must not close blocks opened after its start tag.
        if (
            tag in BLOCK_TAGS
            or self._open[depth].block is self._open[-1].block
            or tag == "a"
        ):
            self._close_from(depth)

    def _depth(self, tag: str) -> int:
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
