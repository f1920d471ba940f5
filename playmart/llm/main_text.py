"""Extract the main text of a web page by scoring its DOM elements.

Paragraphs earn points for length and comma count, which propagate to their ancestors with a weight
that decays at each level. A container's score is its points discounted by its link density. The
top-scoring container is selected, along with siblings that appear to be part of the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import encode_utf8
from playmart.llm.html_tree import HEADINGS, Element, Page

# Fraction of a paragraph's points propagated to each ancestor container, nearest first.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SHORT_PARAGRAPH = 25
MARKED_CONTENT_FACTOR = 3
SIBLING_SHARE = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}

# Headings that introduce a section of comments, ads or related articles.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ |readers?'? )?comments?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisements?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"

_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset("blockquote dl figure ol table ul".split())
_MENU_TAGS = frozenset("div dl ol section table ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, and ``n_chars``, its code point count.

    Blocks are joined with a single space and whitespace is collapsed. Null or empty HTML and
    boilerplate-only pages yield ''. There is no limit on page size or nesting depth. Score ties go
    to the first container. Rows are processed independently, with no deduplication or shuffle.
    Existing ``text`` and ``n_chars`` columns are overwritten; other columns pass through.
    """

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        texts = [main_text(page.as_py().decode(errors="replace")) for page in html]
        return pa.array(texts, pa.string())

    with_text = pages.withColumn("text", main_text_udf(encode_utf8("html")))
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    stats = _ElementStats(page, boilerplate)
    top_candidate = max(page.elements, key=stats.score)
    if not stats.score(top_candidate):
        return ""
    article = _find_enclosing_article(top_candidate)
    selected = _with_siblings(article, page, stats) | _find_content_outside_wrappers(
        article, page, stats
    )
    for element in page.elements:
        is_menu = (
            element.tag in _MENU_TAGS
            and stats.link_density(element) > MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    selected -= boilerplate
    blocks = (
        "".join(text for node, text in runs if node in selected)
        for runs in page.paragraphs
    )
    return " ".join(" ".join(blocks).split())


class _ElementStats:
    """Per-element text length, link text length and points, excluding ``ignored`` elements."""

    def __init__(self, page: Page, ignored: set[Element]):
        self.characters = Counter()
        self.linked = Counter()
        self.points = Counter()
        for paragraph in page.paragraphs:
            runs = [
                (element, text) for element, text in paragraph if element not in ignored
            ]
            for element, text in runs:
                length = len(text.strip())
                self.characters[element] += length
                self.linked[element] += length * element.in_link
            if runs:
                self._pass_up(
                    runs[0][0].block, "".join(text for _, text in runs).strip()
                )
        for element in reversed(page.elements):
            self.characters[element.parent] += self.characters[element]
            self.linked[element.parent] += self.linked[element]

    def _pass_up(self, block: Element, text: str) -> None:
        points = min(len(text) / SHORT_PARAGRAPH, 1) + min(len(text) / 100, 3)
        points += sum(map(text.count, _COMMAS))
        container = block.parent if block.tag in _PARAGRAPH_TAGS else block
        for weight in ANCESTOR_SHARES:
            if container is None:
                break
            self.points[container] += weight * points
            container = container.parent

    def link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.characters[element], 1)

    def score(self, element: Element) -> float:
        if element not in self.points:
            return 0.0
        has_content_marker = (
            element.tag in ("article", "main") or _name_words(element) & _CONTENT_WORDS
        )
        factor = MARKED_CONTENT_FACTOR if has_content_marker else 1
        return factor * self.points[element] * (1 - self.link_density(element))


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements (menus, ads, comments, etc.) and their descendants.

    There are two exceptions: wrappers around the whole page's content, regardless of their names,
    and headings inside an article's own header.
    """
    wrappers = _find_content_wrappers(page)
    first_children = {
        element
        for previous, element in pairwise(page.elements)
        if element.parent is previous
    }
    flagged_by_heading = _find_boilerplate_by_heading(page, first_children)
    boilerplate: set[Element] = set()
    article_header_elements: set[Element] = set()
    for element in page.elements[1:]:
        if element.parent in article_header_elements and not _is_marked_boilerplate(
            element
        ):
            if element.tag not in HEADINGS:
                boilerplate.add(element)
                article_header_elements.add(element)
        elif element.parent in boilerplate:
            boilerplate.add(element)
        elif element not in wrappers and (
            element in flagged_by_heading or _is_marked_boilerplate(element)
        ):
            boilerplate.add(element)
            if _is_article_header(element, first_children):
                article_header_elements.add(element)
    return boilerplate


def _find_boilerplate_by_heading(
    page: Page, first_children: set[Element]
) -> set[Element]:
    """Return sections starting with a heading such as '12 comments', regardless of attributes."""
    sections = set()
    for paragraph in filter(None, page.paragraphs):
        heading = paragraph[0][0].block
        if (
            heading.tag in HEADINGS
            and heading.tag != "h1"
            and heading in first_children
        ):
            title = " ".join("".join(text for _, text in paragraph).split())
            if heading.parent.tag in (
                "div",
                "section",
            ) and _BOILERPLATE_HEADING.fullmatch(title):
                sections.add(heading.parent)
    return sections


def _is_article_header(element: Element, first_children: set[Element]) -> bool:
    words = _name_words(element) | {element.tag}
    starts_article = element in first_children and element.parent.tag in (
        "article",
        "main",
    )
    return "header" in words and (
        starts_article or not words.isdisjoint(_ARTICLE_WORDS)
    )


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return elements that are or contain ``body``/``main``, or hold an ``h1`` and most prose."""
    prose_chars: Counter[Element | None] = Counter()
    for paragraph in page.paragraphs:
        for element, text in paragraph:
            if not element.in_link and element.block.tag not in HEADINGS:
                prose_chars[element] += len(text.strip())
    with_main, with_headline = set(), set()
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        if element.tag in ("body", "main") or element in with_main:
            with_main.update((element, element.parent))
        if element.tag == "h1" or element in with_headline:
            with_headline.add(element.parent)
    with_most_prose = (
        element
        for element in with_headline - {None}
        if 2 * prose_chars[element] > prose_chars[None]
    )
    return with_main | {
        element for element in with_most_prose if element.tag != "header"
    }


def _is_marked_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or ("style" in attributes and _HIDING_STYLE.search(attributes["style"]))
        or (element.tag not in HEADINGS and _name_words(element) & _BOILERPLATE_WORDS)
    )


def _name_words(element: Element) -> set[str]:
    names = filter(None, map(element.attributes.get, ("class", "id", "itemprop")))
    return {
        word.lower()
        for name in names
        for word in _NAME_WORD.findall(_MODIFIER.sub("", name))
    }


def _find_enclosing_article(candidate: Element) -> Element:
    """Return the nearest enclosing ``article`` element, or ``candidate`` if there is none."""
    element: Element | None = candidate
    while element is not None and element.tag != "article":
        element = element.parent
    return element or candidate


def _with_siblings(
    candidate: Element, page: Page, stats: _ElementStats
) -> set[Element]:
    """Return ``candidate`` and the siblings that belong to the same article.

    An ``article`` or ``main`` element has explicit boundaries, so it is extended only by siblings
    with matching markup.
    """
    min_score = SIBLING_SHARE * stats.score(candidate)

    def is_continuation(sibling: Element) -> bool:
        if stats.link_density(sibling) > MAX_SIBLING_LINK_DENSITY:
            return False
        if candidate.tag in ("article", "main"):
            same_markup = sibling.tag == candidate.tag and _name_words(
                sibling
            ) == _name_words(candidate)
            return same_markup and stats.score(sibling) >= min_score
        same_class = bool(candidate.attributes.get("class")) and _element_signature(
            sibling
        ) == _element_signature(candidate)
        return (
            same_class
            or sibling.tag in _PROSE_TAGS
            or stats.score(sibling) >= min_score
        )

    siblings = (
        element for element in page.elements if element.parent is candidate.parent
    )
    return {candidate, *filter(is_continuation, siblings)}


def _find_content_outside_wrappers(
    candidate: Element, page: Page, stats: _ElementStats
) -> set[Element]:
    """Find article content outside the candidate's wrappers (ancestors with no other text).

    Returns the headline directly before the wrappers and any high-scoring containers with the same
    wrapper structure.
    """
    path = [candidate]
    while (
        path[-1].parent
        and stats.characters[path[-1].parent] == stats.characters[candidate]
    ):
        path.append(path[-1].parent)
    outermost = path[-1]
    if outermost is candidate or candidate.tag in ("article", "main"):
        return set()

    remaining_depth = {outermost.parent: len(path)}
    for element in page.elements:
        if (level := remaining_depth.get(element.parent)) and _element_signature(
            element
        ) == _element_signature(path[level - 1]):
            remaining_depth[element] = level - 1
    min_score = SIBLING_SHARE * stats.score(candidate)
    parts = {
        part
        for part, depth in remaining_depth.items()
        if not depth and stats.score(part) >= min_score
    }

    with_text = [element for element in page.elements if stats.characters[element]]
    preceding = takewhile(lambda element: element is not outermost, with_text)
    previous_sibling = [
        element for element in preceding if element.parent is outermost.parent
    ][-1:]
    if (
        previous_sibling
        == [element for element in with_text if element.tag == "h1"][-1:]
    ):
        parts.update(previous_sibling)
    return {
        part for part in parts if stats.link_density(part) <= MAX_SIBLING_LINK_DENSITY
    }


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")
