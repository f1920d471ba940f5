import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.main_text import extract_main_text, main_text
from playmart.llm.queries import page_main_texts
from tests.llm.support import read_stored_rows, table
from tests.support import collect_multiset, collect_tuples

# All pages in this module are synthetic.
FIRST_PARAGRAPH = "The river rose at night, and by morning, the bridge was gone."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, though the mill stands in water."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>Well, well, well, I told you so, did I not, again and again, for years.</p>" * 6
)
LINKS_HTML = (
    '<p><a href="/more">More news, views, and reviews, all day long</a></p>' * 9
)
HTML_FRAGMENTS = "< > </ <p> </p> <li> <a href=x> <div <header> <h1> <!-- & x".split()
PAGE_SCHEMA = "page_id long, html string, text string"


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{COMMENTS_HTML}</nav>",
        f"<header><h1>The Daily</h1>{COMMENTS_HTML}</header>",
        f"<footer>{COMMENTS_HTML}</footer>",
        f"<aside>{COMMENTS_HTML}</aside>",
        f"<form>{COMMENTS_HTML}<input name=q><button>Go</button></form>",
        f"<section id=comments><article>{COMMENTS_HTML}</article></section>",
        f"<div class='box cookieNotice'>{COMMENTS_HTML}</div>",
        f'<DIV CLASS="ad-slot">{COMMENTS_HTML}</DIV>',
        f'<div role="complementary">{COMMENTS_HTML}</div>',
        f'<div style="display: none">{COMMENTS_HTML}</div>',
        f"<div>{LINKS_HTML}</div>",
        f"<section><h3>12 Comments</h3><div>{COMMENTS_HTML}</div></section>",
        f"<div class=x7><h2><span>Leave a reply</span></h2>{COMMENTS_HTML}</div>",
        f'<div itemprop="comment">{COMMENTS_HTML}</div>',
        f"<script>let a = '{COMMENTS_HTML}';</script><style>p {{ margin: 0 }}</style><!-- {COMMENTS_HTML} -->",
    ],
    ids=lambda markup: markup[:24],
)
def test_removes_boilerplate_around_and_inside_article(furniture):
    assert (
        main_text(f"<body>{furniture}<div>{ARTICLE_HTML}</div>{furniture}")
        == ARTICLE_TEXT
    )
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div><p>Weather today</p></div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<h1>Flood</h1><div>{ARTICLE_HTML}</div><div><p>{FIRST_PARAGRAPH}</div>",
            f"Flood {ARTICLE_TEXT} {FIRST_PARAGRAPH}",
        ),
        (
            f"<article><h2>Flood</h2><section><div>{ARTICLE_HTML}</div></section>End.",
            f"Flood {ARTICLE_TEXT} End.",
        ),
        (
            f"<article><header><h1>Flood</h1>Print</header>{ARTICLE_HTML}</article>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<form><div class=has-sidebar><h1>Flood</h1>{ARTICLE_HTML}</div></form>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            "<article><p><b>One<br>two<p>th<i>re</i>e<ul><li>a<li>b</ul>",
            "One two three a b",
        ),
        ("<p>a &amp;lt; b &#233;&#x1F600;&nbsp;\n\t c < d</p>", "a &lt; b é😀 c < d"),
        ('<p title="a > b">See <a href="/x">this</a>.</p><p', "See this."),
        ("<article><table><tr><td>a<td>b<tr><td>c<td>d</table>", "a b c d"),
        ("<title>Only a title</title><nav>Home</nav>", ""),
        ("no markup", "no markup"),
        (
            f"<div><div>{ARTICLE_HTML}</div></div><nav>x</nav><div><div><p>{FIRST_PARAGRAPH}",
            f"{ARTICLE_TEXT} {FIRST_PARAGRAPH}",
        ),
        (
            f"<div><h1>Flood</h1><div><div>{ARTICLE_HTML}</div></div></div>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<div class=part>{ARTICLE_HTML}</div><div class=part><p>End.</div>",
            f"{ARTICLE_TEXT} End.",
        ),
        (
            f"<div><div class=post-header><h1>Flood</h1>Print</div>{ARTICLE_HTML}</div>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<main><header><div><h1><b>Flood</b></h1></div></header>{ARTICLE_HTML}</main>",
            f"Flood {ARTICLE_TEXT}",
        ),
        (
            f"<p>Weather today</p><div><div>{ARTICLE_HTML}</div></div><p>Imprint</p>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><h1>Comments</h1>{ARTICLE_HTML}</article>",
            f"Comments {ARTICLE_TEXT}",
        ),
    ],
    ids=range(18),
)
def test_extracts_main_text_across_layouts(page, expected):
    assert main_text(page) == expected


def test_deeply_nested_and_unclosed_markup_parses_in_linear_time():
    assert main_text("<div>" * 30_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert main_text(ARTICLE_HTML + "<a b='" * 50_000) == ARTICLE_TEXT
    assert main_text(ARTICLE_HTML + "<!--" * 50_000) == ARTICLE_TEXT
    assert main_text("<p>&#" + "9" * 5_000) == "\N{REPLACEMENT CHARACTER}"


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_edge_cases(spark):
    long_text = " ".join([ARTICLE_TEXT] * 5_000)
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>😀</p>", None),
        (4, ARTICLE_HTML * 5_000, None),
    ]
    result = extract_main_text(table(spark, PAGE_SCHEMA, rows + rows[:1]))
    assert collect_multiset(result, "page_id", "text", "n_chars") == Counter(
        [
            (1, "", 0),
            (1, "", 0),
            (2, "", 0),
            (None, "😀", 1),
            (4, long_text, len(long_text)),
        ]
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA)).count() == 0


def test_sample_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = read_stored_rows(sample_dir, "pages", "page_id", "html")
    actual = collect_tuples(page_main_texts(spark, sample_dir), "page_id", "text")
    assert dict(actual) == {
        page_id: extract_article_text(page) for page_id, page in pages
    }
