"""Tests for main-text extraction on synthetic semantic, non-semantic and malformed HTML pages."""

import html
import re

import pytest

from tablelearn.llm import queries
from tablelearn.llm.main_text import find_text_ranges, with_main_text
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import sort_rows, prose

FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 30)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End."
ARTICLE = ["Title", FIRST, "Short.", SECOND, "End."]
MENU = "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(4, 40).split())
LONG = prose(5, 400)
SECTIONS = "".join(
    f"<section><div><p>{text}</p></div></section>" for text in (LONG, FIRST, SECOND)
)

PAGES = {
    "semantic": (
        f"<title>Site</title><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><p>{OTHER}"
        f"<main><article>{BODY}<form>{OTHER}</form><section id=comments><article>{FIRST}</article>"
        f"</section></article><div>{FIRST * 9}</div></main><aside>{OTHER}</aside><footer>{OTHER}",
        ARTICLE,
    ),
    "class names": (
        f'<body class="menu-open"><div class="cookieNotice">{FIRST}</div>'
        f'<div class="page has-sidebar">{BODY}<div class="ad-slot">{OTHER}</div></div>'
        f'<div id="sidebar">{FIRST * 5}</div><p style="display: none">{FIRST}',
        ARTICLE,
    ),
    "distribution alone": (
        f"<div><div>Welcome</div></div><div><ul>{MENU}</ul></div><div><div>{BODY}</div></div>"
        f"<div><div>{OTHER}</div></div><div><div>All rights reserved</div></div>",
        ARTICLE,
    ),
    "unmarked neighbours": (
        f"<div>{OTHER}</div><div>{BODY}</div><div>All rights reserved</div>",
        ARTICLE,
    ),
    "headline apart": (
        f"<div><div><h1>Title</h1></div></div><div><div>{FIRST}</div><div>{SECOND}</div></div>",
        ["Title", FIRST, SECOND],
    ),
    "advert within": (
        f'<article><header><h1>A</h1></header><p class="ad">{OTHER}<p>{FIRST}'
        '<div><div><aside>B</aside></div></div><p><a href="c">C</a></article>',
        ["A", FIRST, "C"],
    ),
    "form around the page": (
        f"<form><div class=header><h1>Site</h1></div><div>{BODY}</div><footer>{OTHER}</form>",
        ARTICLE,
    ),
    "misleading class names": (
        '<div class=masthead><h1>Site</h1></div><div class="content-sidebar-wrap">'
        f'<article class="comments-open">{BODY}</article><div class=sidebar>{FIRST}</div></div>',
        ARTICLE,
    ),
    "unclosed menu": (
        f"<nav><ul>{MENU}</ul><article>{BODY}</article><footer>{OTHER}",
        ARTICLE,
    ),
    "headings in furniture alone": (
        f"<form><h1>Sign in</h1>Name</form><aside>{BODY}</aside><div hidden>{BODY}</div>",
        [],
    ),
    "comments and teasers as articles": (
        f"<main><article>{BODY}<section><article>{FIRST}</article></section></article>"
        f"<article><h2>Next</h2><p>{FIRST * 3}</article></main>",
        ARTICLE,
    ),
    "picture and advert amid the story": (
        f"<div><h1>A</h1><p>{FIRST}<div><div><img></div></div><p>B"
        f"<div><div class=ad>{OTHER}</div></div><p>C</div><div>All rights reserved</div>",
        ["A", FIRST, "B", "C"],
    ),
    "unequal sections of the main element": (
        f"<main><h1>A</h1>{SECTIONS}</main><div>{OTHER}</div>",
        ["A", LONG, FIRST, SECOND],
    ),
    "unequal sections without a headline": (
        f"<main>{SECTIONS}</main><div>{OTHER}</div>",
        [LONG, FIRST, SECOND],
    ),
    "unequal sections beside unmarked text": (
        f"<div><div><div><h1>A</h1></div>{SECTIONS}</div><div><div>{OTHER}</div></div></div>",
        ["A", LONG, FIRST, SECOND],
    ),
    "unequal sections of the body": (
        f"<body><h1>A</h1>{SECTIONS}",
        ["A", LONG, FIRST, SECOND],
    ),
    "unequal sections with the headline in the first": (
        f"<div><section><h1>A</h1><p>{LONG}</section><section><p>{FIRST}</section></div>",
        ["A", LONG, FIRST],
    ),
    "header of the main element": (
        f"<main><header><h1>A</h1></header><p>{FIRST}",
        ["A", FIRST],
    ),
    "header of a post": (
        f"<div><div class=post-header><h1>A</h1></div><p>{FIRST}",
        ["A", FIRST],
    ),
    "scripts and references": (
        '<style>p>a{}</style><script>x="</p><p>no"</script><!-- <p>no --><![if x]><p title="a>b">'
        " Fish\n&amp;\tch<b>ip</b>s &lt;p&gt; &#233;&#x1F600; &amp;lt; 1 < 2 <br>next",
        ["Fish & chips <p> é😀 &lt; 1 < 2", "next"],
    ),
    "stray, deep tags": (
        "</div></p>" + "<div><b>" * 20_000 + "deep" + "</i>" * 20_000,
        ["deep"],
    ),
    "very long": (f"<p>{FIRST}" * 5000, [FIRST] * 5000),
    "endless reference": (f"<p>a &#{'9' * 5000}; b", ["a \ufffd b"]),
    "plain text": ("just  text", ["just text"]),
    "only furniture": (
        f"<nav>{MENU}</nav><footer>{FIRST}</footer><script>never closed",
        [],
    ),
    "empty": ("", []),
    "null": (None, []),
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "name string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_pages_df(
        spark, [(name, page) for name, (page, _) in PAGES.items()] * 2
    )
    return with_main_text(support.add_conflicting_columns(pages_df, "blocks")).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text_blocks(extracted, name):
    assert [row.blocks for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_preserves_passthrough_columns(extracted):
    support.assert_conflicting_columns_preserved(extracted, 2)


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([9, 0, 0, 0, 5, 90, 0, 0, 40, 0, 0, 0, 30], [(4, 9)]),
        ([100, 0, 0, 0, 100], [(0, 1), (4, 5)]),
        ([90, 0, 0, 0, 200], [(4, 5)]),
        ([20] * 9 + [0, 0, 0, 50, 50], [(12, 14)]),
        ([0, 3, 0, 0, 0, 2], [(1, 2)]),
        ([0, 0], []),
    ],
)
def test_finds_text_ranges_by_density(lengths, expected):
    assert find_text_ranges(lengths, window=3, surge=80) == expected


def test_extracts_article_text_from_sample_pages(spark, small_tables):
    expected = []
    for page in support.read_rows(small_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(queries.page_texts(spark, small_tables).collect()) == sort_rows(
        expected
    )
