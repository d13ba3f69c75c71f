"""Test main text extraction across HTML page layouts. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.support import create_corpus_df, read_table_rows
from tests.support import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.main_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The river rose overnight, and by dawn, the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Repairs will take weeks, officials said; the bridge, built long ago, stays shut for now."
BODY_HTML = f"""<p>{FIRST_PARAGRAPH}</p><h2>Next</h2><ul><li>Pumps<li>Sand</ul><blockquote><p>Wet</blockquote>
    <p>{SECOND_PARAGRAPH}"""
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nNext\nPumps\nSand\nWet\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + '<li><a href="/x">Section name</a>' * 6 + "</ul>"
COMMENT_TEXT = (
    "I was there, and I must say, it was far worse than you write. Shame, really."
)


def comments(css_class):
    return (
        f'<div class="{css_class}"><span>Reader</span><p>{COMMENT_TEXT}</p></div>' * 12
    )


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Flood</h1>
        <p>By someone</p></header><div>{BODY_HTML}<div class="ad-slot">Buy now, pay later.</div></div>
        <footer>Filed under weather.</footer></article><section id="comments">{comments("c")}
        </section></main><aside><p>{COMMENT_TEXT * 9}</aside><form><p>Your name, please.</form>""",
    "named divisions": f"""<div class="cookieNotice">{COMMENT_TEXT}</div><div class="page has-sidebar">
        <div id="top">{MENU_HTML}</div>
        <div class="post"><h1>Flood</h1><div class="text">{BODY_HTML}</div></div>
        <div class="sidebar"><p>{COMMENT_TEXT * 5}</div><div>{comments("comment")}</div></div>""",
    "opaque classes": f"""<div class="k">{MENU_HTML}</div><div class="q"><div class="z"><h1>Flood</h1>
        {BODY_HTML}</div><div class="w">{comments("v")}</div></div>
        <div class="y">All rights kept.</div>""",
    "table": f"""<table><tr><td class="l">{MENU_HTML}<td class="m"><h1>Flood</h1>{BODY_HTML}
        <tr><td class="b">Imprint</table>""",
    "page in a form": f"<form><nav>{MENU_HTML}</nav><div><h1>Flood</h1>{BODY_HTML}</div></form>",
    "wrapper named after its sidebar": f"""<div>Skip</div><div class="layout sidebar-right">
        <article><h2>Flood</h2>{BODY_HTML}</article><aside>{COMMENT_TEXT}</aside></div>""",
    "wrapper named after its header": f"""<form><div class="page fixed-header"><header>{MENU_HTML}
        </header><div class="t"><h1>Flood</h1>{BODY_HTML}</div></div></form>""",
    "article named after its comments": f"""<div>Daily News</div><article class="comments-open">
        <h1>Flood</h1>{BODY_HTML}</article><div class="comments">{comments("c")}</div>""",
    "parts around an advert": f"""<div class="s"><h1>Flood</h1><p class="lead">{FIRST_PARAGRAPH}</p>
        <div class="one"><h2>Next</h2><div>Pumps</div><div>Sand</div></div><div class="ad">Buy.
        </div><div class="two"><p>Wet<p>{SECOND_PARAGRAPH}</div></div><div class="z">Imprint</div>""",
    "header of a post": f"""<header><h1>Site</h1></header><div class="post">
        <div class="post-header"><h1>Flood</h1><p>By someone</div><div>{BODY_HTML}</div></div>""",
    "glued names": f"""<div id="content"><h1>Flood</h1>{BODY_HTML}<div class="sharebar">Share.</div>
        <ins class="advert">Buy now.</ins><div id="commentlist"><p>{COMMENT_TEXT}</div></div>""",
    "opaque comments inside": f"<article><h1>Flood</h1>{BODY_HTML}<div>{comments('v')}</div></article>",
    "one long opaque comment": f"""<div class="a"><h1>Flood</h1>{BODY_HTML}</div>
        <div class="b"><div class="c"><p>{COMMENT_TEXT * 5}</div></div>""",
    "comments as articles": f"""<article><h1>Flood</h1>{BODY_HTML}<section><article><p>{COMMENT_TEXT * 6}
        <article><p>Agreed.</article></article></section></article>""",
    "article in an article": f"<article><h1>Flood</h1><article>{BODY_HTML}</article></article>",
    "roles and a side column": f"""<div class="c"><div class="x"><h1>Flood</h1>{BODY_HTML}
        <div role="search">Find more.</div></div><div class="side"><p>{COMMENT_TEXT * 4}</div></div>""",
    "bare": f"<title>Site</title><h1>Flood</h1>{BODY_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><head><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_short_sections_after_long_lead_are_not_treated_as_comments():
    sections = '<div class="part"><h2>Day</h2><p>It rained</div>' * 3
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}{sections}{comments('v')}</article>"
    assert extract_page_text(page) == "\n".join(
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, *["Day", "It rained"] * 3]
    )


@pytest.mark.parametrize(
    "element, is_kept",
    [
        ('h2 id="related-work"', True),
        ('p id="3ad7"', True),
        ('p id="ad37"', True),
        ('p class="css-1ad3x"', True),
        ('h2 class="related"', False),
        ('p id="cookie-notice"', False),
        ('div id="ad300"', False),
        ('div class="ad300x250"', False),
    ],
)
def test_anchors_and_generated_names_are_not_boilerplate_markers(element, is_kept):
    page = f"<article><p>{FIRST_PARAGRAPH}<{element}>Dykes</{element.split()[0]}><p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        *["Dykes"] * is_kept,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;\n\t c</p>",
            "a &amp; b é😀 <p> c",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, more<br>next",
            "unbroken link, more\nnext",
        ),
        (
            '<p>a<script>s = "</p><p>no"</script><!-- <p>no --><style>p{}</style> b',
            "a b",
        ),
        (
            '<p>a<span hidden>no</span><p style="display: none">no<p><b>open<p>on',
            "a\nopen\non",
        ),
        ("<p>x <![odd]> y</i></div><button>no</button>", "x y"),
        ("plain text", "plain text"),
        ("<article>a</p>b</br>c<span class='sr-only'>no</span>", "a\nb\nc"),
        (
            "<article><p>a, b.<h2><a href='#c'>c</a></h2><ul><li><a href='#c'>no</a>",
            "a, b.\nc",
        ),
        (
            "<article><p>a.<ul><li>See <a href=x>the full report</a>.",
            "a.\nSee the full report.",
        ),
        (
            f"<nav>{MENU_HTML}</nav><article></article><footer>Only this, sadly.</footer>",
            "",
        ),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_and_very_long_pages(spark):
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    expected_by_page = {
        None: "",
        "": "",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: long_text,
        "<p>😀": "😀",
    }
    rows = [(None, None, page) for page in expected_by_page] * 2
    actual_df = extract_main_text(
        create_corpus_df(spark, rows, "page_id bigint, url string, html string")
    )
    assert_same_rows(
        actual_df,
        [(None, None, text, len(text)) for text in expected_by_page.values()] * 2,
    )


def test_query_returns_article_text_for_each_page(spark, large_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, large_dir), expected)
