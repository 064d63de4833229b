"""Test that HTML extraction returns full articles without boilerplate, using synthetic pages."""

import re
from html import unescape

import pytest

from shipgauge.llm.html_extraction import main_text
from shipgauge.llm.queries import html_extraction
from tests.comparison import normalized_rows
from tests.llm.corpora import read_stored_rows

ARTICLE_TEXT = "The river rose overnight, and by morning the lower town stood in a foot of brown water."
MENU_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 9 + "</ul>"


def extract_text(html: str) -> str:
    return main_text(html, window_lines=6, surge_chars=80)


def test_text_density_finds_article_without_semantic_tags():
    article = f"<div>Flood</div><div>{ARTICLE_TEXT}</div><div>Yes.</div><div><a>More</a>: {ARTICLE_TEXT}</div>"
    html = f"<div>Welcome back</div>{MENU_HTML}{article}<div>The end</div>{MENU_HTML}<div>Imprint</div>"
    assert (
        extract_text(html) == f"Flood {ARTICLE_TEXT} Yes. More: {ARTICLE_TEXT} The end"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{ARTICLE_TEXT}</aside>",
        f"<DIV CLASS='x cookie-notice'><div>{ARTICLE_TEXT}</div>{ARTICLE_TEXT}</DIV>",
        f"<section id=comments><article><p>{ARTICLE_TEXT}</p></article></section>",
        f"<form><label>{ARTICLE_TEXT}</label><input></form>",
        f"<p class=ad>{ARTICLE_TEXT}",
        f"<div hidden>{ARTICLE_TEXT}</div>",
        f"<div style='color: red; display: none'>{ARTICLE_TEXT}</div>",
        f"<script>let a = '</p>{ARTICLE_TEXT}';</script><style>p {{}}</style><!-- <p>{ARTICLE_TEXT} -->",
    ],
)
@pytest.mark.parametrize("container", ["div", "article"])
def test_removes_boilerplate_inside_article(furniture, container):
    article = f"<{container}><p>{ARTICLE_TEXT}</p>{furniture}<p>{ARTICLE_TEXT}</p></{container}>"
    html = f"<body class=sidebar><header>{ARTICLE_TEXT}</header><div class=has-sidebar>{article}</div>"
    assert (
        extract_text(f"{html}<footer>{ARTICLE_TEXT}")
        == f"{ARTICLE_TEXT} {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout sidebar-right'><article>{}</article></div>",
        "<form id=page><div id=content-sidebar-wrap>{}</div></form>",
        "<article class='post comments-open'>{}</article>",
        "<form><div>{}",
    ],
)
def test_extracts_only_article_from_boilerplate_like_wrapper(page):
    boilerplate = f"<div class=sidebar>{ARTICLE_TEXT}</div><div id=comments>{ARTICLE_TEXT * 9}</div>"
    assert (
        extract_text(page.format(f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p>{boilerplate}"))
        == f"Flood {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<div class=masthead><h1>Site</h1>{ARTICLE_TEXT}</div>", ""),
        ("<form><h1>Sign in</h1>Name</form>", ""),
        (
            f"<h1>Flood</h1><div class=related><h1>Other</h1>{ARTICLE_TEXT}</div>",
            "Flood",
        ),
        (
            f"<div class=popup><h1>Offer</h1>{ARTICLE_TEXT}</div><p>{ARTICLE_TEXT * 2}",
            ARTICLE_TEXT * 2,
        ),
        (f"<p>{ARTICLE_TEXT}</p><article><a>Next story</a></article>", ARTICLE_TEXT),
    ],
)
def test_heading_or_article_tag_alone_does_not_mark_main_content(html, text):
    assert extract_text(html) == text


@pytest.mark.parametrize(
    ("tag", "teaser"), [("main", "article"), ("div", "article"), ("p", "main")]
)
def test_prefers_much_denser_block_to_teasers_in_semantic_tags(tag, teaser):
    article = f"<{tag}>{f'{ARTICLE_TEXT}<br>' * 3}</{tag}>"
    teasers = f"<{teaser}><p>The fair opens on Monday.</p></{teaser}>{MENU_HTML}" * 9
    assert extract_text(f"{teasers}{article}{MENU_HTML}{teasers}") == " ".join(
        [ARTICLE_TEXT] * 3
    )


def test_keeps_article_element_adjacent_to_denser_block():
    html = f"<article><h1>Flood</h1>{ARTICLE_TEXT}</article><div>{f'<p>{ARTICLE_TEXT}' * 4}</div>"
    assert extract_text(html) == " ".join(["Flood", *[ARTICLE_TEXT] * 5])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (MENU_HTML, ""),
        ("just text", "just text"),
        (
            "<title>Tab</title><p>un<b>bro</b>ken<br>next\n\t line </p>",
            "unbroken next line",
        ),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;1 < 2", "<p> &amp; é🙂 1 < 2"),
        ("<p title='a > b' data-x=\"class=ad\">kept</i></div>", "kept"),
        (
            "<article><header>Hi</header>"
            + "<div></div>" * 9
            + "<p><a>So</a></article>no",
            "Hi So",
        ),
        ("<svg/><p>cut off <a href='", "cut off"),
        ("<form>Search<main>Story<aside>Offer</aside></main></form>", "Story"),
        ("<p>text<script>never closed", "text"),
    ],
)
def test_handles_edge_case_markup(html, text):
    assert extract_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "<b x='", "</b>", "<script ", "<"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert extract_text("<p>text</p>" + piece * 100_000).startswith("text")


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = html.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert normalized_rows(html_extraction(spark, sample_dir)) == sorted(expected)
