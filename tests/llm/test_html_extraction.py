"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.html_extraction import extract_main_text, main_text, find_dense_regions
from strata.llm.queries import page_articles
from tests.llm.corpora import (
    assert_same_rows,
    collect_by_doc_id,
    create_docs_df,
    generate_sentence,
    read_corpus_rows,
)

PARAGRAPHS = [
    generate_sentence(1, 60),
    "Short.",
    generate_sentence(2, 90),
    generate_sentence(3, 40),
    "The end.",
]
ARTICLE = " ".join(["Headline", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{n}">{generate_sentence(n, 6)}</a></li>' for n in range(8)
)
ASIDES = "".join(f"<p>{generate_sentence(20 + n, 70)}</p>" for n in range(4))
TEASERS = LINKS.replace("li>", "div>")

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1><p>{generate_sentence(9)}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Headline</h1></header>{BODY}<footer>Filed under x</footer>
        <article><p>{generate_sentence(10, 400)}</p></article></article>
        <section id="comments"><p>{generate_sentence(11, 900)}</p></section></main>
        <aside><p>{generate_sentence(12, 300)}</p></aside><form><p>{generate_sentence(13)}</p></form>
        <footer>{generate_sentence(14)}</footer></body></html>""",
    "named divs": f"""<body class="with-sidebar"><div id="cookieNotice">{generate_sentence(9)}</div>
        <div class="site-header">Site</div><div class="post"><h1>Headline</h1>{BODY}</div>
        <div class="comment-list"><div>{generate_sentence(11, 900)}</div></div>
        <div class="sidebar">{generate_sentence(12, 300)}</div>""",
    "unnamed divs": f"""<div class="k1">{generate_sentence(9, 20)}</div><div class="k2"><ul>{LINKS}</ul></div>
        <div class="k3"><h1>Headline</h1><div class="k4">{BODY}</div></div>
        <div class="k5"><div><b>Ann</b><p>{generate_sentence(10, 25)}</p></div>
        <div><b>Bo</b><p>{generate_sentence(11, 250)}</p></div></div><div class="k6">{generate_sentence(14, 20)}</div>""",
    "divs for paragraphs": f"""<div class="k1">{generate_sentence(9, 20)}</div>
        <div><div>Headline</div>{BODY.replace("p>", "div>")}</div>
        <div class="k6">{generate_sentence(14, 9)}</div>""",
    "table": f"""<table><tr><td class="l"><ul>{LINKS}</ul><td class="c">Headline<br>
        {"<br><br>".join(PARAGRAPHS)}<td class="r">{generate_sentence(12, 20)}</table>""",
    "one form around the page": f"""<form><div class="menu">Home</div>
        <div class="layout-sidebar"><h1>Headline</h1>{BODY}</div></form>""",
    "interrupted": f"""<article><h1>Headline</h1>
        {BODY.replace("</p>", '</p><div class="ad"><p>Buy</div><script>a = "</p><p>x"</script>')}
        <ul>{LINKS}</ul><p hidden>Hidden</p><!-- <p>Draft</p> --></article>""",
    "unclosed": f"<ARTICLE><H1>Headline</H1>{BODY.replace('</p>', '').replace('<p>', '<P><b>')}",
    "a form around a page without a first-rank heading": f"""<form><ul>{LINKS}</ul>
        <div><h2>Headline</h2>{BODY}</div><div id="footer">{generate_sentence(9)}</div></form>""",
    "a wrapper named after its sidebar": f"""<div class="page sidebar-right">
        <article><h2>Headline</h2>{BODY}</article><div class="sidebar">{ASIDES}</div></div>""",
    "a section per paragraph": f"""<div><h1>Headline</h1>
        {"".join(f"<section><p>{paragraph}</p></section>" for paragraph in PARAGRAPHS)}</div>
        <section><p>{generate_sentence(9, 20)}</p></section>""",
    "a box per paragraph": f"""<div><h1>Headline</h1>
        {"".join(f"<div class='k1'><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)}
        <div class="k2"><p>{generate_sentence(9, 12)}</p></div></div>""",
    "unmarked adverts": f"""<div><h1>Headline</h1>
        {BODY.replace("</p>", '</p><div class="k9">Buy our made-up soap</div>')}</div>""",
    "a header in the main element": f"""<header>{generate_sentence(9)}</header>
        <main><header><h1>Headline</h1></header>{BODY}</main>""",
    "unnamed cells": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Headline</h1>
        {"<br><br>".join(PARAGRAPHS)}<td>{generate_sentence(12, 20)}</table>""",
    "the site's name as first-rank heading": f"""<div class="k1"><h1><a href="/">Site</a></h1>
        <p>{generate_sentence(9, 20)}</p></div><div class="k2"><h2>Headline</h2>{BODY}</div>""",
    "captioned furniture": f"""<article><div><h5>Advertisement</h5><p>{generate_sentence(9)}</p></div>
        <h1>Headline</h1>{BODY}<section><h3>4 Comments</h3>{ASIDES}</section></article>""",
    "links in boxes": f"<article><h1>Headline</h1>{BODY}<div>{TEASERS}</div></article>",
    "dialogs and hidden boxes": f"""<div role="dialog">{ASIDES}</div><div><p>Headline</p>{BODY}
        <p style="DISPLAY : none">{generate_sentence(9)}</p></div><div id="disqus_thread">{ASIDES}</div>""",
    "generated class names": f"""<h1>Headline</h1><div class="c4ad7e">{BODY}</div>
        <div class="ad2">{ASIDES}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_finds_dense_region_boundaries():
    lengths = [30, 0, 0, 0, 5, 400, 2, 0, 0, 3, 0, 0, 0, 90, 0, 0, 0, 100, 100]
    assert list(find_dense_regions(lengths, window=3, surge_share=0.4)) == [
        (2, 10),
        (15, 19),
    ]
    assert list(find_dense_regions([0, 0], window=3, surge_share=0.4)) == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp; &unknown;</p>",
            "a&b <p> é😀 &amp; &unknown;",
        ),
        ("<p> one\n\t two </p><p>th<b>re</b>e<br>four</p>", "one two three four"),
        ('<p title="a > b">1 < 2 and <a href="x">a link</a></p>', "1 < 2 and a link"),
        ("<p>cut off</p><a href='", "cut off"),
        ("<p>open</p><script>never closed", "open"),
        (
            f"<div class='ad'>{generate_sentence(1)}</div><article>Tiny</article><p>Ten letters</p>",
            "Tiny",
        ),
        ("<nav>Home</nav><article></article><footer>Legal</footer>", ""),
        (
            "<article></article><div class='sidebar'><h2>More</h2><p>Other things</p></div>",
            "",
        ),
        (
            "<nav>Home</nav><div id='comments'><h2>Said</h2><p>A reader's words</p></div>",
            "",
        ),
        (
            "<article><h2>Comments</h2><p>Use a hash.</p></article>",
            "Comments Use a hash.",
        ),
        ("<div><p class='ad'>Advertisement</p><p>The story.</p></div>", "The story."),
        (
            "<h1>Title</h1><div><div>Advertisement</div></div><p>The story.</p>",
            "Title The story.",
        ),
        ("<div class='a'>equal</div><div class='b'>peaks</div>", "equal peaks"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "<a ", "<!--", "<p a='", "<", "<b><div></b>", "<i><p>"]
)
def test_pathological_markup_takes_linear_time(piece):
    assert main_text("<h1>Kept</h1>" + piece * 30_000).startswith("Kept")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&\"' =x", *"<p> </p> <td> <a> </div> <![ <li>".split()])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(pieces):
    text = main_text("".join(pieces))
    assert text == " ".join(text.split())


def test_extracts_article_element_from_sample_pages(spark, sample_corpus):
    def extract_article(page: str) -> str:
        inner_html = re.search(r"<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    pages = read_corpus_rows(sample_corpus, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_articles(spark, sample_corpus), expected)


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    lengths = [(1, 0), (2, 0), (None, 7), (3, 219_999), (4, 9), (4, 9)]
    assert_same_rows(
        page_articles(spark, odd_corpus).select("page_id", "n_chars"), lengths
    )
    assert page_articles(spark, empty_corpus).isEmpty()


def test_other_columns_pass_through(spark):
    pages_df = create_docs_df(spark, ["<p>Hello</p>", None], "html").selectExpr(
        "*", "'old' AS text"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert collect_by_doc_id(extracted_df, "text") == ["Hello", ""]
