"""Test article extraction on synthetic HTML pages with a variety of layouts."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from threadlake.llm.html_extraction import extract_main_text, extract_article
from threadlake.llm.queries import page_articles

ONE, TWO, NOISE = (generate_text(seed, 40).replace(". ", ", ") for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
LINK_LIST_HTML = "".join(
    f'<li><a href="/{i}">{generate_text(i, 6)}</a>' for i in range(20)
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{i}</b> wrote:<p>{NOISE}</p></div>" for i in range(12)
)

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{NOISE}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>",
    "named": f'<div id="cookieNotice"><p>{NOISE}</div>'
    f'<div class="post has-comments tag-search">{ARTICLE_HTML}</div>'
    f'<div class="comments">{f"<article><p>{NOISE}</article>" * 9}</div>',
    "unnamed": f"<div><ul>{LINK_LIST_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINK_LIST_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "siblings": f'<h1>Title</h1><div><p>{ONE}</div><div class="ad">{NOISE}</div>'
    f"<div><p>{TWO}</div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}</section>"
    f"<ul>{LINK_LIST_HTML}</ul><form><p>{NOISE}</form><section><p>{TWO}</section></article>",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{NOISE}</div></div></form>',
    "hidden": f'<div>{ARTICLE_HTML}<p hidden>{NOISE}<p style="display: none">{NOISE}</p>'
    f'<script>write("<p>{NOISE}</p>")</script><!-- <p>{NOISE} --></div>',
    "unclosed": f"<div><h1>Title</h1><p><b>{ONE}<br><p>{TWO}</b>",
    "line breaks": f"<div>Title<br>{ONE}<br/><br/>{TWO}</div>",
    "signed comments": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "headed comments": f"<div>{ARTICLE_HTML}</div><div><h3>Comments</h3>{f'<p>{NOISE}' * 9}</div>",
    "counted comments": f"<div>{ARTICLE_HTML}<div><h3>9 Kommentare</h3></div>{f'<p>{NOISE}' * 9}</div>",
    "notice above": f"<p>{NOISE}</p><div><p>{NOISE}</div><div>{ARTICLE_HTML}</div>",
    "columns": f'<div class="wide"><div>{ARTICLE_HTML}</div></div><div class="slim"><p>{NOISE}</div>',
    "parts with adverts": f"<div><h1>Title</h1><p>{ONE}</div>"
    f'<div><p>{TWO}<div class="ad">Buy</div></div><div><p>Imprint.<div class="ad">Buy</div></div>',
    "link table": f"<div>{ARTICLE_HTML}<table><tr><td><a href='/'>{NOISE}</a></table></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><body>{LAYOUTS[layout]}"
    assert extract_article(page) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<title>A long title | Site</title><div><h1>A long title</h1></div><div><p>{ONE}",
            f"A long title\n{ONE}",
        ),
        (
            "".join(
                f"<div><div><div><p>{part}</div></div></div>" for part in (ONE, TWO)
            ),
            f"{ONE}\n{TWO}",
        ),
        (
            f'<div class="x">{ARTICLE_HTML}</div><div class="x"><p>The end.</div><div class="y">Imprint',
            f"Title\n{ONE}\n{TWO}\nThe end.",
        ),
        (
            f'<div><p>{ONE}<h2 id="related-work">Related work</h2><h2>Comments</h2><p>{TWO}',
            f"{ONE}\nRelated work\nComments\n{TWO}",
        ),
        (
            f'<div><p>{ONE}<pre>x = 1 <span class="comment"># one</span></pre>',
            f"{ONE}\nx = 1 # one",
        ),
        (
            f"<div>{ARTICLE_HTML}{f'<div><b>Step</b><p>{ONE}</div>' * 2}</div>",
            f"Title\n{ONE}\n{TWO}" + f"\nStep\n{ONE}" * 2,
        ),
        (
            f"<div><h1>Title</h1><h4>3 comments</h4><p>{ONE}<p>{TWO}</div>",
            f"Title\n3 comments\n{ONE}\n{TWO}",
        ),
    ],
    ids=[
        "headline",
        "wrapped parts",
        "short part",
        "headings",
        "code",
        "steps",
        "count on top",
    ],
)
def test_preserves_all_article_content(page, expected):
    assert extract_article(page) == expected


def test_decodes_entities_and_does_not_split_words_at_inline_tags():
    page = '<article><p> Fish &amp;\n <i>chi</i>ps&#33; <a href="/">&lt;3</a>'
    page += "<ul><li>Salt<li>Ok</ul>"
    assert extract_article(page) == "Fish & chips! <3\nSalt\nOk"


TAGS = "a article aside b body div form h1 h3 header li p pre section table td title".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        '<div class="post">',
        '<div class="ad">',
        '<a href="/">',
        "<br>",
        "<!--",
        "&#0;",
        "<",
        " ",
    ),
    *("Title", "Comments", "2 replies", ONE),
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=60))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    blocks = extract_article("".join(fragments)).splitlines()
    assert all(block and block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<ul>{LINK_LIST_HTML}</ul>", ""),
        ("no markup", "no markup"),
        ("</p></div><![odd]><p>text<", "text<"),
        (f"<h3>{ONE}<br>Comments", f"{ONE}\nComments"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ('<p>cut off <a href="/ne', "cut off"),
        ("<p>open &amp" + "<a " * 20_000, "open &"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{ONE}" * 10_000, "\n".join([ONE] * 10_000)),
    ]
    pages = spark.createDataFrame(cases * 2, "html string, expected string")
    rows = extract_main_text(pages).collect()
    assert len(rows) == 2 * len(cases) and all(row.text == row.expected for row in rows)


def test_query_returns_article_element_text_for_each_sample_page(spark, corpus):
    expected = {}
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = page_articles(spark, corpus).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
