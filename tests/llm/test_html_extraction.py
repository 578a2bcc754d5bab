"""Test article extraction on synthetic pages with known content in several layouts."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studytrail.llm import jobs
from studytrail.llm.html_extraction import (
    extract_article_text,
    extract_articles,
    smooth,
    threshold,
)
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_rows_equal

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

BLOCKS = [
    "The title",
    random_text(1, 60, 60),
    "Yes.",
    random_text(2, 45, 45),
    random_text(3, 80, 80),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BOILERPLATE = f"<p>{random_text(4, 300, 300)}</p>"
READER_COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{random_text(n, 12)}</p></div>" for n in range(3)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header>{BODY}<footer>Filed under</footer></article></main><aside>{BOILERPLATE}</aside>",
    "named": f'<div id="topNav">{LINKS}</div><div class="cookie-notice">{BOILERPLATE}</div>'
    f'<div class="page has-sidebar"><div class="post">{TITLE}{BODY}<div class="ad">Buy now</div>'
    f'</div><div id="comments">{BOILERPLATE * 3}</div></div>',
    "unnamed": f'<div class="a">{LINKS}</div><div class="b">We use cookies here.</div>'
    f'<div class="c">{TITLE}{BODY}</div><div class="d">{READER_COMMENTS}</div><div class="e">{LINKS}</div>',
    "no classes": f"<div>{LINKS}</div><div>We use cookies here.</div><div>{TITLE}{BODY}</div>"
    f"<div>{READER_COMMENTS}</div><div>All rights are reserved by us.</div>",
    "much chatter": f'<div>{LINKS}</div><div><div class="k">{BOILERPLATE}</div><div class="l">{TITLE}'
    f'{BODY}</div><div class="m">{f"<div><b>Reader</b>{BOILERPLATE}</div>" * 6}</div></div>',
    "own header": f"<header><h1>Site</h1></header><div><header>{TITLE}</header>{BODY}</div>",
    "in main": f'<main><div class="a">{TITLE}{BODY}</div><div class="b">{READER_COMMENTS}</div></main>',
    "teaser after": f"<div>{TITLE}{BODY}</div><article><p>{random_text(5, 15)}</p></article>",
    "teaser before": f"<article><p>{random_text(5, 15)}</p></article>{LINKS}<div>{TITLE}{BODY}</div>",
    "titled teaser": f"<div>{TITLE}{BODY}</div><article><h1>Next</h1><p>{random_text(5, 15)}</article>",
    "small main": f"<main><p>Welcome back.</p></main><div>{TITLE}{BODY}</div>",
    "wide article": f"<article><div>{TITLE}{BODY}</div>{LINKS}<div>Print</div>{LINKS}</article>",
    "split article": f'<article><div class="a">{TITLE}<p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>'
    f'<div class="b"><p>{BLOCKS[3]}<p>{BLOCKS[4]}<p>{BLOCKS[5]}</div></article>',
    "replies": f"<article>{TITLE}{BODY}<article>{BOILERPLATE}</article></article>",
    "around a table": f"<div>{TITLE}<table><tr><td>{BLOCKS[1]}</table><p>{BLOCKS[2]}</p><table>"
    f"<tr><td>{BLOCKS[3]}<td>{BLOCKS[4]}</table><p>{BLOCKS[5]}</p></div><div>Imprint</div>",
    "title outside": f'<div>{LINKS}</div><div>{TITLE}<div class="text">{BODY}</div></div>',
    "bare": f"{LINKS}{TITLE}{BODY}<div>{LINKS}</div><div>All rights reserved.</div>",
    "table": f'<table><tr><td class="l">{LINKS}<td>{TITLE}{BODY}</table><div>Imprint</div>',
    "in a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form><form>Your mail</form>",
    "line breaks": f"<div>{LINKS}</div><div id='x'>{'<br><br>'.join(BLOCKS)}</div>",
    "blocks as divs": f"<div>{LINKS}</div><div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>",
    "comments inside": f'<article>{TITLE}{BODY}<section class="comments"><article>{BOILERPLATE}'
    f"</article></section>{LINKS}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>let p = '</p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x1F642; &copy;\n\t c</p>", "a &lt; bé🙂 © c"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> in text<p>next",
            "unbroken link in text\nnext",
        ),
        (
            "<p>seen<span hidden>not</span><!-- nor this --><noscript><p>nor</p></noscript>",
            "seen",
        ),
        ("<p>text</p></div></b><![odd]><p>cut <a hre", "text\ncut"),
        ("<p>Read<p><a href=x>the report</a><p>first.", "Read\nthe report\nfirst."),
        ("just text", "just text"),
        (f"<nav>{BOILERPLATE}</nav>{LINKS}", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract_article_text(page) == text


TAGS = "p h1 a li td div span main article header nav form script svg body br".split()
TAG_SOUP = [
    f"<{template % tag}>"
    for tag in TAGS
    for template in ("%s", "/%s", "%s/", "%s class=ad href")
]


@given(
    st.lists(
        st.sampled_from(
            [*TAG_SOUP, "<!--", "<", "&#x110000;", " ", *["some words"] * 20]
        )
    )
)
def test_tag_soup_produces_whitespace_normalized_lines(parts):
    text = extract_article_text("".join(parts))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    density = smooth(np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 3, 0, 0.0]), sigma=1)
    assert np.flatnonzero(density >= threshold(density)).tolist() == [4, 5, 6, 7, 8]


def test_handles_edge_case_rows_and_very_long_page(spark):
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "v", BODY * 3000)]
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    expected = [(*row[:2], "") for row in rows[:3]] + [
        (2, "v", "\n".join(BLOCKS[1:] * 3000))
    ]
    assert_rows_equal(
        extract_articles(with_conflicting_columns(spark, table)), expected
    )
    assert extract_articles(
        with_conflicting_columns(spark, PAGE_SCHEMA.empty_table())
    ).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_articles(spark, medium_tables), expected)
