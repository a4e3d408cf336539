"""Main text of pages written for the test, and of the given pages."""

from __future__ import annotations

import html
import re

import pytest

from fraudframe.llm.html_text import extract_main_text, main_text, page_texts

LONG = "Some words of an article that goes on for a while, so that it is dense. " * 4

# Pages made up for the test: markup, and the text that should be left.
PAGES = [
    ("<body><nav><a href=1>Home</a></nav><article><h1>Title &amp; more</h1><p>One\n  two<br>three<p>Four &lt;b&gt;</article>"
     "<footer>&copy; x</footer></body>", "Title & more\nOne two three\nFour <b>"),
    (f"<body><div class='site-header'>Menu</div><div id=content><h2>A</h2><p>{LONG}</p><ul><li>x<li>y</ul>"
     f"<div class='comments'><p>{LONG}</p></div></div><div class='sidebar'><p>{LONG}{LONG}{LONG}</p></div></body>",
     f"A\n{LONG.strip()}\nx\ny"),
    (f"<main><section><p>{LONG}</p></section><section><p>Short.</p></section><form><p>Your name</p></form></main>"
     f"<script>var a = '<p>{LONG}</p>'</script>", f"{LONG.strip()}\nShort."),
    (f"<body><nav>Menu</nav><div class='content has-sidebar'><article><h1>A</h1><p>{LONG}</p></article><div class='sidebar'>"
     f"<p>{LONG}</p></div></div></body>", f"A\n{LONG.strip()}"),
    (f"<body><div class='sidebar'><h1>A</h1><p>{LONG}</p><p>{LONG}</p></div><p>x</p></body>", f"A\n{LONG.strip()}\n{LONG.strip()}\nx"),
    (f"<article><p>{LONG}</p><p class='market-share'>Its share grew.</p><div class='market-share'><p>{LONG}</p></div>"
     f"<div class='share'><a href=1>Send</a> <a href=2>Post</a></div></article>", f"{LONG.strip()}\nIts share grew.\n{LONG.strip()}"),
    (f"<body><h1>A</h1><div id='text'><p>{LONG}</p><p>{LONG}</p></div><div class='col2'><p>Read this too.</p><p>Or that.</p></div></body>",
     f"A\n{LONG.strip()}\n{LONG.strip()}"),
    (f"<body><div class='ad'>{LONG}</div><article><h1>Hi</h1><p>Hi</article></body>", "Hi\nHi"),
    (f"<body><div>{LONG}</div><article><h1>Hi</h1><p>Hi</article></body>", "Hi\nHi"),
    (f"<header><p>{LONG}</p></header><article><header class='header'><h1>A</h1></header><p>{LONG}</p></article>", f"A\n{LONG.strip()}"),
    ("<article><p>cut off in the mid", "cut off in the mid"),
    ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("plain text", "plain text"), ("<p>" * 30_000 + "deep", "deep"),
    ("<div>" * 5000 + "deep", "deep"), ("<!-- never closed <p>x", ""),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_made_up_pages(page, text):
    assert main_text(page) == text


def test_table_with_clashing_columns(spark):
    df = spark.createDataFrame([(1, "old", "<p>né</p>"), (None, None, None)], "page_id long, text string, html string")
    assert sorted(map(tuple, extract_main_text(df).collect()), key=str) == [(1, "né", 2), (None, "", 0)]
    assert extract_main_text(df.limit(0)).collect() == []


def test_given_pages_keep_every_block_of_the_article(spark, small_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    result = page_texts(spark, small_dir).collect()
    assert len(result) == len(pages)
    for row in result:
        article = re.search("<article>(.*?)(</article>|$)", pages[row.page_id] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)
