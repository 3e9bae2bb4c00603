"""Main text of pages: made-up pages with everything around an article, and pages of the data."""

import os
import re
from html import unescape

import numpy as np
from pyspark.sql import functions as F

from encore.llm import labelled_pages, page_text

PAGE = """<!DOCTYPE html><html class="no-js sidebar-left"><head><title>A &lt;b&gt; title</title><style>p > a {}</style>
<script>if (a < b) document.write("<p>script</p>");</script></head><body>
<header id="masthead"><h1>The Daily Example</h1><p>News since long ago for all who read</p></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport &amp; more</a></ul></nav>
<div class="cookieNotice">We use cookies to make this page work as you expect it to.</div>
<div class="content-with-sidebar"><article><h2>Rain &amp; wind</h2><!-- <p>not this</p> -->
<p>It  rained&nbsp;all day,
 and <a href="x?a=1>2">the wind</a> blew from the west&hellip;<p>No one came.
<div class="ad">Buy an umbrella now, while there are some left to buy.</div>
<p>Later the sun shone over the town &#x26; its people, who had waited for it since the morning.</p>
<form><button>Send</button><textarea>write here</textarea></form></article>
<section id="comments"><article><p>I was there, and it did not rain at all, whatever anybody says about it here.</p></article></section></div>
<aside>Other news: a long text about something else, which readers of this page did not ask for.</aside>
<footer>&copy; The Daily Example, all rights reserved, and so on</footer></body></html>"""
TEXT = """Rain & wind
It rained all day, and the wind blew from the west…
No one came.
Later the sun shone over the town & its people, who had waited for it since the morning."""


def _plain_article(html: str | None) -> str:
    """Everything between the article's tags, a line for each heading and paragraph."""
    inside = re.search("<article>(.*?)(</article>|$)", html or "", re.S)
    lines = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", inside[1])] if inside else []
    return "\n".join(line for line in lines if line)


def test_only_the_article_is_left(spark):
    odd = [None, "", "   ", "<", "<p", "no markup at all", "<p>" * 50_000, "<script>x", "<a <a " * 50_000, "</p></div>", '<p class="' * 9]
    rows = [(i, html, "kept out") for i, html in enumerate([PAGE, PAGE, PAGE[:PAGE.index("Later")], *odd])]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.found for r in frame.select("page_id", page_text.main_text(F.col("html")).alias("found")).collect()}
    assert got[0] == got[1] == TEXT
    assert got[2] == TEXT[:TEXT.index("Later") - 1]
    plain = {"<", "no markup at all"}  # text alone, which is the page's main text
    assert [got[i + 3] for i in range(len(odd))] == [html if html in plain else "" for html in odd]
    assert frame.limit(0).select(page_text.main_text(F.col("html"))).collect() == []


def test_articles_of_the_data_are_found_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{folder}/pages.parquet").select("html", page_text.main_text(F.col("html")).alias("found")).collect()
    assert len(rows) > 100 and all(r.found == _plain_article(r.html) for r in rows)


def test_tree_judges_pages_that_it_was_not_trained_on():
    pages = [page_text.blocks(page) for page in labelled_pages.labelled_pages()]
    features, marks = [page_text._features(p) for p in pages], [np.array([b.marked for b in p]) for p in pages]
    wrong = 0
    for fold in range(5):
        kept = [i for i in range(len(pages)) if i // 3 % 5 != fold]  # a page's three versions stay together
        tree = page_text.grow(np.vstack([features[i] for i in kept]), np.concatenate([marks[i] for i in kept]))
        wrong += sum((tree.choose(features[i]) != marks[i]).sum() for i in range(len(pages)) if i not in kept)
    assert wrong < 0.05 * sum(map(len, marks))
