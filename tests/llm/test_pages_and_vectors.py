"""The main text of pages, and exact inner products against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pitwall.llm.main_text import main_text, with_main_text
from pitwall.llm.top_products import top_products_of_every

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line.<p>Second&nbsp;one with <a href="x">a link</a> inside it.<div class="ad">Buy now</div>
<ul><li>Point one<li>Point two</ul><section id="comments"><p>Nice post, thank you very much for writing it</p></section>
</article><aside>More</aside><form>Name <input></form><footer>&copy; us</footer>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "A & B\nFirst bold line.\nSecond one with a link inside it.\nPoint one\nPoint two"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_short_parts_of_wrapped_and_sectioned_articles(tag):
    long = ["A sentence of the body that goes on for a while. " * 10 + str(n) for n in range(5)]
    body = "".join(f"<p>{text}</p>" for text in long)
    rest = "<section><h2>Parts</h2><ul><li>Bolt<li>Nut</ul><table><tr><td>a<td>1</table></section>"
    page = f"<body><div>Top</div><{tag}><h1>Title</h1><div>{body}</div>{rest}<div class='share'>Share</div></{tag}></body>"
    assert main_text(page).split("\n") == ["Title", *long, "Parts", "Bolt", "Nut", "a", "1"]


def test_names_and_odd_markup_do_not_cost_article_text():
    """Headings and sections named after their subject, stray quotes, and formulas within a line."""
    text = "A sentence of the body that goes on for a while. " * 8
    page = f"""<body><div class="site-menu">Menu</div><article><h1 id="search">Search</h1><p title="5" tall">{text}</p>
    <h2 id="related-work">Related work</h2><p>As <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math> shows.</p>
    <section id="search-methods"><h2>Methods</h2><p>{text}</p></section><table class="market-share"><tr><td>Share</table>
    <div class="related-posts">More</div><div id="commentList">Nice</div><ul class="social share-links"><li>Send</ul></article></body>"""
    body = text.strip()
    assert main_text(page).split("\n") == ["Search", body, "Related work", "As a=1 shows.", "Methods", body, "Share"]


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<script>never closed", "</p></p>", "<!-- open", "<a href='x"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(main_text(html), str)


def test_pages_keep_their_other_columns(spark):
    rows = [(1, PAGE, "old"), (1, PAGE, "old"), (None, None, None)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text == main_text(r.html) for r in got] == [True] * 3
    assert with_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_top_products_equal_brute_force(spark, monkeypatch):
    for name, size in (("QUERY_BLOCK", 3), ("CANDIDATE_BLOCK", 90), ("LONGEST", 20), ("_CHUNK", 16)):
        monkeypatch.setattr(f"pitwall.llm.top_products.{name}", size)
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((600, 12)) * rng.gamma(1, 1, (600, 1))).astype(np.float32)
    vectors[50:80] = vectors[10]  # ties
    rows = [(n, v) for n, v in enumerate(vectors.tolist())]
    bad = [(700, None), (701, [1.0, None]), (800, [float("nan")] * 12), (802, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    expected = []
    for query in range(0, 600, 100):
        score = whole @ whole[query]
        best = sorted((-int(s), n) for n, s in enumerate(score) if n != query)[:10]
        expected += [(query, rank, n, -s) for rank, (s, n) in enumerate(best, 1)]
    assert sorted(map(tuple, top_products_of_every(table).collect())) == expected
    assert top_products_of_every(table.limit(0)).count() == 0
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert top_products_of_every(few).count() == 2


def test_large_components_take_part_and_too_large_scores_are_an_error(spark):
    big = [3e6, 2.0**33, 2.0**41, -(2.0**40)]
    vectors = {0: [1.5, -2.0], 100: [0.0, 3.0], **{n: [x, 0.25] for n, x in enumerate(big, 1)}}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {n: [math.floor(x * 1024) for x in v] for n, v in vectors.items()}
    expected = []
    for query in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), n) for n, v in whole.items() if n != query)
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_products_of_every(table).collect())) == expected
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_products_of_every(table.union(spark.createDataFrame([(200, [2.0**41, 0.0])], table.schema))).collect()
