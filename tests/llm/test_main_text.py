"""Main text of pages.  All pages here are made up for the test."""

import random

import pytest

from keyfold.llm.main_text import page_lines, shared_lines, with_main_text
from keyfold.sources.store import Store

FURNITURE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use<div>cookies</div></div>"""


@pytest.mark.parametrize("html, lines", [
    ("", []),
    ("just text &amp; more", [("just text & more", False)]),
    (FURNITURE + "<article><header><h1>Head<b>line</b></h1></header><p>One<p>two&nbsp;\n <i>th</i>ree<br>four</article><p>after</p>",
     [("Headline", True), ("One", True), ("two three four", True)]),
    (FURNITURE + "<main><p>A</p><form><p>B</p></form><aside>C</aside>loose</main><footer>F", [("A", True), ("loose", False)]),
    ("<article><p>A</p><div class='share'>S<div>T</div></div><section id=comments><p>C</p></section><article>reply</article>end</article>",
     [("A", True), ("end", False)]),
    ("<div class=ad>X<p>Y</div><p>Z &lt;b&gt;</p><hr>W<script>never closed", [("Z <b>", False), ("W", False)]),
    ('<p title="a > b" class="x">A</p> 1 < 2 <custom-tag>B</custom-tag></div></p>', [("A", False), ("1 < 2 B", False)]),
    ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>", [(c, False) for c in "abcde"]),
    ("<!-- never closed <p>A</p>", []),
    ("<div hidden class=ad>" * 2000 + "X", []),
])
def test_lines_of_a_page(html, lines):
    assert page_lines(html) == lines


def longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(1500):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(14))] for _ in range(2))
        found = shared_lines(a, b, rng.choice([1, 3, 100]))
        rest = iter(b)
        assert len(found) == longest(a, b) and found == sorted(set(found)) and all(a[k] in rest for k in found)


def page(*lines):
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines)


def test_what_neighbours_share_goes(spark, scratch):
    pages = [
        (1, "http://h.org/news/1?x", page("Home", "News", "Story one", "Read more", "Contact")),
        (2, "https://H.org/news/2", page("Home", "News", "Story two", "Story two", "Contact")),
        (3, "http://h.org/news/2#copy", page("Home", "News", "Story two", "Story two", "Contact")),
        (4, "http://h.org/shop/1", page("Home", "Shop", "Price 4", "Contact")),
        (5, "http://h.org/shop/2", page("Home", "Shop", "Price 5", "Contact")),
        (6, "http://other.org/news/1", page("Home", "Alone")),
        (7, "http://h.org/news/3", "<article><p>Home</p><p>News</p></article>" + page("Contact")),
        (8, None, page("x", "y")), (9, None, page("x", "z")), (10, "http://h.org/", None), (11, "", ""), (None, "no address", page("w")),
    ]
    table = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, host string")
    got = with_main_text(table.repartition(3), Store(spark, scratch))
    assert got.columns == ["page_id", "url", "html", "host", "main_text"]
    assert {r["page_id"]: r["main_text"] for r in got.collect()} == {
        1: "Story one Read more", 2: "Story two Story two", 3: "Story two Story two", 4: "Price 4", 5: "Price 5", 6: "Home Alone",
        7: "Home News", 8: "y", 9: "z", 10: "", 11: "", None: "w",
    }
    assert {r["host"] for r in got.collect()} == {"kept"}


def test_every_page_of_a_large_host_has_a_neighbour(spark, scratch):
    pages = [(k, f"http://h.org/{k:04d}", page("Menu", f"Text {k}", "Foot")) for k in range(1500)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_main_text(table, Store(spark, scratch)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["page_id"]: r["main_text"] for r in got} == {k: f"Text {k}" for k in range(1500)}


def test_no_pages(spark, scratch):
    assert with_main_text(spark.createDataFrame([], "url string, html string"), Store(spark, scratch)).count() == 0
