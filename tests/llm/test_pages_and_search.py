"""Web pages, conversations and vectors, against results worked out by hand or by brute force."""

from __future__ import annotations

import numpy as np

from plantline.llm import html_text, url_filter, vector_search
from plantline.llm.components import connected_components

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")]


def test_longest_rule_wins_and_aliases_share_a_decision(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.Example.com/en/x?q", ""), (2, "https://www.example.com/en/", None), (3, "http://b.net/fr/1", ""),
             (4, "http://b.org/1", canonical.format("http://b.net/fr/9")), (5, "http://c.org/1#top", canonical.format("//b.org/1")),
             (6, "http://d.org/1", canonical.format("http://b.net/fr/7")), (7, "http://d.org/2", canonical.format("/1")),
             (8, None, canonical.format("http://b.net/fr/9")), (9, "no address", ""), (10, "http://example.com", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://e.com/", "http://d.org/2")], "source string, target string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(
        table, url_filter.rules_table(spark, RULES), redirects).collect()}
    assert got == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("b.net", "/fr/1", "net/fr/", "block"), 4: ("b.org", "/1", None, "block"), 5: ("c.org", "/1", None, "block"),
        6: ("d.org", "/1", None, "allow"), 7: ("d.org", "/2", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("example.com", "", None, "allow")}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {
        **{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200}


def test_main_text_leaves_out_everything_around_it(spark):
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
            '<article><h1>Title {0}</h1><p>One &amp;  <b>two</b><br>three<p>Four<script>"</p>"</script></p>'
            '<div class="comments"><p>First!</p></div></article><footer>(c)</footer>')
    plain = '<div class="menu">Home</div><div class="x"><p>{0} a long paragraph of text</p><p>and another one</p></div><div>end</div>'
    pages = [(i, "http://a.org/", page.format(i)) for i in range(3)] + [(i, "http://b.org/", plain.format(i)) for i in range(3, 6)]
    pages += [(6, "http://a.org/6", None), (7, None, "<p>alone"), (8, "http://a.org/8", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title 1\nOne & two three\nFour"
    assert got[4] == "4 a long paragraph of text\nand another one"
    assert (got[6], got[7], got[8], len(got)) == ("", "alone", "", 9)


def texts_of(spark, pages: list[str]) -> list[str]:
    table = spark.createDataFrame([(i, "http://a.org/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in html_text.extract_text(table).orderBy("page_id").collect()]


def test_main_text_keeps_titles_lists_and_rare_layouts(spark):
    # made-up pages
    titled = '<div id="content"><h1>Title {0}</h1><div class="body"><p>Long text number {0}</p><p>and more {0}</p></div></div><div>end</div>'
    listed = '<div id="text"><p>Intro {0}</p><ul><li>a very long first entry {0}</li><li>a very long second entry {0}</li></ul><p>Outro {0}</p></div>'
    got = texts_of(spark, [titled.format(i) for i in range(6)] + [listed.format(i) for i in range(6, 8)])
    assert got[:6] == [f"Title {i}\nLong text number {i}\nand more {i}" for i in range(6)]
    assert got[6:] == [f"Intro {i}\na very long first entry {i}\na very long second entry {i}\nOutro {i}" for i in (6, 7)]


def test_text_that_all_pages_share_is_template(spark):
    # made-up pages
    page = "<article><h1>Title {0}</h1><p>Some text of page {0}</p>{1}<p>Read our letter</p></article>"
    got = texts_of(spark, [page.format(i, "<ul><li>entry</ul>" if i == 2 else "") for i in range(5)])
    assert got == [f"Title {i}\nSome text of page {i}" + "\nentry" * (i == 2) for i in range(5)]
    copies = [page.format(7, "")] * 5
    assert texts_of(spark, copies) == ["Title 7\nSome text of page 7\nRead our letter"] * 5


def test_wrappers_hold_optional_and_repeated_parts():
    one = html_text.page_tree("<div><h1>a</h1><p>b<p>c</div>")
    both = html_text.aligned(one, html_text.page_tree("<div><p>d</p><ul><li>e<li>f</ul></div>")).parts[0]
    assert [(p.name, p.optional, p.repeated) for p in both.parts] == [("h1", True, False), ("p", False, True), ("ul", True, False)]


def test_best_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = np.repeat(draw.integers(-9, 9, (150, 6)), 2, axis=0)  # every vector twice, for ties
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(vectors.tolist())]
    rows += [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] * 6)]
    table = vector_search.whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.top_inner_products(table, table.where("vec_id % 20 = 0"), 7, block=8, shard_rows=90, query_rows=5)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    want = {}
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        want |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert found == want
    assert vector_search.top_inner_products(table.limit(0), table, 7).count() == 0


def test_vectors_of_any_size_and_length_are_compared_exactly(spark):
    rows = [(0, [10**9, 1]), (1, [10**9, 2]), (2, [-1, 3]), (3, [2, 0]), (4, []), (5, []), (6, [1]), (7, [2**62, 2**62]), (8, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.top_inner_products(table, table, 2).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {}
    for q, asked in rows[:8]:
        scored = [(min(sum(a * b for a, b in zip(asked, v, strict=True)), 2**63 - 1), -i)
                  for i, v in rows[:8] if i != q and len(v) == len(asked)]
        if scored:
            want[q] = [(-i, score) for score, i in sorted(scored, reverse=True)[:2]]
    assert got == want


def test_character_references_in_links_are_decoded(spark):
    pages = [(1, "http://a.org/1", '<link rel=canonical href="http:&#x2F;&#47;b.net/fr/?a=1&amp;b=2">'),
             (2, "http://c.org/2", '<link rel=canonical href="http://b.net/fr/?a=1&b=2">'), (3, "http://b.org/3", "")]
    links = url_filter.page_links(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["target"] for r in links.collect()} == {"http://b.net/fr/?a=1&b=2"}


def test_deep_pages_and_shared_headings(spark):
    # made-up pages
    deep = "<div>" * 3000 + "<p>far down {0}</p><nav>menu</nav>" + "</div>" * 3000 + "<p>after {0}</p>"
    assert texts_of(spark, [deep.format(i) for i in range(3)]) == [f"far down {i}\nafter {i}" for i in range(3)]
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Some {0}</p><h2>Method</h2><p>Cook {0}</p></article>"
    for n in (3, 6):
        assert texts_of(spark, [recipe.format(i) for i in range(n)]) == [
            f"Dish {i}\nIngredients\nSome {i}\nMethod\nCook {i}" for i in range(n)]
