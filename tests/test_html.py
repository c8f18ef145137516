"""HTML field extraction: selector and tree rules on made-up snippets, and the shared table of
raw web pages against regular expressions over their markup."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from shelfwise.sources.html import Field, extract_fields, extract_html

SNIPPET = (
    '<html><head><script>var s = "</p><div class=\\"x\\">";</script></head><body>'
    '<div class="Grid-sc-1 a"><p>one<p>two &amp; three<br>four</div>'
    '<ul class="list"><li><a href="/a" id="pd-variant-9">A</a><li><a>B</a></ul>'
    '<span data-k="xval">  </span><span data-k="y">why</span>'
    '<div id="box"><b>in</b><i>side</i></div>'
    "<table><tr><td>k<td>v<tr><td>only</table>"
    "</body></html>"
)


@pytest.mark.parametrize(
    "field,expected",
    [
        (Field("t", "div[class^=Grid-sc] p", "each_text"), ["one", "two & three"]),
        (Field("t", "div[class*='rid-s'] > p", "texts"), ["one", "two & three", "four"]),
        (Field("t", "ul.list li", "count"), 2),
        (Field("t", "li a", "each_attr:href"), ["/a", None]),
        (Field("t", 'a[id^="pd-variant-"]', "attr:id"), "pd-variant-9"),
        (Field("t", "span[data-k$=val]", "text"), "  "),
        (Field("t", "span[data-k]", "each_text"), ["  ", "why"]),
        (Field("t", "#box", "texts"), ["in", "side"]),
        (Field("t", "div#box > i", "text"), "side"),
        (Field("t", "table tr", "nested", (Field("cells", "td", "each_text"),)), [{"cells": ["k", "v"]}, {"cells": ["only"]}]),
        (Field("t", "div.x", "count"), 0),  # markup inside a script string is text, not elements
        (Field("t", "p.missing", "text"), None),
    ],
)
def test_selectors_and_tree_rules(field, expected):
    assert extract_fields(SNIPPET, (field,))["t"] == expected


def test_messy_pages_match_markup(spark, sf001):
    spec = (Field("title", "title", "text"), Field("nav", "nav a", "each_attr:href"), Field("h1", "article h1", "text"))
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html")
    got = {r["page_id"]: r for r in extract_html(pages, spec, text_col="html", keep=["page_id"]).collect()}
    raw = pq.read_table(f"{sf001}/pages.parquet").to_pylist()
    assert len(got) == len(raw)
    for r in raw:
        text = r["html"]
        title = re.search(r"<title>(.*?)</title>", text, flags=re.S)
        nav = re.search(r"<nav>(.*?)</nav>", text, flags=re.S)
        h1 = re.search(r"<article>\s*<h1>([^<]*)<", text, flags=re.S)
        g = got[r["page_id"]]
        if title:
            assert g["title"] == html.unescape(title.group(1)), r["page_id"]
        if nav:
            assert g["nav"] == re.findall(r'<a href="([^"]*)"', nav.group(1)), r["page_id"]
        if h1:
            assert g["h1"] == html.unescape(h1.group(1)), r["page_id"]


def test_unknown_declarations_are_comments():
    from shelfwise.sources.html import parse_html, texts_under

    assert texts_under(parse_html("<p>a</p><![foo><p>b</p><![if x]>c")) == ["a", "b", "c"]


def test_batches_are_read_a_few_pages_at_a_time():
    import pyarrow as pa

    from shelfwise.sources.html import PAGES_AT_ONCE, read_batches

    n = 3 * PAGES_AT_ONCE + 7
    pages = pa.RecordBatch.from_pydict({"id": list(range(n)), "text": [f"<p>{i}</p>" for i in range(n - 1)] + [None]})
    schema = pa.schema([("id", pa.int64()), ("p", pa.string())])
    parts = list(read_batches(iter([pages]), (Field("p", "p"),), "text", ["id"], schema))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE
    rows = [(r["id"], r["p"]) for part in parts for r in part.to_pylist()]
    assert rows == [(i, str(i)) for i in range(n - 1)] + [(n - 1, None)]


def test_page_trees_are_freed_at_once():
    import gc

    from shelfwise.sources.html import Node

    gc.collect()
    gc.disable()
    try:
        extract_fields(SNIPPET, (Field("t", "li a", "each_text"),))
        assert not [o for o in gc.get_objects() if isinstance(o, Node)]
    finally:
        gc.enable()


@pytest.mark.parametrize("text", [
    '<DIV Class="a" class="b">x</DIV>y', '<div class="a>b">x</div >y', "<div class='a'>x</div>y", '<div class="a&amp;b">x</div>y',
    '<div class="a"id="b">x</div>y', "<div class=a hidden>x</div>y", '<div class="a"/>x</div>y', '<script src="a"><p class="b">x</p></script>y',
    '<title class="a">x<b>z</title>y', '<div class="a\n">x</div x>y', '<div class="">x', '<div class="a',
])
def test_plain_tags_read_like_any_others(text, monkeypatch):
    from shelfwise.sources import html as source

    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])

    short = tree(source.parse_html(text))
    never = re.compile(r"(?!)")
    monkeypatch.setattr(source, "_PLAIN_START", never)
    monkeypatch.setattr(source, "_PLAIN_END", never)
    assert short == tree(source.parse_html(text))
