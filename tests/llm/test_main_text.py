"""Parsing of odd pages, and which repeated elements are template; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from claimweave.llm.main_text import extract, parse_page


@pytest.mark.parametrize("page, blocks", [
    ('<div style="overflow:hidden">kept</div>', ["kept"]),
    ('<p data-id="menu">kept</p><p hidden>gone</p><p id="menu">gone</p>', ["kept"]),
    ("<p title=don't>kept</p>", ["kept"]),
    ("<p title = 'a > b' class=\"x\">kept</p>", ["kept"]),
    ("a < b <b>bold</b>", ["a < b bold"]),
    ('kept<p title="never closed>gone', ["kept"]),
    ("", []),
])
def test_attributes_are_read_by_name(page, blocks):
    assert parse_page(page)[0] == blocks


@pytest.mark.parametrize("part", ["<a '", '<a b="', "<div>x", "<article>x", "</b>x<div>", "<p><blockquote>x", "<a = "])
def test_long_and_deep_pages_take_linear_time(part):
    """Half a second here; each of these takes minutes if a tag costs time in proportion to the page."""
    start = time.process_time()
    parse_page(part * 40_000)
    assert time.process_time() - start < 10


def test_elements_know_their_blocks():
    blocks, elements = parse_page("<div><p>one</p><nav>menu</nav><section><p>two</p><p>three</p></section></div>")
    assert blocks == ["one", "two", "three"]
    assert [(first, last) for _, first, last in elements] == [(0, 2), (0, 0), (1, 2), (1, 1), (2, 2)]


def test_articles_may_quote_a_paragraph(spark):
    """Twelve of forty articles share a paragraph and a heading; twelve others share a boxed notice."""
    quote = "<h2>What the committee said about it</h2><p>We met on Monday and agreed on nothing at all.</p>"
    box = "<div><p>Read our other stories about the committee here.</p></div>"
    pages = [(i, "http://news.example/%d" % i, f"<article><p>Story number {i} begins like this one.</p>"
              f"{quote if i < 12 else ''}{box if i >= 28 else ''}<p>It ends {i} days later.</p></article>") for i in range(40)]
    found = {r.page_id: r.text for r in extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(40):
        middle = ["What the committee said about it", "We met on Monday and agreed on nothing at all."] if i < 12 else []
        assert found[i].split("\n") == [f"Story number {i} begins like this one.", *middle, f"It ends {i} days later."]


def test_no_pages(spark):
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
