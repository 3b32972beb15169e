"""Links that the markup of a page declares, on pages made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from matchform.llm import language_id, url_filter

PAGE = "http://a.org/x/y.html?q=1"


@pytest.mark.parametrize("html, expected", [
    ('<link rel="canonical" href="http://b.org/p">', "http://b.org/p"),
    ('<LINK HREF="http://b.org/p?a=1&amp;b=2" REL="canonical"/>', "http://b.org/p?a=1&b=2"),
    ("<link data-href='no' title='a > b' href='http://b.org/p' rel='shortlink canonical'>", "http://b.org/p"),
    ("<link rel=canonical href=/p>", "http://a.org/p"),
    ('<link rel="canonical" href="../p">', "http://a.org/p"),
    ('<link rel="canonical" href="//b.org/p">', "http://b.org/p"),
    ('<base href="/z/"><link rel="canonical" href="p">', "http://a.org/z/p"),
    ('<meta content="0; URL=p" http-equiv="Refresh">', "http://a.org/x/p"),
    ("""<meta http-equiv=refresh content="5;url='http://b.org/p'">""", "http://b.org/p"),
    ('<!-- <link rel="canonical" href="/p"> --><link rel="stylesheet" href="/canonical">', None),
    ('<link rel="canonical" href="//[b/p"><link rel="canonical">', None),
])
def test_declared_links_in_every_form(html, expected):
    assert url_filter.declared_links(PAGE, html) == ([expected] if expected else [])


def test_a_block_reaches_the_page_that_names_a_blocked_address(spark):
    html = "<html><link href='//blocked.net/p' rel='canonical'></html>"
    pages = spark.createDataFrame([(1, PAGE, html), (2, "http://c.org/", "<p>refresh"), (3, None, html), (4, "http://d.org/", None)],
                                  "page_id long, url string, html string")
    verdicts = url_filter.url_verdicts(pages, url_filter.page_links(pages)).collect()
    assert {r["page_id"]: r["verdict"] for r in verdicts} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


@pytest.mark.parametrize("piece", ["<!-- ", "<link ", "<link a='", "<script>", "<html ", "< ", "<meta a=\"'> "])
def test_pages_that_never_close_a_tag_take_little_time(piece):
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    url_filter.declared_links(PAGE, page)
    language_id.visible_text(page)
    assert time.process_time() - began < 5


@pytest.mark.parametrize("page, text", [
    ("a<b>c</b>d", "a c d"), ("a<script x>b<i></SCRIPT >c", "a c"), ("a<!-- b > c -->d", "a d"), ("a<!-- b > c", "a  c"),
    ("a < b", "a < b"), ("<nav>b", " b"), ("<navy>b</nav>c", " b c"), (None, ""), ("x &amp; y", "x & y")])
def test_visible_text(page, text):
    assert language_id.visible_text(page) == text


def test_only_tracking_parameters_make_no_other_page(spark):
    urls = ["http://www.a.org/p/?id=1&utm_source=x", "https://a.org/p?id=1#top", "http://a.org/p?id=2", "http://a.org/p.html?gclid=3", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filter.canonical_address(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["a.org/p?id=1", "a.org/p?id=1", "a.org/p?id=2", "a.org/p", ""]


def test_a_page_does_not_count_as_evidence_for_itself(spark):
    model = language_id.TextModel({"de": {"u": 1}, "en": {"u": 1}})
    pages = spark.createDataFrame([(1, "http://a.de/", "<html lang=de>")], "page_id long, url string, html string")
    row = language_id.page_languages(pages, model).first()
    assert row["probability"] == pytest.approx(0.5) and row["declared"] == "de"
