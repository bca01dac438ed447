"""Inputs at the edge of what the parsers accept; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendcorr.functions.payload import parse_case_payload
from trendcorr.functions.text import keyword_flag
from trendcorr.operators.crawl import crawl_marks
from trendcorr.sources.html import select_text


@pytest.mark.parametrize("body, reason, dates", [
    ('{"All":{"dates":{"a":1,"b":"2","c":null,"d":1.5}}}', None, {"a": 1, "b": None, "c": None, "d": None}),
    ('{"All":{"dates":{}}}', None, {}),
    ('{"All":{"dates":{"a":1}}} junk', "bad_json", None),
    ('{"All":{"dates":{"a":1}}}}', "bad_json", None),
    ('{"All":{"dates":{"a":1}}', "bad_json", None),
    ('{"a":1},{"b":2}', "bad_json", None),
    ("", "bad_json", None),
    ('{"All":"{}"}', "no_all", None),
    ("[1,2]", "no_all", None),
    ('"x"', "no_all", None),
    ('{"All":{"dates":[1]}}', "no_dates", None),
])
def test_case_bodies(spark, body, reason, dates):
    row = spark.createDataFrame([(body,)], "body string").select(parse_case_payload(F.col("body")).alias("p")).first()
    assert (row.p.reason, row.p.dates) == (reason, dates)


def test_keywords_use_simple_case_folding(spark):
    texts = ["wick", "WICK", "WİCK", "wıck", "ſcent", "none"]
    rows = spark.createDataFrame([(t, "wick|scent") for t in texts], "t string, k string") \
        .select(keyword_flag("t", "wick|scent"), keyword_flag("t", F.col("k"))).collect()
    assert [tuple(r) for r in rows] == [(x, x) for x in (True, True, False, False, True, False)]


def test_cut_pages_hold_no_markup_as_text():
    want = [("div", "a")]
    assert select_text('<div class="a">one<span data-hook="rev', want) == [["one"]]
    assert select_text('<div class="a">one</di', want) == [["one"]]
    assert select_text('<div class="a">1 < 2', want) == [["1 < 2"]]
    assert select_text('<div class="a">one<script>let x = "<b>";', want) == [["one"]]
    assert select_text('<div class="a">one<script>let x;</script> two<style>p {}</style></div>', want) == [["one two"]]


def test_crawl_walk_takes_any_calendar_date(spark):
    far = dt.date(9999, 3, 12)
    parts = spark.createDataFrame([(1, 10, 1, far, dt.datetime(2021, 1, 1)), (1, 11, 1, None, dt.datetime(2021, 2, 1))],
                                  "product_id long, crawl_id long, page_no int, last date, fetched_at timestamp")
    pairs = spark.createDataFrame([(10, 1, far)], "crawl_id long, date_page_no int, date date")
    marks = {r.crawl_id: r.mark for r in crawl_marks(parts, pairs).collect()}
    assert marks == {10: dt.date(2020, 1, 1), 11: far}
