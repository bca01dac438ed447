"""Worked examples with known answers: scalars, JSON payloads, HTML, pairing
and the weekly correlation of a small hand-made series.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendcorr.functions import (extract_dates, keyword_flag, remove_emoji, round_coefficient,
                                 strip_text, week_start)
from trendcorr.operators import crawl as cr
from trendcorr.operators import feeds as fd
from trendcorr.operators.cases import case_series
from trendcorr.operators.reviews import valid_reviews
from trendcorr.plans.weekly import weekly_correlation
from trendcorr.sources.html import select_text

D = dt.date


def one(spark, value, expr, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_text(spark):
    assert one(spark, "\ta \n", strip_text) == "a"
    assert one(spark, "　 x y  ", strip_text) == "x y"
    assert one(spark, None, strip_text) is None


def test_remove_emoji(spark):
    assert one(spark, "no scent \U0001F621", remove_emoji) == "no scent "
    assert one(spark, "\U0001F922 bad", remove_emoji) == "\U0001F922 bad"
    assert one(spark, "café", remove_emoji) == "café"
    assert one(spark, "香りがない", remove_emoji) == ""
    assert one(spark, "❤️", remove_emoji) == ""
    assert one(spark, "a‍b", remove_emoji) == "a‍b"


def test_keyword_flag(spark):
    assert one(spark, "ſcent is gone", keyword_flag) is True
    assert one(spark, "crescent moon", keyword_flag) is True
    assert one(spark, "SMELLS FINE", keyword_flag) is True
    assert one(spark, "wick too short", keyword_flag) is False
    assert one(spark, None, keyword_flag) is None
    df = spark.createDataFrame([("a melted jar", "melt|melted"), ("a.b", "x.y|z"),
                                ("xqy", "x.y")], "t string, k string")
    got = [r["f"] for r in df.select(keyword_flag("t", F.col("k")).alias("f")).collect()]
    assert got == [True, False, False]


def test_week_start(spark):
    got = [one(spark, d, week_start, "date") for d in (D(2020, 1, 5), D(2020, 1, 6), D(2020, 1, 12))]
    assert got == [D(2019, 12, 30), D(2020, 1, 6), D(2020, 1, 6)]


def test_round_coefficient(spark):
    assert one(spark, 0.0625, lambda c: round_coefficient(c, 3), "double") == 0.062
    assert one(spark, None, lambda c: round_coefficient(c, 3), "double") is None


def test_extract_dates(spark):
    assert one(spark, "on March 3, 2021, edited May 5, 2021", extract_dates) == \
        [D(2021, 3, 3), D(2021, 5, 5)]
    assert one(spark, "on February 30, 2022", extract_dates) == []
    assert one(spark, "nothing", extract_dates) == []
    assert one(spark, "Reviewed on 2022-02-14", extract_dates) == [D(2022, 2, 14)]


def _feeds(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "A", dt.datetime(2020, 2, 1, i), 200, b) for i, b in enumerate(rows)],
        "feed_id long, area_code string, fetched_at timestamp, http_status int, body string")


def test_case_payloads(spark):
    good = '{"All":{"country":"X","dates":{"2020-01-06":10,"2020-01-03":5,"2020-01-01":0}}}'
    feeds = _feeds(spark, [good, '{"x":1}', good[:30], '{"All":{"dates":[1]}}', None])
    rows = sorted((r["obs_date"], r["number_of_cases"])
                  for r in fd.ingest_cases(feeds).collect())
    assert rows == [(D(2020, 1, 3), 5), (D(2020, 1, 6), 10)]
    reasons = {r["feed_id"]: r["reason"] for r in fd.feed_quarantine(feeds).collect()}
    assert reasons == {2: "no_all", 3: "bad_json", 4: "no_dates", 5: "null_body"}
    with pytest.raises(Exception):
        fd.json_member(feeds, strict=True).collect()


def test_select_text():
    sel = [("div", "r x")]
    assert select_text('<div class="r x">a <b>&amp;</b><div>b</div> c</div>', sel) == [["a &b c"]]
    assert select_text('<div class="x r">a</div>', sel) == [[]]
    assert select_text('<div class="r x">a</div><div class="r x">b</div>', sel) == [["a", "b"]]
    assert select_text('<div class="r x">open <i>end', sel) == [["open end"]]
    assert select_text('<script>var s="<div class=\\"r x\\">no</div>";</script>', sel) == [[]]


def _page(dates, blocks):
    decoys = "".join(f'<span class="a-size-base a-color-secondary review-date">Reviewed on '
                     f'{d:%B} {d.day}, {d.year}</span>' for d in (D(2019, 1, 1), D(2019, 1, 2)))
    spans = "".join(f'<span class="a-size-base a-color-secondary review-date">Reviewed on '
                    f'{d:%B} {d.day}, {d.year}</span>' for d in dates)
    divs = "".join(f'<div class="a-row a-spacing-small review-data"><span>{b}</span></div>'
                   for b in blocks)
    return f"<html><body>{decoys}{spans}{divs}</body></html>"


def _pages(spark, pages):
    rows = [(i + 1, 7, 70, n, f"u{n}", dt.datetime(2022, 3, 20, 0, n), 200, html)
            for i, (n, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, product_id long, crawl_id long, "
                                       "page_no int, url string, fetched_at timestamp, "
                                       "http_status int, html string")


def test_pairing_single_page(spark):
    page = _page([D(2022, 3, 10), D(2022, 3, 11), D(2022, 3, 12)],
                 ["\nA\n", "\nThe media could not be loaded.\n", "\nB\n"])
    parts = cr.page_parts(_pages(spark, [(1, page)]))
    pairs = cr.pair_by_position(cr.trim_surplus_dates(parts))
    got = sorted((r["position"], r["date"], r["review"]) for r in pairs.collect())
    assert got == [(1, D(2022, 3, 10), "A"), (2, D(2022, 3, 11), "B")]


def test_pairing_across_pages(spark):
    pages = _pages(spark, [
        (1, _page([D(2022, 3, 12), D(2022, 3, 11)], ["\na1\na2\n", "\nb\n"])),
        (2, _page([D(2022, 3, 9), D(2022, 3, 8), D(2022, 3, 7)], ["\nc\n"])),
        (3, _page([D(2022, 3, 5), D(2022, 3, 1)], ["\nd\n", "\ne\n"])),
    ])
    parts = cr.page_parts(pages)
    trimmed = cr.trim_surplus_dates(parts)
    kept = sorted((r["page_no"], r["kept"], r["kept_before"]) for r in trimmed.collect())
    assert kept == [(1, 2, 0), (2, 2, 2), (3, 2, 4)]
    pairs = sorted((r["position"], r["date"], r["review"])
                   for r in cr.pair_by_position(trimmed).collect())
    assert [(d, t) for _, d, t in pairs] == [
        (D(2022, 3, 12), "a1"), (D(2022, 3, 11), "a2"), (D(2022, 3, 9), "b"),
        (D(2022, 3, 8), "c"), (D(2022, 3, 5), "d"), (D(2022, 3, 1), "e")]
    for mark, pages_kept in (("2022-03-07", [1, 2]), ("2022-03-05", [1, 2, 3])):
        assert sorted(r["page_no"] for r in cr.pages_until_mark(parts, mark).collect()) == pages_kept
        marks = spark.createDataFrame([(7, D.fromisoformat(mark))], "product_id long, mark date")
        rows = sorted((r["date"], r["review"])
                      for r in cr.crawl_reviews_after_mark(parts, marks).collect())
        assert rows == sorted([(D(2022, 3, 12), "a1"), (D(2022, 3, 11), "a2"),
                               (D(2022, 3, 9), "b"), (D(2022, 3, 8), "c")])


def _weekly_example(spark, pattern="scent|smell|fragrance"):
    cases = [("2020-01-01", 0), ("2020-01-03", 5), ("2020-01-06", 10), ("2020-01-12", 30),
             ("2020-01-13", 70), ("2020-01-19", 90), ("2020-01-20", 85), ("2020-01-26", 185),
             ("2020-02-03", 305), ("2020-02-10", 345)]
    texts = [("2020-01-01", "no scent"), ("2020-01-06", "No SCENT at all"),
             ("2020-01-06", "Arrived broken"), ("2020-01-13", "Barely any smell"),
             ("2020-01-13", "unscented, basically"), ("2020-01-19", "weak fragrance, no smell"),
             ("2020-01-20", "Wick too short"), ("2020-01-20", None),
             ("2020-01-26", "Smells fine, jar cracked"), ("2020-01-26", "crescent-shaped chip"),
             ("2020-01-28", "no smell")] + [("2020-02-03", "no scent")] * 4 + \
        [("2020-02-10", "")]
    loaded = dt.datetime(2020, 3, 1)
    reports = spark.createDataFrame([("A", d, n, loaded) for d, n in cases],
                                    "area_code string, obs_date string, number_of_cases long, "
                                    "loaded_at timestamp")
    reviews = spark.createDataFrame([(i + 1, 1, d, t, 1, loaded) for i, (d, t) in enumerate(texts)],
                                    "review_id long, product_id long, review_date string, "
                                    "review string, stars int, loaded_at timestamp")
    trackers = spark.createDataFrame(
        [(1, 1, "A", pattern, D(2020, 1, 1), True, loaded)],
        "tracker_id long, product_id long, area_code string, keywords string, start_date date, "
        "active boolean, created_at timestamp")
    return weekly_correlation(trackers, valid_reviews(reviews), case_series(reports))


def test_weekly_correlation_example(spark):
    rows = [(r["week"], r["num_no_scent_reviews"], r["number_of_covid_cases_weekly"],
             None if r["correlation_coeff"] is None else round(r["correlation_coeff"], 6))
            for r in _weekly_example(spark).orderBy("week").collect()]
    assert rows == [(D(2020, 1, 6), 1, 25, None), (D(2020, 1, 13), 3, 60, None),
                    (D(2020, 1, 20), 2, 95, 1.0), (D(2020, 1, 27), 0, 0, 0.5),
                    (D(2020, 2, 3), 4, 120, 0.778971), (D(2020, 2, 10), 0, 40, 0.885256)]


def test_constant_series_gives_null(spark):
    rows = _weekly_example(spark, "nothing-matches").collect()
    assert len(rows) == 6 and all(r["correlation_coeff"] is None for r in rows)
