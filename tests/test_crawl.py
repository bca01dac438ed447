"""Crawl queries against a direct page-by-page walk written in plain Python.

The walk follows the crawler's own loop: per page, append the kept lines and
the found dates, drop dates from the end while they outnumber the lines, and
stop after the first page whose last date is on or before the mark.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from support import folder, normalized_rows, spark_rows
from trendcorr.functions.dates import MONTHS
from trendcorr.functions.text import EMOJI_RANGES, PLACEHOLDER, WHITESPACE
from trendcorr.operators.crawl import pages_due
from trendcorr.plans import crawl_queries as crq
from trendcorr.plans import jobs
from trendcorr.sources.html import REVIEW_SELECTORS, select_text

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(folder(f))]
MARK = dt.date(2020, 1, 1)
_DATE_RE = re.compile("(?:" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}")
_EMOJI_RE = re.compile("[" + "".join(f"\\U{int(lo, 16):08x}-\\U{int(hi, 16):08x}"
                                     for lo, hi in EMOJI_RANGES) + "]")


def find_dates(text: str) -> list[dt.date]:
    out = []
    for m in _DATE_RE.finditer(text):
        s = m.group(0)
        for fmt in ("%B %d, %Y", "%Y-%m-%d"):
            try:
                out.append(dt.datetime.strptime(s, fmt).date())
                break
            except ValueError:
                continue
    return out


def page_view(html, usable=True):
    if html is None or not usable:
        return {"has": False, "texts": [], "dates": [], "lines": [], "kept": [], "rdates": [],
                "found": []}
    texts, dates = select_text(html, [REVIEW_SELECTORS["texts"], REVIEW_SELECTORS["dates"]])
    lines = "".join(texts).split("\n")
    kept = [x.strip(WHITESPACE) for x in lines
            if x.strip(WHITESPACE) not in ("", PLACEHOLDER)]
    rdates = dates[2:]
    found = [d for s in rdates for d in find_dates(s)]
    return {"has": True, "texts": texts, "dates": dates, "lines": lines, "kept": kept,
            "rdates": rdates, "found": found}


def load_pages(root):
    df = pq.read_table(os.path.join(root, "review_pages.parquet")).to_pandas()
    df["crawl_start"] = df.groupby("crawl_id")["fetched_at"].transform("min")
    return df.sort_values(["product_id", "crawl_start", "crawl_id", "page_no"])


def walk(pages, mark, usable_only_200=False):
    """Per crawl of the given pages: (kept pages, trimmed counts, pairs)."""
    views = {}
    for r in pages.itertuples():
        ok = r.html is not None and (not usable_only_200 or r.http_status == 200)
        views[r.page_id] = page_view(r.html, ok)
    return views


def crawl_pairs(pg_rows, views, mark=None):
    """The crawler loop over one crawl; returns pairs with page of each date,
    and per-page (kept, kept_before), and the stop page."""
    revs, dates, date_pages = [], [], []
    trims = {}
    stop = None
    for r in pg_rows:
        v = views[r.page_id]
        before = len(dates)
        revs.extend(v["kept"])
        dates.extend(v["found"])
        date_pages.extend([r.page_no] * len(v["found"]))
        while len(revs) < len(dates):
            dates.pop()
            date_pages.pop()
        trims[r.page_id] = (len(dates) - before, before)
        if mark is not None and v["found"] and v["found"][-1] <= mark and stop is None:
            stop = r.page_no
            break
    pairs = [(i + 1, d, t, p) for i, (d, t, p) in enumerate(zip(dates, revs, date_pages))]
    return pairs, trims, stop


@pytest.fixture(scope="module", params=FOLDERS)
def crawled(request):
    root = folder(request.param)
    return root, load_pages(root)


def _cmp(df, expected, columns):
    cols, rows = spark_rows(df)
    assert cols == columns
    exp = normalized_rows([dict(zip(columns, e)) for e in expected], columns)
    assert rows == exp, (len(rows), len(exp), sorted(set(rows) ^ set(exp))[:5])


def test_page_level(spark, crawled):
    root, pages = crawled
    views = walk(pages, MARK)
    have = pages[pages["html"].notna()]
    _cmp(crq.split_lines(spark, root), [(r.page_id, views[r.page_id]["lines"])
                                        for r in have.itertuples()], ["page_id", "lines"])
    _cmp(crq.skip_leading_dates(spark, root),
         [(r.page_id, views[r.page_id]["rdates"]) for r in have.itertuples()],
         ["page_id", "review_dates"])
    _cmp(crq.extract_dates(spark, root),
         [(r.page_id, i + 1, find_dates(s)) for r in have.itertuples()
          for i, s in enumerate(views[r.page_id]["rdates"])],
         ["page_id", "position", "found"])


def test_trim_and_pair(spark, crawled):
    root, pages = crawled
    views = walk(pages, MARK)
    trims, pairs, kept_pages = [], [], []
    for crawl_id, g in pages.groupby("crawl_id"):
        rows = list(g.sort_values("page_no").itertuples())
        p, t, _ = crawl_pairs(rows, views)
        trims += [(pid, crawl_id, k, b) for pid, (k, b) in t.items()]
        pairs += [(crawl_id, pos, d, txt) for pos, d, txt, _ in p]
        _, _, stop = crawl_pairs(rows, views, MARK)
        kept_pages += [(crawl_id, r.page_id, r.page_no) for r in rows
                       if stop is None or r.page_no <= stop]
    _cmp(crq.trim_surplus_dates(spark, root), trims, ["page_id", "crawl_id", "kept", "kept_before"])
    _cmp(crq.pair_by_position(spark, root), pairs, ["crawl_id", "position", "date", "review"])
    _cmp(crq.pages_until_mark(spark, root), kept_pages, ["crawl_id", "page_id", "page_no"])


def test_crawl_summary(spark, crawled):
    root, pages = crawled
    views = walk(pages, MARK)
    out = []
    for (crawl_id, product_id), g in pages.groupby(["crawl_id", "product_id"]):
        found = [d for r in g.itertuples() for d in views[r.page_id]["found"]]
        failed = sum(1 for r in g.itertuples()
                     if pd.isna(r.http_status) or r.http_status != 200 or r.html is None)
        out.append((crawl_id, product_id, len(g), failed,
                    sum(len(views[r.page_id]["kept"]) for r in g.itertuples()), len(found),
                    max(found) if found else None, min(found) if found else None))
    _cmp(crq.crawl_summary(spark, root), out,
         ["crawl_id", "product_id", "pages", "failed", "lines", "dates", "newest", "oldest"])


def _walk_products(pages, views, clean):
    out = []
    for product_id, g in pages.groupby("product_id"):
        mark = MARK
        for crawl_id, c in g.groupby("crawl_id", sort=False):
            rows = list(c.sort_values("page_no").itertuples())
            p, _, stop = crawl_pairs(rows, views, mark)
            kept = [(pos, d, t) for pos, d, t, _ in p if d > mark]
            out += [(crawl_id, product_id, pos, d, clean(t)) for pos, d, t in kept]
            if kept:
                mark = max(mark, max(d for _, d, _ in kept))
    return out


def test_crawl_reviews_after_mark(spark, crawled):
    root, pages = crawled
    views = walk(pages, MARK)
    expected = _walk_products(pages, views, lambda t: t)
    _cmp(crq.crawl_reviews_after_mark(spark, root), expected,
         ["crawl_id", "product_id", "position", "date", "review"])


def test_ingest_reviews(spark, crawled):
    root, pages = crawled
    views = walk(pages, MARK, usable_only_200=True)
    expected = _walk_products(pages, views, lambda t: _EMOJI_RE.sub("", t))
    _cmp(crq.ingest_reviews(spark, root), expected,
         ["crawl_id", "product_id", "position", "date", "review"])


def test_weekly_job_from_raw_composes_the_ingested_tables(spark, crawled):
    from trendcorr.operators.feeds import feed_case_series
    from trendcorr.plans.weekly import weekly_correlation
    from trendcorr.sources.tables import Inputs
    root, pages = crawled
    src = Inputs(spark, root)
    rows = crq.ingest_reviews(spark, root).select("product_id", "date", "review")
    expected = weekly_correlation(src.trackers, rows, feed_case_series(src.case_feeds))
    got = crq.weekly_job_from_raw(spark, root)
    cols = ["tracker_id", "week", "num_no_scent_reviews", "number_of_covid_cases_weekly",
            "correlation_coeff"]
    assert spark_rows(got.select(cols)) == spark_rows(expected.select(cols))
    assert got.count() > 0


def plain_reviews(pages):
    """Reviews cut out of well-formed pages with a pattern, latest page last."""
    latest = {}
    for r in sorted((r for r in pages.itertuples() if r.html is not None), key=lambda r: (r.fetched_at, r.page_id)):
        seen = set()
        for part in re.split('(?=<div id="[^"]+" data-hook="review")', r.html)[1:]:
            review = re.match('<div id="([^"]+)"', part).group(1)
            depth = [1 if m.group(0) == "<div" else -1 for m in re.finditer("<div|</div>", part)]
            if review in seen or 0 not in list(itertools.accumulate(depth)):
                continue
            seen.add(review)
            texts, dates = select_text(part, REVIEW_SELECTORS.values())
            found = [d for s in dates for d in find_dates(s)]
            latest[r.product_id, review] = (found[0] if found else None, texts[0] if texts else None)
    return [(*key, day, _EMOJI_RE.sub("", text.strip(WHITESPACE))) for key, (day, text) in latest.items()
            if day and day > MARK and text is not None and text.strip(WHITESPACE) not in ("", PLACEHOLDER)]


def test_crawled_review_table(spark, crawled):
    root, pages = crawled
    _cmp(crq.crawled_review_table(spark, root), plain_reviews(pages), ["product_id", "review_id", "date", "review"])


def _review(number, day, text, end="</div>"):
    """A review element as a listing page has it, made up for the test."""
    data = "" if text is None else f'<div class="a-row a-spacing-small review-data"><b>{text}</b></div>'
    return (f'<div id="{number}" data-hook="review"><span class="a-size-base a-color-secondary review-date">'
            f"Reviewed on {day}</span>{data}{end}")


def test_crawled_reviews_are_added_once(spark):
    """The latest page counts, even if it emptied a review; a later crawl adds only reviews that are new."""
    late, early = "March 3, 2021", "March 1, 2021"
    pages = [(1, 1, _review("a", early, "old") + _review("b", early, "gone") + _review("a", late, "twice")),
             (2, 2, _review("a", late, "new\nlines") + _review("b", early, None) + _review("c", "no day", "x") + _review("", late, "x")),
             (3, 2, "<script>" + _review("s", late, "x") + "</script><p>May 1, 2021" + _review("d", late, "cut", "")),
             (4, 3, _review("a", late, "changed") + _review("e", early, "late find") + _review("o", "January 1, 2020", "x"))]
    frame = spark.createDataFrame([(7, p, dt.datetime(2021, 4, day), html) for p, day, html in pages],
                                  "product_id long, page_id long, fetched_at timestamp, html string")
    table = jobs.new_job_database(spark, "crawl_test").crawled_reviews
    assert [jobs.append_crawled_reviews(frame.where(f"page_id <= {n}"), table) for n in (3, 3, 4)] == [1, 0, 1]
    assert sorted(map(tuple, spark.table(table).collect())) == [
        (7, "a", dt.date(2021, 3, 3), "new\nlines"), (7, "e", dt.date(2021, 3, 1), "late find")]


def test_a_run_on_a_past_day_reads_no_page(spark):
    """Neither before the default mark, nor for a product whose stored mark has reached the day."""
    pages = spark.createDataFrame([(1, 1), (2, 2)], "page_id long, product_id long")
    marks = spark.createDataFrame([(1, dt.date(2021, 5, 1))], "product_id long, mark date")
    read = {day: {r.product_id for r in pages_due(pages, marks, day).collect()}
            for day in (MARK, dt.date(2021, 5, 1), dt.date(2021, 5, 2))}
    assert list(read.values()) == [set(), {2}, {1, 2}]
