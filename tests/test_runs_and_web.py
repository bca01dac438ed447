"""Repeated weekly runs, page addresses and fetching with a fake transport."""

from __future__ import annotations

import os

from support import folder
from trendcorr.plans import tracker_queries as tq
from trendcorr.plans.crawl_queries import REVIEW_PAGE_TEMPLATE
from trendcorr.sources.tables import Inputs
from trendcorr.sources.web import fetch_urls, page_urls


def test_batch_restart_first_run_matches_full_history(spark):
    root = folder("sf0.001")
    runs = tq.tracker_series_batch_restart(spark, root).toPandas()
    full = tq.weekly_correlation(spark, root).toPandas()
    assert len(runs) > 0
    for tracker_id, g in runs.groupby("tracker_id"):
        first_run = g["run_date"].min()
        first = g[g["run_date"] == first_run].sort_values("week")
        ref = full[(full["tracker_id"] == tracker_id) &
                   (full["week"].isin(first["week"]))].sort_values("week")
        assert list(first["num_no_scent_reviews"]) == list(ref["num_no_scent_reviews"])
        assert list(first["number_of_covid_cases_weekly"]) == \
            list(ref["number_of_covid_cases_weekly"])
        later = g[g["run_date"] > first_run]
        single = later.groupby("run_date").filter(lambda x: len(x) == 1)
        assert single["correlation_coeff"].isna().all()
        assert g["week"].is_unique


def test_page_urls_and_fake_fetch(spark):
    root = folder("sf0.001")
    products = Inputs(spark, root).products
    urls = page_urls(products, REVIEW_PAGE_TEMPLATE, 3)
    assert urls.count() == 3 * products.count()

    # Made-up transport for the test: even pages answer 200 with a body built
    # from the address, odd pages answer 503.
    def fake(url, headers):
        page = int(url.rsplit("=", 1)[1])
        return (200, url[::-1], None) if page % 2 == 0 else (503, None, None)

    rows = fetch_urls(urls, transport=fake, partitions=3).collect()
    assert len(rows) == urls.count()
    for r in rows:
        if r["page_no"] % 2 == 0:
            assert r["status"] == 200 and r["body"] == r["url"][::-1]
        else:
            assert r["status"] == 503 and r["body"] is None
