"""Properties that must hold for any input: order and partitioning do not
matter, deltas add up, weekly sums keep totals, r stays in [-1, 1] and is
symmetric, and a keyed run equals separate runs.

Series are generated by Hypothesis; they are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendcorr.functions.stats import pearson
from trendcorr.operators.cases import case_series, cumulative_to_daily, weekly_new_cases
from trendcorr.operators.reviews import valid_reviews
from trendcorr.plans.weekly import weekly_correlation

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
pairs = st.lists(st.tuples(st.integers(-50, 50), st.integers(-5000, 5000)), min_size=0,
                 max_size=30)


@SETTINGS
@given(pairs)
def test_pearson_matches_numpy_and_is_symmetric(spark, xy):
    df = spark.createDataFrame(xy or [(None, None)], "x long, y long")
    row = df.agg(pearson("x", "y").alias("r"), pearson("y", "x").alias("s")).first()
    x = np.array([a for a, _ in xy], dtype=float)
    y = np.array([b for _, b in xy], dtype=float)
    if len(xy) < 2 or x.std() == 0 or y.std() == 0:
        assert row["r"] is None and row["s"] is None
    else:
        expected = float(np.corrcoef(x, y)[0, 1])
        assert abs(row["r"] - expected) < 1e-9
        assert row["r"] == row["s"]
        assert -1.0 <= row["r"] <= 1.0


series = st.lists(st.tuples(st.integers(0, 120), st.integers(0, 10_000)), min_size=1,
                  max_size=40, unique_by=lambda t: t[0])


def _reports(spark, rows, area="A"):
    start = dt.date(2020, 1, 2)
    data = [(area, (start + dt.timedelta(days=d)).isoformat(), v, dt.datetime(2020, 6, 1))
            for d, v in rows]
    return spark.createDataFrame(data, "area_code string, obs_date string, "
                                       "number_of_cases long, loaded_at timestamp")


@SETTINGS
@given(series)
def test_deltas_add_up_and_order_does_not_matter(spark, rows):
    reports = _reports(spark, rows)
    daily = cumulative_to_daily(case_series(reports))
    shuffled = cumulative_to_daily(case_series(reports.repartition(5).orderBy(F.rand(7))))
    assert sorted(daily.collect()) == sorted(shuffled.collect())
    ordered = sorted(rows)
    total = daily.agg(F.sum("new_cases")).first()[0]
    assert total == ordered[-1][1] - ordered[0][1]
    weekly_total = weekly_new_cases(case_series(reports)).agg(F.sum("new_cases")).first()[0]
    assert weekly_total == total


@SETTINGS
@given(series, series)
def test_keyed_run_equals_separate_runs(spark, rows_a, rows_b):
    reports = _reports(spark, rows_a, "A").unionByName(_reports(spark, rows_b, "B"))
    reviews = spark.createDataFrame(
        [(i, 1 + i % 2, (dt.date(2020, 1, 2) + dt.timedelta(days=i % 90)).isoformat(),
          "no scent" if i % 3 else "fine", 1, dt.datetime(2020, 6, 1)) for i in range(60)],
        "review_id long, product_id long, review_date string, review string, stars int, "
        "loaded_at timestamp")
    trackers = spark.createDataFrame(
        [(1, 1, "A", "scent", dt.date(2020, 1, 1), True, dt.datetime(2020, 1, 1)),
         (2, 2, "B", "scent|fine", dt.date(2020, 1, 10), True, dt.datetime(2020, 1, 1))],
        "tracker_id long, product_id long, area_code string, keywords string, "
        "start_date date, active boolean, created_at timestamp")
    valid, cases = valid_reviews(reviews), case_series(reports)
    both = sorted(weekly_correlation(trackers, valid, cases).collect())
    alone = sorted(weekly_correlation(trackers.where("tracker_id = 1"), valid, cases).collect() +
                   weekly_correlation(trackers.where("tracker_id = 2"), valid, cases).collect())
    assert both == alone
    assert all(r["correlation_coeff"] is None or -1 <= r["correlation_coeff"] <= 1 for r in both)
