"""Incremental jobs: split loads equal one full load, reruns change nothing.

The rows are made up for the tests (the worked weekly example).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import folder, plan_text
from trendcorr.plans import jobs
from trendcorr.plans.weekly import weekly_correlation
from trendcorr.operators.cases import case_series
from trendcorr.operators.reviews import valid_reviews
from trendcorr.sources.tables import Inputs

D = dt.date
CASES = [("2020-01-01", 0), ("2020-01-03", 5), ("2020-01-06", 10), ("2020-01-12", 30),
         ("2020-01-13", 70), ("2020-01-19", 90), ("2020-01-20", 85), ("2020-01-26", 185),
         ("2020-02-03", 305), ("2020-02-10", 345)]
TEXTS = [("2020-01-06", "No SCENT at all"), ("2020-01-06", "Arrived broken"),
         ("2020-01-13", "Barely any smell"), ("2020-01-13", "unscented, basically"),
         ("2020-01-19", "weak fragrance, no smell"), ("2020-01-20", "Wick too short"),
         ("2020-01-26", "Smells fine, jar cracked"), ("2020-01-26", "crescent-shaped chip"),
         ("2020-02-03", "no scent"), ("2020-02-03", "no scent"), ("2020-02-10", "no smell")]


def _inputs(spark):
    def loaded(day):
        return dt.datetime.fromisoformat(day) + dt.timedelta(days=1)
    reports = spark.createDataFrame([("A", d, n, loaded(d)) for d, n in CASES],
                                    "area_code string, obs_date string, number_of_cases long, "
                                    "loaded_at timestamp")
    reviews = spark.createDataFrame(
        [(i + 1, 1, d, t, 1, loaded(d)) for i, (d, t) in enumerate(TEXTS)],
        "review_id long, product_id long, review_date string, review string, stars int, "
        "loaded_at timestamp")
    trackers = spark.createDataFrame(
        [(1, 1, "A", "scent|smell|fragrance", D(2020, 1, 1), True, dt.datetime(2019, 12, 1))],
        "tracker_id long, product_id long, area_code string, keywords string, start_date date, "
        "active boolean, created_at timestamp")
    return trackers, reviews, reports


def _rows(df):
    return sorted(tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v)
                        for v in r) for r in df.collect())


def test_split_loads_equal_one_load_and_rerun_changes_nothing(spark):
    trackers, reviews, reports = _inputs(spark)
    cut = F.lit(dt.datetime(2020, 1, 27, 12))
    split = jobs.new_job_database(spark, "split")
    jobs.weekly_refresh_job(spark, trackers, reviews.where(F.col("loaded_at") < cut),
                            reports.where(F.col("loaded_at") < cut), split)
    after_two = _rows(jobs.weekly_refresh_job(spark, trackers, reviews, reports, split))
    whole = jobs.new_job_database(spark, "whole")
    one = _rows(jobs.weekly_refresh_job(spark, trackers, reviews, reports, whole))
    assert after_two == one
    assert one == _rows(weekly_correlation(trackers, valid_reviews(reviews), case_series(reports)))
    stored = _rows(spark.table(split.reviews)), _rows(spark.table(split.daily_cases))
    again = _rows(jobs.weekly_refresh_job(spark, trackers, reviews, reports, split))
    assert again == one
    assert stored == (_rows(spark.table(split.reviews)), _rows(spark.table(split.daily_cases)))


def test_case_merge_rewrites_only_changed_months(spark):
    _, _, reports = _inputs(spark)
    tables = jobs.new_job_database(spark, "months")
    jobs.create_targets(spark, tables)

    def files():
        rows = spark.table(tables.daily_cases).select("month", F.input_file_name().alias("file")).distinct()
        return {(r.month, r.file) for r in rows.collect()}

    assert jobs.merge_cases(spark, reports, tables.daily_cases) == len(CASES)
    before = files()
    assert jobs.merge_cases(spark, reports, tables.daily_cases) == 0 and files() == before
    # A corrected count, an older load and a repeat; made up for the test.
    later = spark.createDataFrame([("A", "2020-02-03", 300, dt.datetime(2020, 3, 1)),
                                   ("A", "2020-01-12", 1, dt.datetime(2020, 1, 12))], reports.schema) \
        .unionByName(reports.limit(1))
    assert jobs.merge_cases(spark, later, tables.daily_cases) == 1
    january = {f for f in before if f[0] == D(2020, 1, 1)}
    assert january and {f for f in files() if f[0] == D(2020, 1, 1)} == january
    columns = ["area_code", "obs_date", "number_of_cases", "loaded_at"]
    assert _rows(spark.table(tables.daily_cases).select(columns)) \
        == _rows(case_series(reports.unionByName(later)).select(columns))


def test_late_review_waits_for_full_refresh(spark):
    trackers, reviews, reports = _inputs(spark)
    tables = jobs.new_job_database(spark, "late")
    jobs.weekly_refresh_job(spark, trackers, reviews, reports, tables)
    # A review dated on a day the mark has already passed, loaded later.
    late = spark.createDataFrame([(99, 1, "2020-02-03", "no scent", 1, dt.datetime(2020, 3, 1))],
                                 reviews.schema)
    with_late = reviews.unionByName(late)
    before = _rows(jobs.weekly_refresh_job(spark, trackers, with_late, reports, tables))
    assert spark.table(tables.reviews).where("review_id = 99").count() == 0
    refreshed = _rows(jobs.full_refresh(spark, trackers, with_late, reports, tables))
    assert refreshed != before
    week = [r for r in refreshed if r[1] == D(2020, 2, 3)][0]
    assert week[2] == 3


def test_failed_rebuild_leaves_the_stored_tables(spark, monkeypatch):
    trackers, reviews, reports = _inputs(spark)
    tables = jobs.new_job_database(spark, "rebuild")
    before = _rows(jobs.weekly_refresh_job(spark, trackers, reviews, reports, tables))
    stored = [_rows(spark.table(t)) for t in tables.targets()]

    def fail(*args):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "weekly_correlation", fail)
        with pytest.raises(RuntimeError):
            jobs.weekly_refresh_job(spark, trackers, reviews, reports, tables)
    assert [_rows(spark.table(t)) for t in tables.targets()] == stored
    assert _rows(jobs.full_refresh(spark, trackers, reviews, reports, tables)) == before
    names = {t.name for t in spark.catalog.listTables(tables.database)}
    assert not any(n.startswith("rebuild") for n in names)


def test_only_the_earliest_row_of_a_review_is_appended(spark):
    # Review 1 has no valid day at first and a valid one a month later; made up for the test.
    reviews = spark.createDataFrame(
        [(1, 1, "soon", "a", 1, dt.datetime(2020, 3, 1)), (1, 1, "2020-03-02", "a", 1, dt.datetime(2020, 4, 1)),
         (2, 1, "2020-03-01", "b", 1, dt.datetime(2020, 3, 31, 23, 59)),
         (2, 1, "2020-04-01", "b", 1, dt.datetime(2020, 4, 2)),
         (3, 1, "2020-03-05", "c", 1, dt.datetime(2020, 4, 1))],
        "review_id long, product_id long, review_date string, review string, stars int, "
        "loaded_at timestamp")
    tables = jobs.new_job_database(spark, "earliest")
    assert jobs.incremental_append(spark, reviews, tables.reviews) == 2
    assert _rows(spark.table(tables.reviews)) == [(2, 1, D(2020, 3, 1), "b"), (3, 1, D(2020, 3, 5), "c")]


def test_reviews_already_stored_start_no_batch(spark, monkeypatch):
    """Stored ids are looked up once for all months: a rerun finds no month with new reviews."""
    reviews = spark.createDataFrame(
        [(k, 1, f"2020-0{k}-02", "a", 1, dt.datetime(2020, k, 3)) for k in (2, 3, 4)],
        "review_id long, product_id long, review_date string, review string, stars int, loaded_at timestamp")
    tables = jobs.new_job_database(spark, "rerun")
    batches, append = [], jobs.append_after_marks
    monkeypatch.setattr(jobs, "append_after_marks", lambda *a, **k: batches.append(append(*a, **k)) or batches[-1])
    assert [jobs.incremental_append(spark, reviews, tables.reviews) for _ in range(2)] == [3, 0]
    assert batches == [1, 1, 1]


def test_batch_filters_reach_the_scan(spark):
    reports = Inputs(spark, folder("sf0.001")).case_reports
    start, end = jobs.load_periods(reports, "year")[0]
    text = plan_text(reports.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)))
    assert "GreaterThanOrEqual(loaded_at" in text and "LessThan(loaded_at" in text, text
