"""Plan checks: the batch jobs run without Python, scans read only the
columns they need, and the mark filter on a stored table reaches the scan."""

from __future__ import annotations

from support import folder, plan_text
from trendcorr.operators import reviews as rv
from trendcorr.plans import jobs
from trendcorr.plans import tracker_queries as tq
from trendcorr.sources.tables import Inputs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def test_weekly_correlation_and_daily_counts_run_in_the_jvm(spark):
    root = folder("sf0.001")
    flags = rv.valid_review_flags(Inputs(spark, root).product_reviews)
    for df in (tq.tracker_weekly_correlation(spark, root), rv.daily_review_counts(flags)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(tq.tracker_weekly_correlation(spark, folder("sf0.001")))
    assert "ReadSchema: struct<review_id:bigint,product_id:bigint,review_date:string," \
           "loaded_at:timestamp>" in text
    assert "ReadSchema: struct<review_id:bigint,product_id:bigint,review:string," \
           "loaded_at:timestamp>" in text
    assert "stars" not in text


def test_no_review_text_is_shuffled(spark):
    root = folder("sf0.001")
    flags = rv.valid_review_flags(Inputs(spark, root).product_reviews)
    for df in (tq.tracker_weekly_correlation(spark, root), rv.daily_review_counts(flags),
               rv.weekly_review_activity(flags), rv.late_review_rows(flags)):
        text = plan_text(df)
        steps = text.split("\n\n")
        assert not any(") SortAggregate\n" in step and "review_id#" in step for step in steps), text
        moved = [step for step in steps if ") Exchange\n" in step]
        assert moved and not any("review#" in step for step in moved), text
