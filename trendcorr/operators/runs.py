"""The weekly table as repeated weekly runs with strict marks leave it.

A scheduled run on Monday ``R`` reads only the days after the stored mark
(the last week label it wrote, or the tracker's start date) and before
``R``; within those days the first one gets 0 new cases, weeks labelled on or
before the mark are dropped, and the coefficient is computed over the run's
own weeks only.  So after the first run, which covers the whole history
since the start date, each weekly run adds one week whose coefficient is
NULL: the restart that :func:`~trendcorr.plans.weekly.weekly_correlation`
(computed over all history) avoids.

Runs start on the first Monday after the tracker was created and repeat
every Monday until the last case day is covered.  The simulation needs the
marks of earlier runs, so it walks each tracker's daily rows (at most one per
day, bounded by the time span) in one ``applyInPandas`` group.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcorr.functions.dates import utc_date

# Functions of this module run inside Spark's Python workers; they are shipped
# by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_SCHEMA = ("tracker_id long, run_date date, week date, num_no_scent_reviews long, "
              "number_of_covid_cases_weekly long, correlation_coeff double")


def _monday(day: np.ndarray) -> np.ndarray:
    """Monday on or before each day number (days since 1970-01-01, a Thursday)."""
    return day - (day + 3) % 7


def _expanding_r(m: np.ndarray, c: np.ndarray) -> list:
    """r of each week over the strictly earlier weeks, from exact integer sums."""
    out = [None] * len(m)
    n = np.arange(len(m), dtype=np.int64)
    sx, sy = np.cumsum(m) - m, np.cumsum(c) - c
    sxx, syy, sxy = np.cumsum(m * m) - m * m, np.cumsum(c * c) - c * c, np.cumsum(m * c) - m * c
    cov, vx, vy = n * sxy - sx * sy, n * sxx - sx * sx, n * syy - sy * sy
    for i in range(len(m)):
        if n[i] >= 2 and vx[i] > 0 and vy[i] > 0:
            r = float(cov[i]) / (np.sqrt(float(vx[i])) * np.sqrt(float(vy[i])))
            out[i] = max(-1.0, min(1.0, r))
    return out


def _one_run(day: np.ndarray, cum: np.ndarray, matches: np.ndarray, mark: int):
    """Weekly rows one run writes from its window of days."""
    new = np.concatenate([[0], np.diff(cum)])
    week = _monday(day)
    lo, hi = int(week[0]), int(week[-1])
    grid = np.arange(lo, hi + 1, 7)
    slot = (week - lo) // 7
    m = np.bincount(slot, weights=matches, minlength=len(grid)).astype(np.int64)
    c = np.zeros(len(grid), dtype=np.int64)
    np.add.at(c, slot, new)
    keep = grid > mark
    grid, m, c = grid[keep], m[keep], c[keep]
    return grid, m, c, _expanding_r(m, c)


def _simulate(pdf: pd.DataFrame) -> pd.DataFrame:
    epoch = pd.Timestamp("1970-01-01")
    pdf = pdf.sort_values("date")
    day = ((pd.to_datetime(pdf["date"]) - epoch).dt.days).to_numpy(dtype=np.int64)
    cum = pdf["cumulative"].to_numpy(dtype=np.int64)
    matches = pdf["matches"].to_numpy(dtype=np.int64)
    tracker = int(pdf["tracker_id"].iloc[0])
    mark = int((pd.Timestamp(pdf["start_date"].iloc[0]) - epoch).days)
    created = int((pd.Timestamp(pdf["created_day"].iloc[0]) - epoch).days)
    run = int(_monday(np.array([created]))[0]) + 7
    end = int(_monday(day[-1:])[0]) + 7
    rows = []
    while run <= end:
        lo = int(np.searchsorted(day, mark, side="right"))
        hi = int(np.searchsorted(day, run, side="left"))
        if hi > lo:
            weeks, m, c, r = _one_run(day[lo:hi], cum[lo:hi], matches[lo:hi], mark)
            run_day = (epoch + pd.Timedelta(days=run)).date()
            for i in range(len(weeks)):
                rows.append((tracker, run_day, (epoch + pd.Timedelta(days=int(weeks[i]))).date(),
                             int(m[i]), int(c[i]), r[i]))
            if len(weeks):
                mark = int(weeks[-1])
            run += 7
        else:
            # Nothing new before this run: jump to the first run that sees a day.
            if lo >= len(day):
                break
            run = max(run + 7, int(_monday(day[lo:lo + 1])[0]) + 7)
    return pd.DataFrame(rows, columns=["tracker_id", "run_date", "week", "num_no_scent_reviews",
                                       "number_of_covid_cases_weekly", "correlation_coeff"])


def batch_restart_history(aligned_days: DataFrame, trackers: DataFrame) -> DataFrame:
    """Weekly rows as written by the repeated weekly runs, with the run that wrote them.

    ``aligned_days`` has tracker_id, date, matches and cumulative for every
    case day of the tracker after its start date.
    """
    t = trackers.select("tracker_id", "start_date", utc_date("created_at").alias("created_day"))
    days = aligned_days.select("tracker_id", "date", "matches", "cumulative").join(t, "tracker_id")
    return days.groupBy("tracker_id").applyInPandas(_simulate, RUN_SCHEMA)
