"""How much a tracker's correlation proves: could it be chance, did it change, is it more than the season?

All three start from the weekly series, so windows and lists hold one row or number per week of a tracker.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.stats import is_line, pearson, pearson_from_sums

# Shipped by value, so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCHES, CASES = "num_no_scent_reviews", "number_of_covid_cases_weekly"


def change_points(weekly: DataFrame, side: int = 26) -> DataFrame:
    """Per tracker: the week that splits its series into the two parts whose correlations differ most.

    Each part has at least ``side`` weeks.  ``z`` is the difference of the Fisher-transformed coefficients in
    standard errors, positive where r fell.  Splits with a part on which r is undefined or exactly 1 or -1 don't
    count; of equal splits (to a relative 1e-9) the earliest is taken.
    """
    tracker = Window.partitionBy("tracker_id")
    before = tracker.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    x, y = (F.col(c).cast("decimal(38,0)") for c in (MATCHES, CASES))
    terms = (F.lit(1).cast("decimal(38,0)"), x, y, x * x, y * y, x * y)
    names = [f"_{i}" for i in range(len(terms))]
    sums = weekly.select("tracker_id", "week", *[F.struct(F.sum(t).over(before).alias("before"), F.sum(t).over(tracker).alias("all"))
                                                 .alias(n) for n, t in zip(names, terms)])
    left = [F.col(n)["before"] for n in names]
    right = [(F.col(n)["all"] - F.col(n)["before"]).cast("decimal(38,0)") for n in names]
    usable = (left[0] >= side) & (right[0] >= side)
    splits = sums.select("tracker_id", "week", F.col("_0.all").cast("bigint").alias("weeks"),
                         *[F.when(usable & ~is_line(*s), pearson_from_sums(*s)).alias(r)
                           for r, s in (("r_before", left), ("r_after", right))],
                         left[0].cast("double").alias("k"), right[0].cast("double").alias("l"))
    error = F.sqrt(1 / (F.col("k") - 3) + 1 / (F.col("l") - 3))
    z = F.when(F.col("r_before").isNotNull() & F.col("r_after").isNotNull(),
               (F.atanh("r_before") - F.atanh("r_after")) / error)
    splits = splits.withColumn("z", z).withColumn("largest", F.max(F.abs("z")).over(tracker))
    best = F.min(F.when(F.abs("z") >= F.col("largest") * (1 - 1e-9),
                        F.struct(F.col("week").alias("change_week"), "r_before", "r_after", "z")))
    return splits.groupBy("tracker_id", "weeks").agg(best.alias("best")).select("tracker_id", "weeks", "best.*")


def share_of_shifts(matches: list[int], cases: list[int]) -> float:
    """The share of all circular shifts of ``cases`` that correlate with ``matches`` at least as well as no shift.

    Shifts differ only in the sum of products, which is compared as a whole number.
    """
    n = len(cases)
    largest = n * max(map(abs, matches)) * max(map(abs, cases))
    kind = np.int64 if largest < 1 << 62 else object
    shifted = np.lib.stride_tricks.sliding_window_view(np.array([*cases, *cases[:-1]], kind), n)
    sums = shifted @ np.array(matches, kind)
    return float((sums >= sums[0]).sum() / n)


def chance_shares(weekly: DataFrame) -> DataFrame:
    """Per tracker: r, and ``p``, how often series with the same waves but no common timing reach it.

    One series is shifted against the other by every number of weeks, its end going to the front.
    """
    def shares(matches: pd.Series, cases: pd.Series) -> pd.Series:
        return pd.Series([share_of_shifts(m.tolist(), c.tolist()) for m, c in zip(matches, cases)], dtype="float64")

    share = F.pandas_udf(shares, "double")
    series = weekly.groupBy("tracker_id").agg(
        F.count("*").alias("weeks"), pearson(MATCHES, CASES).alias("r"),
        F.sort_array(F.collect_list(F.struct("week", MATCHES, CASES))).alias("series"))
    return (series.withColumn("p", share(F.col("series")[MATCHES], F.col("series")[CASES]))
            .select("tracker_id", "weeks", "r", F.when(F.col("r").isNotNull(), F.col("p")).alias("p")))


def _fit(weeks: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """Slope of y on x with levels per tracker and week, from sums per week and the spans of the trackers."""
    weeks = weeks.sort_values("week")
    place = weeks["week"].to_numpy()
    # Each tracker's series has mean 0, which takes its level out; what is left are the normal equations of the weeks.
    shared = np.zeros((len(place) + 1,) * 2)
    first, last = np.searchsorted(place, spans["first"]), np.searchsorted(place, spans["last"]) + 1
    weight = spans["trackers"].to_numpy() / spans["n"].to_numpy()
    for rows, columns, sign in ((first, first, 1), (last, last, 1), (first, last, -1), (last, first, -1)):
        np.add.at(shared, (rows, columns), sign * weight)
    equations = np.diag(weeks["n"].to_numpy(float)) - shared.cumsum(0).cumsum(1)[:-1, :-1]
    x, y = weeks["x"].to_numpy(), weeks["y"].to_numpy()
    levels = np.linalg.lstsq(equations, x, rcond=1e-12)[0]
    total = weeks["xx"].sum()
    left = total - levels @ x
    effect = (weeks["xy"].sum() - levels @ y) / left if left > 1e-9 * total else None
    return pd.DataFrame({"category": weeks["category"].iloc[:1], "trackers": int(spans["trackers"].sum()),
                         "weeks": int(weeks["n"].sum()), "effect": pd.Series([effect], dtype="float64").to_numpy()})


def local_effects(weekly: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: how complaints follow local cases beyond what all its trackers share in a week.

    Both series are standardised per tracker, then complaints are fitted by cases plus one level per tracker and one
    per week.  Trackers with a constant series are left out.  ``categories`` has tracker_id and category.  Only sums
    per week, and the number of trackers per first and last week, reach the task that solves for a category's levels:
    their number is bounded by the calendar, however many trackers there are.
    """
    tracker = Window.partitionBy("tracker_id")

    def standard(c: str):
        return (F.col(c) - F.avg(c).over(tracker)) / F.nullif(F.stddev_pop(c).over(tracker), F.lit(0.0))

    rows = (weekly.join(categories, "tracker_id")
            .select("tracker_id", "category", F.unix_date("week").alias("week"), standard(CASES).alias("x"),
                    standard(MATCHES).alias("y")).where("x is not null and y is not null"))
    weeks = rows.groupBy("category", "week").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"))
    spans = (rows.groupBy("category", "tracker_id")
             .agg(F.min("week").alias("first"), F.max("week").alias("last"), F.count("*").alias("n"))
             .groupBy(F.col("category").alias("of"), "first", "last", "n").agg(F.count("*").alias("trackers")))
    return weeks.groupBy("category").cogroup(spans.groupBy("of")).applyInPandas(
        _fit, "category string, trackers long, weeks long, effect double")
