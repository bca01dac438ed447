"""Named tracker queries over a folder of input tables: weekly series,
correlation and the report tables read by dashboards.

Each function takes ``(spark, root)`` where ``root`` holds the Parquet
tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import format_date
from trendcorr.functions.stats import round_coefficient
from trendcorr.operators import evidence
from trendcorr.operators.cases import case_series
from trendcorr.operators.reviews import scent_loss_reviews, valid_review_flags
from trendcorr.operators.scent import tracker_scent_loss_correlation
from trendcorr.operators.runs import batch_restart_history
from trendcorr.operators.series import lagged_pearson, series_pearson, tracker_volume
from trendcorr.operators.series import volume_adjusted_correlation as adjusted
from trendcorr.plans import jobs
from trendcorr.plans import weekly as weekly_plan
from trendcorr.plans.sql_fragments import (CASES_CTE, REVIEWS_CTE, TRACKER_WEEKLY_CTE,
                                           pearson_sql)
from trendcorr.sources import catalog
from trendcorr.sources.tables import Inputs


def _weekly_inputs(spark: SparkSession, root: str):
    src = Inputs(spark, root)
    return (src.trackers, weekly_plan.loaded_matches(src.trackers, src.product_reviews),
            case_series(src.case_reports))


def tracker_weekly_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Weekly matching reviews, new cases and expanding r per tracker (all trackers)."""
    src = Inputs(spark, root)
    return weekly_plan.loaded_weekly_correlation(src.trackers, src.product_reviews,
                                                 case_series(src.case_reports))


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker and case day after its start: matches and the cumulative value."""
    aligned = weekly_plan.tracker_aligned_days(*_weekly_inputs(spark, root))
    return aligned.select("tracker_id", "date", "matches", "cumulative")


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return weekly_plan.tracker_weekly_series(*_weekly_inputs(spark, root))


def weekly_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Compute the weekly correlation of every tracker, overwrite the weekly
    table of a fresh job database with it and return that table."""
    tables = jobs.new_job_database(spark, "weekly")
    catalog.create_table(spark, tables.weekly, catalog.WEEKLY_SCHEMA)
    catalog.overwrite_table(tracker_weekly_correlation(spark, root), tables.weekly)
    return spark.table(tables.weekly)


def expanding_corr(spark: SparkSession, root: str) -> DataFrame:
    return tracker_weekly_correlation(spark, root).select(
        "tracker_id", "week", "correlation_coeff")


def tracker_pearson(spark: SparkSession, root: str) -> DataFrame:
    """r between weekly matches and new cases over all kept weeks of each tracker."""
    return series_pearson(weekly_series(spark, root))


def tracker_lagged_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker and lag 0..4 weeks: r between weekly matches and the new cases
    of ``lag`` weeks earlier, to see whether complaints trail or lead cases."""
    return lagged_pearson(weekly_series(spark, root), 4)


def volume_adjusted_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker: do complaints still move with cases once the number of all reviews is held constant?"""
    src = Inputs(spark, root)
    flags = valid_review_flags(src.product_reviews)
    aligned = weekly_plan.tracker_aligned_days(*_weekly_inputs(spark, root))
    return adjusted(aligned, tracker_volume(src.trackers, flags))


def scent_loss_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker: does r change when only real complaints of missing scent count, not every keyword match?"""
    src = Inputs(spark, root)
    aligned = weekly_plan.tracker_aligned_days(*_weekly_inputs(spark, root))
    return tracker_scent_loss_correlation(src.trackers, aligned, scent_loss_reviews(src.product_reviews).where("complains"))


def correlation_chance_test(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker: how often a correlation this high arises between series without common timing."""
    return evidence.chance_shares(weekly_series(spark, root))


def correlation_change_point(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker: the week in which the link between complaints and cases changed most."""
    return evidence.change_points(weekly_series(spark, root))


def local_case_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per product category: do complaints follow local cases beyond what all trackers share in a week?"""
    src = Inputs(spark, root)
    categories = (src.trackers.select("tracker_id", "product_id")
                  .join(src.table("products").select("product_id", "category"), "product_id")
                  .select("tracker_id", "category"))
    return evidence.local_effects(weekly_series(spark, root), categories)


def report_series(spark: SparkSession, root: str) -> DataFrame:
    """Both weekly series by week for charting, unscaled, numbered per tracker."""
    w = Window.partitionBy("tracker_id").orderBy("week")
    return (tracker_weekly_correlation(spark, root)
            .select("tracker_id", "week", F.row_number().over(w).alias("pos"),
                    "num_no_scent_reviews", "number_of_covid_cases_weekly")
            .orderBy("tracker_id", "week"))


def _latest_week(weekly: DataFrame) -> DataFrame:
    """The row with the latest week of each tracker, via an aggregate, not a sort."""
    latest = F.max(F.struct("week", "correlation_coeff"))
    return (weekly.groupBy("tracker_id").agg(latest.alias("l"))
            .select("tracker_id", "l.week", "l.correlation_coeff"))


def report_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest coefficient per tracker, rounded to three places (half to even)."""
    return (_latest_week(tracker_weekly_correlation(spark, root))
            .select("tracker_id", "week",
                    round_coefficient("correlation_coeff", 3).alias("r3")))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """Week as ISO text with its coefficient, ranked from the newest week."""
    w = Window.partitionBy("tracker_id").orderBy(F.col("week").desc())
    return (tracker_weekly_correlation(spark, root)
            .select("tracker_id", format_date("week").alias("week_text"),
                    F.row_number().over(w).alias("rank"), "correlation_coeff")
            .orderBy("tracker_id", "rank"))


def top_trackers_by_correlation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` trackers with the highest latest coefficient (NULLs left out).

    Ranking runs over one row per tracker; ``limit`` keeps the top ``k``,
    which Spark plans as a partial top-k per partition before one final merge.
    """
    latest = _latest_week(tracker_weekly_correlation(spark, root)) \
        .where(F.col("correlation_coeff").isNotNull())
    top = latest.orderBy(F.col("correlation_coeff").desc(), F.col("tracker_id")).limit(k)
    w = Window.orderBy(F.col("correlation_coeff").desc(), F.col("tracker_id"))
    return top.select(F.row_number().over(w).alias("rank"), "tracker_id",
                      "correlation_coeff")


def tracker_series_batch_restart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly table as repeated Monday runs with strict marks leave it:
    the coefficient restarts with every run."""
    trackers, found, series = _weekly_inputs(spark, root)
    aligned = weekly_plan.tracker_aligned_days(trackers, found, series)
    return batch_restart_history(aligned, trackers)


_WEEKLY_BASE = f"""WITH {REVIEWS_CTE.strip()},
{CASES_CTE.strip()},
tracker_reviews AS (SELECT * FROM reviews),
case_days_src AS (SELECT area_code, obs_date, number_of_cases FROM cases),
{TRACKER_WEEKLY_CTE.strip()}"""

_EXPANDING = pearson_sql(
    "num_no_scent_reviews", "number_of_covid_cases_weekly",
    "PARTITION BY tracker_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

WEEKLY_CORRELATION_SQL = f"""{_WEEKLY_BASE}
SELECT tracker_id, week, num_no_scent_reviews, number_of_covid_cases_weekly,
       {_EXPANDING} AS correlation_coeff
FROM weekly"""

WEEKLY_SERIES_SQL = f"""{_WEEKLY_BASE}
SELECT tracker_id, week, num_no_scent_reviews, number_of_covid_cases_weekly FROM weekly"""

ALIGN_SERIES_SQL = f"""{_WEEKLY_BASE}
SELECT tracker_id, date, CAST(matches AS BIGINT) AS matches, cumulative FROM aligned"""

EXPANDING_CORR_SQL = f"""{_WEEKLY_BASE}
SELECT tracker_id, week, {_EXPANDING} AS correlation_coeff FROM weekly"""

TRACKER_PEARSON_SQL = f"""{_WEEKLY_BASE}
SELECT tracker_id, count(*) AS weeks,
       {pearson_sql('num_no_scent_reviews', 'number_of_covid_cases_weekly')} AS r
FROM weekly GROUP BY tracker_id"""

_CORR_BASE = f"""{_WEEKLY_BASE},
corr AS (
  SELECT tracker_id, week, num_no_scent_reviews, number_of_covid_cases_weekly,
         {_EXPANDING} AS correlation_coeff
  FROM weekly
),
latest AS (
  SELECT tracker_id, week, correlation_coeff FROM (
    SELECT *, row_number() OVER (PARTITION BY tracker_id ORDER BY week DESC) AS rn FROM corr)
  WHERE rn = 1
)"""

REPORT_SERIES_SQL = f"""{_CORR_BASE}
SELECT tracker_id, week,
       CAST(row_number() OVER (PARTITION BY tracker_id ORDER BY week) AS INTEGER) AS pos,
       num_no_scent_reviews, number_of_covid_cases_weekly
FROM corr"""

REPORT_CURRENT_SQL = f"""{_CORR_BASE}
SELECT tracker_id, week,
       CAST(round_even(CAST(correlation_coeff AS DECIMAL(38, 18)), 3) AS DOUBLE) AS r3
FROM latest"""

REPORT_HISTORY_SQL = f"""{_CORR_BASE}
SELECT tracker_id, strftime(week, '%Y-%m-%d') AS week_text,
       CAST(row_number() OVER (PARTITION BY tracker_id ORDER BY week DESC) AS INTEGER) AS rank,
       correlation_coeff
FROM corr"""

TOP_TRACKERS_BY_CORRELATION_SQL = f"""{_CORR_BASE}
SELECT CAST(row_number() OVER (ORDER BY correlation_coeff DESC, tracker_id) AS INTEGER) AS rank,
       tracker_id, correlation_coeff
FROM latest WHERE correlation_coeff IS NOT NULL
ORDER BY correlation_coeff DESC, tracker_id LIMIT 10"""


TRACKER_LAGGED_CORRELATION_SQL = f"""{_WEEKLY_BASE},
lagged AS (
  SELECT a.tracker_id, CAST(l.k AS INTEGER) AS lag_weeks,
         a.num_no_scent_reviews AS x, b.number_of_covid_cases_weekly AS y
  FROM weekly a, range(0, 5) AS l(k), weekly b
  WHERE b.tracker_id = a.tracker_id AND b.week + CAST(7 * l.k AS INTEGER) = a.week
)
SELECT tracker_id, lag_weeks, count(*) AS pairs, {pearson_sql('x', 'y')} AS r
FROM lagged GROUP BY tracker_id, lag_weeks"""
