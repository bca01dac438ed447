"""Named case-report queries over a folder of input tables.

Each function takes ``(spark, root)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.operators import cases as cs
from trendcorr.plans import jobs
from trendcorr.plans.sql_fragments import CASES_CTE, valid_day
from trendcorr.sources.tables import Inputs


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).case_reports


def _series(spark: SparkSession, root: str) -> DataFrame:
    return cs.case_series(_reports(spark, root))


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    return cs.latest_rows(_reports(spark, root))


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    return cs.sort_by_date(_series(spark, root))


def cumulative_to_daily(spark: SparkSession, root: str) -> DataFrame:
    return cs.cumulative_to_daily(_series(spark, root))


def negative_case_deltas(spark: SparkSession, root: str) -> DataFrame:
    return cs.negative_case_deltas(_series(spark, root))


def case_gaps(spark: SparkSession, root: str) -> DataFrame:
    return cs.case_gaps(_series(spark, root))


def week_start(spark: SparkSession, root: str) -> DataFrame:
    return cs.case_week_labels(_reports(spark, root))


def weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return cs.weekly_new_cases(_series(spark, root))


def fill_empty_weeks(spark: SparkSession, root: str) -> DataFrame:
    return (weekly_new_cases(spark, root).where(F.col("days") == 0)
            .select("area_code", "week"))


def revised_case_reports(spark: SparkSession, root: str) -> DataFrame:
    return cs.revised_case_reports(_reports(spark, root))


def area_weekly_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Weekly new cases per 100,000 inhabitants of each area (NULL without a
    population), so trackers over areas of different size compare."""
    areas = Inputs(spark, root).areas.select("area_code", "population")
    weekly = cs.weekly_new_cases(_series(spark, root))
    per = F.when(F.col("population") > 0,
                 F.col("new_cases") * F.lit(100000.0) / F.col("population"))
    return (weekly.join(areas, "area_code", "left")
            .select("area_code", "week", "new_cases", "population",
                    per.cast("double").alias("per_100k")))


def upsert_case_series(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed case reports, in yearly load batches, into an empty daily table."""
    tables = jobs.new_job_database(spark, "upsert_cases")
    return jobs.upsert_case_series(spark, _reports(spark, root), tables).select(
        "area_code", "obs_date", "number_of_cases", "loaded_at")


def unknown_area_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, area codes that match no ``areas.area_code`` exactly.

    Each source is counted per code first (partial aggregation), so the anti
    join sees one row per (source, code).
    """
    src = Inputs(spark, root)
    known = src.areas.select("area_code").distinct()
    parts = []
    for name in ("trackers", "case_reports", "case_feeds"):
        counts = src.table(name).groupBy("area_code").agg(F.count("*").alias("rows"))
        parts.append(counts.join(known, "area_code", "left_anti")
                     .select(F.lit(name).alias("source"), "area_code", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_CS = f"WITH {CASES_CTE.strip()}"
_DELTAS = f"""{_CS},
d AS (
  SELECT area_code, obs_date, number_of_cases,
         lag(obs_date) OVER (PARTITION BY area_code ORDER BY obs_date) AS prev_date,
         coalesce(number_of_cases - lag(number_of_cases) OVER (PARTITION BY area_code ORDER BY obs_date), 0)
           AS new_cases
  FROM cases
)"""

LATEST_ROWS_SQL = f"""
WITH v AS (SELECT area_code, {valid_day('obs_date')} AS obs_date, number_of_cases, loaded_at
           FROM case_reports WHERE {valid_day('obs_date')} IS NOT NULL)
SELECT v.* FROM v JOIN (SELECT area_code, max(obs_date) AS m FROM v GROUP BY 1) l
  ON l.area_code = v.area_code AND l.m = v.obs_date"""

SORT_BY_DATE_SQL = f"""{_CS}
SELECT area_code, obs_date,
       CAST(row_number() OVER (PARTITION BY area_code ORDER BY obs_date DESC) AS INTEGER) AS pos,
       number_of_cases
FROM cases"""

CUMULATIVE_TO_DAILY_SQL = f"{_DELTAS} SELECT area_code, obs_date, new_cases FROM d"

NEGATIVE_CASE_DELTAS_SQL = f"{_DELTAS} SELECT area_code, obs_date, new_cases FROM d WHERE new_cases < 0"

CASE_GAPS_SQL = f"""{_DELTAS}
SELECT area_code, CAST(prev_date + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(obs_date - prev_date - 1 AS INTEGER) AS days
FROM d WHERE obs_date - prev_date > 1"""

WEEK_START_SQL = f"""
SELECT area_code, {valid_day('obs_date')} AS obs_date,
       CAST(date_trunc('week', {valid_day('obs_date')}) AS DATE) AS week
FROM case_reports WHERE {valid_day('obs_date')} IS NOT NULL"""

_WEEKLY = f"""{_DELTAS},
wk AS (SELECT area_code, CAST(date_trunc('week', obs_date) AS DATE) AS week,
              CAST(sum(new_cases) AS BIGINT) AS new_cases, count(*) AS days
       FROM d GROUP BY ALL),
grid AS (SELECT area_code, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
         FROM wk GROUP BY area_code),
weekly AS (SELECT g.area_code, g.week, coalesce(w.new_cases, 0) AS new_cases,
                  coalesce(w.days, 0) AS days
           FROM grid g LEFT JOIN wk w USING (area_code, week))"""

WEEKLY_NEW_CASES_SQL = f"{_WEEKLY} SELECT * FROM weekly"

FILL_EMPTY_WEEKS_SQL = f"{_WEEKLY} SELECT area_code, week FROM weekly WHERE days = 0"

REVISED_CASE_REPORTS_SQL = f"""
WITH v AS (SELECT area_code, {valid_day('obs_date')} AS obs_date, number_of_cases, loaded_at
           FROM case_reports
           WHERE {valid_day('obs_date')} IS NOT NULL AND number_of_cases IS NOT NULL)
SELECT area_code, obs_date, count(DISTINCT number_of_cases) AS versions,
       arg_min(number_of_cases, (loaded_at, -number_of_cases)) AS first_value,
       arg_max(number_of_cases, (loaded_at, number_of_cases)) AS last_value
FROM v GROUP BY ALL HAVING count(DISTINCT number_of_cases) >= 2"""

UNKNOWN_AREA_ROWS_SQL = """
SELECT 'trackers' AS source, area_code, count(*) AS rows FROM trackers
WHERE area_code NOT IN (SELECT area_code FROM areas WHERE area_code IS NOT NULL) GROUP BY area_code
UNION ALL
SELECT 'case_reports', area_code, count(*) FROM case_reports
WHERE area_code NOT IN (SELECT area_code FROM areas WHERE area_code IS NOT NULL) GROUP BY area_code
UNION ALL
SELECT 'case_feeds', area_code, count(*) FROM case_feeds
WHERE area_code NOT IN (SELECT area_code FROM areas WHERE area_code IS NOT NULL) GROUP BY area_code"""


UPSERT_CASE_SERIES_SQL = f"{_CS} SELECT area_code, obs_date, number_of_cases, loaded_at FROM cases"

AREA_WEEKLY_INCIDENCE_SQL = f"""{_WEEKLY}
SELECT w.area_code, w.week, w.new_cases, a.population,
       CASE WHEN a.population > 0 THEN w.new_cases * 100000.0 / a.population END AS per_100k
FROM weekly w LEFT JOIN areas a USING (area_code)"""
