"""Named queries over raw case API responses (``case_feeds``).

Each function takes ``(spark, root)``; ``*_SQL`` constants state the same
result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcorr.functions.dates import DEFAULT_MARK
from trendcorr.operators import feeds as fd
from trendcorr.plans import jobs
from trendcorr.plans import weekly as weekly_plan
from trendcorr.plans.sql_fragments import REVIEWS_CTE, TRACKER_WEEKLY_CTE, pearson_sql, valid_day
from trendcorr.sources.tables import Inputs


def json_member(spark: SparkSession, root: str) -> DataFrame:
    return fd.json_member(Inputs(spark, root).case_feeds, strict=False)


def map_to_rows(spark: SparkSession, root: str) -> DataFrame:
    return fd.map_to_rows(Inputs(spark, root).case_feeds)


def case_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return fd.feed_quarantine(Inputs(spark, root).case_feeds)


def case_load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per response: whether it failed, the days it added as a strict incremental load, and the mark it left."""
    return fd.load_runs(Inputs(spark, root).case_feeds)


def ingest_cases(spark: SparkSession, root: str) -> DataFrame:
    """Run the case ingestion job into a fresh database and return its daily table."""
    tables = jobs.new_job_database(spark, "ingest_cases")
    jobs.ingest_cases_job(spark, Inputs(spark, root).case_feeds, tables, DEFAULT_MARK)
    return spark.table(tables.daily_cases).select("area_code", "obs_date", "number_of_cases")


def feed_weekly_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Weekly correlation per tracker with cases from the API responses."""
    src = Inputs(spark, root)
    return weekly_plan.loaded_weekly_correlation(
        src.trackers, src.product_reviews,
        fd.feed_case_series(src.case_feeds, DEFAULT_MARK))


# DuckDB: a body is complete JSON when json_valid holds; members are only
# inspected inside CASE so malformed bodies are never parsed further.
_CHECKED = """
checked AS (
  SELECT feed_id, area_code, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.All') END AS all_t,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.All.dates') END
           AS dates_t
  FROM case_feeds
)"""

_USABLE = """
usable AS (
  SELECT feed_id, area_code, fetched_at, body FROM checked
  WHERE http_status = 200 AND all_t = 'OBJECT' AND dates_t = 'OBJECT'
)"""

_ENTRIES = """
entries AS (
  SELECT u.feed_id, u.area_code, u.fetched_at, k AS obs_date,
         TRY_CAST(json_extract_string(u.body, '$.All.dates."' || k || '"') AS BIGINT)
           AS number_of_cases
  FROM usable u, unnest(json_keys(u.body, '$.All.dates')) AS t(k)
)"""

JSON_MEMBER_SQL = f"""WITH {_CHECKED.strip()}
SELECT feed_id, area_code, coalesce(all_t = 'OBJECT' AND dates_t = 'OBJECT', false) AS valid,
       CASE WHEN all_t = 'OBJECT' AND dates_t = 'OBJECT'
            THEN CAST(json_extract(body, '$.All.dates') AS MAP(VARCHAR, BIGINT)) END AS dates
FROM checked WHERE http_status = 200"""

MAP_TO_ROWS_SQL = f"WITH {_CHECKED.strip()}, {_USABLE.strip()}, {_ENTRIES.strip()} " \
                  "SELECT feed_id, area_code, obs_date, number_of_cases FROM entries"

CASE_FEED_QUARANTINE_SQL = f"""WITH {_CHECKED.strip()}
SELECT feed_id, area_code, http_status,
  CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
       WHEN body IS NULL THEN 'null_body'
       WHEN NOT json_valid(body) THEN 'bad_json'
       WHEN coalesce(all_t, '') <> 'OBJECT' THEN 'no_all'
       ELSE 'no_dates' END AS reason
FROM checked
WHERE NOT coalesce(http_status = 200 AND all_t = 'OBJECT' AND dates_t = 'OBJECT', false)"""

_INGESTED = f"""WITH {_CHECKED.strip()}, {_USABLE.strip()}, {_ENTRIES.strip()},
ingested AS (
  SELECT area_code, {valid_day('obs_date')} AS obs_date, number_of_cases, fetched_at, feed_id
  FROM entries
  WHERE {valid_day('obs_date')} > DATE '2020-01-01' AND number_of_cases IS NOT NULL
),
feed_cases AS (
  SELECT area_code, obs_date, number_of_cases FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, obs_date
                                 ORDER BY fetched_at DESC, feed_id DESC) AS rn FROM ingested)
  WHERE rn = 1
)"""

INGEST_CASES_SQL = f"{_INGESTED} SELECT area_code, obs_date, number_of_cases FROM feed_cases"

FEED_WEEKLY_CORRELATION_SQL = f"""{_INGESTED},
{REVIEWS_CTE.strip()},
tracker_reviews AS (SELECT * FROM reviews),
case_days_src AS (SELECT area_code, obs_date, number_of_cases FROM feed_cases),
{TRACKER_WEEKLY_CTE.strip()}
SELECT tracker_id, week, num_no_scent_reviews, number_of_covid_cases_weekly,
       {pearson_sql('num_no_scent_reviews', 'number_of_covid_cases_weekly',
                    'PARTITION BY tracker_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}
         AS correlation_coeff
FROM weekly"""
