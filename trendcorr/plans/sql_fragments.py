"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

Each query module keeps its own reference statements as top-level constants
built from these fragments, over tables registered under their own names.
"""

# Strict ISO day: exactly YYYY-MM-DD naming a real calendar day, else NULL.
def valid_day(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


# Keyword regex for a '|'-separated list held in a column or literal.
def keyword_regex(col: str) -> str:
    return ("'(?i)(?:' || array_to_string(list_transform(string_split("
            f"{col}, '|'), lambda k: regexp_escape(k)), '|') || ')'")


DEFAULT_KEYWORDS_SQL = "'scent|smell|fragrance'"

# Reviews: earliest load per review_id, kept when its day is valid.
REVIEWS_CTE = f"""
firsts AS (
  SELECT review_id, product_id, review_date, review, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) AS rn
        FROM product_reviews) WHERE rn = 1
),
reviews AS (
  SELECT review_id, product_id, {valid_day('review_date')} AS date, review, loaded_at
  FROM firsts WHERE {valid_day('review_date')} IS NOT NULL
)"""

# Cases: valid day, non-null count, latest load wins, ties to the larger count.
CASES_CTE = f"""
case_rows AS (
  SELECT area_code, {valid_day('obs_date')} AS obs_date, number_of_cases, loaded_at
  FROM case_reports
  WHERE {valid_day('obs_date')} IS NOT NULL AND number_of_cases IS NOT NULL
),
cases AS (
  SELECT area_code, obs_date, number_of_cases, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY area_code, obs_date
                                     ORDER BY loaded_at DESC, number_of_cases DESC) AS rn
        FROM case_rows) WHERE rn = 1
)"""

# Weekly rows per tracker (needs a ``tracker_reviews`` CTE with product_id,
# date, review and a ``case_days_src`` CTE with area_code, obs_date,
# number_of_cases).
TRACKER_WEEKLY_CTE = f"""
matches AS (
  SELECT t.tracker_id, r.date, count(*) AS matches
  FROM trackers t JOIN tracker_reviews r ON r.product_id = t.product_id AND r.date > t.start_date
  WHERE regexp_matches(r.review, {keyword_regex('t.keywords')})
  GROUP BY ALL
),
deltas AS (
  SELECT area_code, obs_date, number_of_cases,
         lag(obs_date) OVER (PARTITION BY area_code ORDER BY obs_date) AS prev_date,
         lag(number_of_cases) OVER (PARTITION BY area_code ORDER BY obs_date) AS prev_value
  FROM case_days_src
),
days AS (
  SELECT t.tracker_id, t.start_date, d.obs_date AS date, d.number_of_cases AS cumulative,
         CASE WHEN d.prev_date > t.start_date THEN d.number_of_cases - d.prev_value ELSE 0 END
           AS new_cases
  FROM trackers t JOIN deltas d ON d.area_code = t.area_code AND d.obs_date > t.start_date
),
aligned AS (
  SELECT d.tracker_id, d.start_date, d.date, d.cumulative, d.new_cases,
         coalesce(m.matches, 0) AS matches
  FROM days d LEFT JOIN matches m ON m.tracker_id = d.tracker_id AND m.date = d.date
),
wk AS (
  SELECT tracker_id, CAST(date_trunc('week', date) AS DATE) AS week,
         sum(matches) AS m, sum(new_cases) AS c, min(start_date) AS start_date
  FROM aligned GROUP BY ALL
),
bounds AS (
  SELECT tracker_id, min(week) AS lo, max(week) AS hi, min(start_date) AS start_date
  FROM wk GROUP BY ALL
),
grid AS (
  SELECT tracker_id, start_date, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds
),
weekly AS (
  SELECT g.tracker_id, g.week,
         CAST(coalesce(w.m, 0) AS BIGINT) AS num_no_scent_reviews,
         CAST(coalesce(w.c, 0) AS BIGINT) AS number_of_covid_cases_weekly
  FROM grid g LEFT JOIN wk w ON w.tracker_id = g.tracker_id AND w.week = g.week
  WHERE g.week > g.start_date
)"""


def pearson_sql(x: str, y: str, over: str = "") -> str:
    """Pearson r that is NULL under two pairs or with zero variance."""
    o = f" OVER ({over})" if over else ""
    return (f"CASE WHEN count({x}){o} >= 2 AND var_pop({x}){o} > 0 AND var_pop({y}){o} > 0 "
            f"THEN corr({x}, {y}){o} + 0.0 END")
