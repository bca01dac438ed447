"""Named review queries over a folder of input tables.

Each function takes ``(spark, root)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for tests.  The keyword list
defaults to the "no scent" complaint words and the mark to 2020-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, iso_date
from trendcorr.functions.text import DEFAULT_KEYWORDS
from trendcorr.operators import reviews as rv
from trendcorr.operators import words
from trendcorr.operators.cases import case_series, valid_case_rows, weekly_new_cases
from trendcorr.operators.recovery import recovered_days
from trendcorr.operators.series import tracker_matches
from trendcorr.plans import jobs
from trendcorr.plans.sql_fragments import REVIEWS_CTE, keyword_regex, valid_day
from trendcorr.plans.weekly import loaded_matches
from trendcorr.sources import catalog
from trendcorr.sources.tables import Inputs

_RAW_COLUMNS = ("review_id", "product_id", "review_date", "review", "loaded_at")


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).product_reviews


def _flags(spark: SparkSession, root: str) -> DataFrame:
    return rv.valid_review_flags(_reviews(spark, root), DEFAULT_KEYWORDS)


def parse_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its parsed day; rows with a bad day are also written to a
    quarantine table (a fresh job database) with the text that failed."""
    reviews = _reviews(spark, root)
    parsed = rv.parse_review_dates(reviews)
    tables = jobs.new_job_database(spark, "review_days")
    catalog.create_table(spark, tables.quarantine, catalog.QUARANTINE_SCHEMA)
    bad = (reviews.select("review_id", "loaded_at", "review_date",
                          iso_date("review_date").alias("_day"))
           .where(F.col("review_date").isNotNull() & F.col("_day").isNull())
           .select(F.lit("product_reviews").alias("source"),
                   F.concat_ws("|", F.col("review_id").cast("string"),
                               F.col("loaded_at").cast("string")).alias("key"),
                   F.concat(F.lit("bad_day:"), F.col("review_date")).alias("reason")))
    catalog.append_rows(bad, tables.quarantine)
    return parsed


def strip_text(spark: SparkSession, root: str) -> DataFrame:
    return rv.strip_reviews(_reviews(spark, root))


def remove_emoji(spark: SparkSession, root: str) -> DataFrame:
    return rv.remove_review_emoji(_reviews(spark, root))


def drop_blank_text(spark: SparkSession, root: str) -> DataFrame:
    return rv.drop_blank_text(_reviews(spark, root).select(*_RAW_COLUMNS))


def keyword_flag_rows(spark: SparkSession, root: str) -> DataFrame:
    return rv.flag_reviews(_reviews(spark, root), DEFAULT_KEYWORDS)


def filter_flagged(spark: SparkSession, root: str) -> DataFrame:
    return rv.filter_flagged(_reviews(spark, root).select(*_RAW_COLUMNS), DEFAULT_KEYWORDS)


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return rv.clean_reviews(_reviews(spark, root))


def daily_count(spark: SparkSession, root: str) -> DataFrame:
    return rv.daily_count(_flags(spark, root))


def daily_match_count(spark: SparkSession, root: str) -> DataFrame:
    return rv.daily_match_count(_flags(spark, root))


def join_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    flags = _flags(spark, root)
    return rv.join_daily_counts(rv.daily_count(flags), rv.daily_match_count(flags))


def daily_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Append daily counts past each product's mark to a fresh daily count table
    (which advances the marks) and return the table."""
    tables = jobs.new_job_database(spark, "daily_counts")
    jobs.append_daily_counts(_flags(spark, root), tables.daily_counts, DEFAULT_MARK)
    return spark.table(tables.daily_counts)


def weekly_review_activity(spark: SparkSession, root: str) -> DataFrame:
    return rv.weekly_review_activity(_flags(spark, root), DEFAULT_MARK)


def keyword_share_by_week(spark: SparkSession, root: str) -> DataFrame:
    return rv.keyword_share_by_week(weekly_review_activity(spark, root))


def repeated_review_loads(spark: SparkSession, root: str) -> DataFrame:
    return rv.repeated_review_loads(_reviews(spark, root))


def late_review_rows(spark: SparkSession, root: str) -> DataFrame:
    return rv.late_review_rows(_flags(spark, root))


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return rv.review_marks(src.products, src.product_reviews, DEFAULT_MARK)


def filter_after_mark(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker, its product's review rows dated strictly after its start date."""
    src = Inputs(spark, root)
    rows = src.product_reviews.select("product_id", "review_id", "loaded_at",
                                      iso_date("review_date").alias("review_date"))
    t = src.trackers.select("tracker_id", "product_id", "start_date")
    return (rows.join(t, "product_id")
            .where(F.col("review_date") > F.col("start_date"))
            .select("tracker_id", "review_id", "loaded_at", "review_date"))


def tracker_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker: reviews of its product after its start date, and those
    containing one of its own keywords.

    Reviews are first counted per product and day, and matches per keyword
    list as well, so the work per review does not grow with the number of
    trackers sharing a product.
    """
    src = Inputs(spark, root)
    per_day = _flags(spark, root).groupBy("product_id", "date").agg(F.count("*").alias("n"))
    t = src.trackers.select("tracker_id", "product_id", "start_date")
    totals = (t.join(per_day, "product_id").where(F.col("date") > F.col("start_date"))
              .groupBy("tracker_id").agg(F.sum("n").alias("reviews")))
    hits = (tracker_matches(src.trackers, loaded_matches(src.trackers, src.product_reviews))
            .groupBy("tracker_id").agg(F.sum("matches").alias("hits")))
    return (t.select("tracker_id").join(totals, "tracker_id", "left").join(hits, "tracker_id", "left")
            .select("tracker_id",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def words_moving_with_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per word: how its weekly share of reviews moves with new cases, to choose keywords from data."""
    src = Inputs(spark, root)
    return words.words_moving_with_cases(rv.valid_reviews(src.product_reviews), weekly_new_cases(case_series(src.case_reports)))


def scent_loss_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a scent keyword: which complain of missing scent, and in which words."""
    return rv.scent_loss_reviews(_reviews(spark, root))


def recover_bad_days(spark: SparkSession, root: str) -> DataFrame:
    """The days of quarantined reviews and case reports, read in further layouts."""
    src = Inputs(spark, root)
    return recovered_days(src.product_reviews, "product_reviews", "review_id", "review_date").union(
        recovered_days(src.case_reports, "case_reports", "area_code", "obs_date"))


def max_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid day per area (case reports) and per product (reviews)."""
    src = Inputs(spark, root)
    areas = (valid_case_rows(src.case_reports).groupBy("area_code")
             .agg(F.max("obs_date").alias("latest"))
             .select(F.lit("area").alias("kind"), F.col("area_code").alias("key"), "latest"))
    products = (src.product_reviews.select("product_id", iso_date("review_date").alias("d"))
                .where(F.col("d").isNotNull())
                .groupBy("product_id").agg(F.max("d").alias("latest"))
                .select(F.lit("product").alias("kind"),
                        F.col("product_id").cast("string").alias("key"), "latest"))
    return areas.unionByName(products)


_KW = "'(?i)(?:scent|smell|fragrance)'"
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||"
       "chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||"
       "chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||"
       "chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")
_EMOJI = "'[\\x{24C2}-\\x{1F251}\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}]'"
_RV = f"WITH {REVIEWS_CTE.strip()}"

PARSE_REVIEW_DATES_SQL = f"""
SELECT review_id, loaded_at, {valid_day('review_date')} AS review_day,
       review_date IS NOT NULL AND {valid_day('review_date')} IS NULL AS bad
FROM product_reviews"""

STRIP_TEXT_SQL = f"SELECT review_id, loaded_at, trim(review, {_WS}) AS stripped FROM product_reviews"

REMOVE_EMOJI_SQL = (f"SELECT review_id, loaded_at, regexp_replace(review, {_EMOJI}, '', 'g') "
                    "AS cleaned FROM product_reviews")

DROP_BLANK_TEXT_SQL = f"""
SELECT review_id, product_id, review_date, review, loaded_at FROM product_reviews
WHERE review IS NOT NULL AND trim(review, {_WS}) NOT IN ('', 'The media could not be loaded.')"""

KEYWORD_FLAG_SQL = f"SELECT review_id, loaded_at, regexp_matches(review, {_KW}) AS flag FROM product_reviews"

FILTER_FLAGGED_SQL = f"""
SELECT review_id, product_id, review_date, review, loaded_at FROM product_reviews
WHERE regexp_matches(review, {_KW})"""

CLEAN_REVIEWS_SQL = f"""{_RV}
SELECT review_id, product_id, date,
       regexp_replace(trim(review, {_WS}), {_EMOJI}, '', 'g') AS review
FROM reviews
WHERE review IS NOT NULL AND trim(review, {_WS}) NOT IN ('', 'The media could not be loaded.')"""

DAILY_COUNT_SQL = f"{_RV} SELECT product_id, date, count(review) AS n FROM reviews GROUP BY ALL"

DAILY_MATCH_COUNT_SQL = f"""{_RV}
SELECT product_id, date, count(*) AS matches FROM reviews
WHERE regexp_matches(review, {_KW}) GROUP BY ALL"""

JOIN_DAILY_COUNTS_SQL = f"""{_RV}
SELECT product_id, date, count(review) AS n,
       CAST(count_if(coalesce(regexp_matches(review, {_KW}), false)) AS BIGINT) AS matches
FROM reviews GROUP BY ALL"""

DAILY_REVIEW_COUNTS_SQL = f"""{_RV}
SELECT product_id, date, count(review) AS num_negative_reviews,
       CAST(count_if(coalesce(regexp_matches(review, {_KW}), false)) AS BIGINT)
         AS num_no_scent_reviews
FROM reviews WHERE date > DATE '2020-01-01' GROUP BY ALL"""

_ACTIVITY = f"""{_RV},
wk AS (
  SELECT product_id, CAST(date_trunc('week', date) AS DATE) AS week, count(review) AS reviews,
         CAST(count_if(coalesce(regexp_matches(review, {_KW}), false)) AS BIGINT) AS matches
  FROM reviews WHERE date > DATE '2020-01-01' GROUP BY ALL
),
grid AS (
  SELECT product_id, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM wk GROUP BY product_id
),
activity AS (
  SELECT g.product_id, g.week, coalesce(w.reviews, 0) AS reviews, coalesce(w.matches, 0) AS matches
  FROM grid g LEFT JOIN wk w USING (product_id, week)
)"""

WEEKLY_REVIEW_ACTIVITY_SQL = f"{_ACTIVITY} SELECT * FROM activity"

KEYWORD_SHARE_BY_WEEK_SQL = f"""{_ACTIVITY}
SELECT product_id, week, matches / reviews AS share FROM activity WHERE reviews > 0"""

REPEATED_REVIEW_LOADS_SQL = """
SELECT review_id, count(*) AS loads, min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM product_reviews GROUP BY review_id HAVING count(*) >= 2"""

LATE_REVIEW_ROWS_SQL = f"""{_RV},
prior AS (
  SELECT a.review_id, a.product_id, a.date, max(b.date) AS latest
  FROM reviews a JOIN reviews b ON a.product_id = b.product_id AND b.loaded_at < a.loaded_at
  GROUP BY ALL
)
SELECT review_id, product_id, date AS review_date, CAST(latest - date AS INTEGER) AS lag_days
FROM prior WHERE latest >= date"""

READ_MARKS_SQL = f"""
SELECT p.product_id, coalesce(max({valid_day('r.review_date')}), DATE '2020-01-01') AS mark
FROM products p LEFT JOIN product_reviews r ON r.product_id = p.product_id
GROUP BY p.product_id"""

FILTER_AFTER_MARK_SQL = f"""
SELECT t.tracker_id, r.review_id, r.loaded_at, {valid_day('r.review_date')} AS review_date
FROM trackers t JOIN product_reviews r ON r.product_id = t.product_id
WHERE {valid_day('r.review_date')} > t.start_date"""

TRACKER_KEYWORD_HITS_SQL = f"""{_RV}
SELECT t.tracker_id, count(r.review_id) AS reviews,
       CAST(count_if(coalesce(regexp_matches(r.review, {keyword_regex('t.keywords')}), false))
            AS BIGINT) AS hits
FROM trackers t LEFT JOIN reviews r ON r.product_id = t.product_id AND r.date > t.start_date
GROUP BY t.tracker_id"""

MAX_DATE_SQL = f"""
SELECT 'area' AS kind, area_code AS key, max({valid_day('obs_date')}) AS latest
FROM case_reports WHERE {valid_day('obs_date')} IS NOT NULL GROUP BY area_code
UNION ALL
SELECT 'product' AS kind, CAST(product_id AS VARCHAR) AS key, max({valid_day('review_date')}) AS latest
FROM product_reviews WHERE {valid_day('review_date')} IS NOT NULL GROUP BY product_id"""
