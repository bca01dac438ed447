"""Named queries over crawled review pages.

HTML cannot be parsed in SQL, so these queries have no reference statement;
tests check them against a direct page-by-page walk written in plain Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK
from trendcorr.functions.dates import extract_dates as find_dates
from trendcorr.operators import crawl as cr
from trendcorr.plans import jobs
from trendcorr.session import checkpoint_root
from trendcorr.sources.tables import Inputs
from trendcorr.sources.web import fetch_urls as fetch_pages
from trendcorr.sources.web import page_urls as make_page_urls

# Address template of a product's critical reviews, newest first.
REVIEW_PAGE_TEMPLATE = ("https://reviews.example.test/p/{product_id}/reviews"
                        "?filter=critical&sort=recent&page={page_no}")


def _parts(spark: SparkSession, root: str) -> DataFrame:
    return cr.page_parts(Inputs(spark, root).review_pages)


def html_select_text(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root).where("has_html").select("page_id", "texts", "dates")


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root).where("has_html").select("page_id", "lines")


def skip_leading_dates(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root).where("has_html").select("page_id", "review_dates")


def extract_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates written in each review date text, per page and 1-based position."""
    parts = _parts(spark, root).where("has_html")
    return (parts.select("page_id", F.posexplode("review_dates").alias("_i", "text"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("position"),
                    find_dates("text").alias("found")))


def pages_until_mark(spark: SparkSession, root: str) -> DataFrame:
    return cr.pages_until_mark(_parts(spark, root), DEFAULT_MARK).select(
        "crawl_id", "page_id", "page_no")


def trim_surplus_dates(spark: SparkSession, root: str) -> DataFrame:
    return cr.trim_surplus_dates(_parts(spark, root)).select(
        "page_id", "crawl_id", "kept", "kept_before")


def pair_by_position(spark: SparkSession, root: str) -> DataFrame:
    return cr.pair_by_position(cr.trim_surplus_dates(_parts(spark, root))).select(
        "crawl_id", "position", "date", "review")


def crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    return cr.crawl_summary(_parts(spark, root))


def crawled_review_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of crawled reviews, each with the date beside its own text."""
    table = jobs.new_job_database(spark, "crawled_reviews").crawled_reviews
    jobs.append_crawled_reviews(Inputs(spark, root).review_pages, table)
    return spark.table(table)


def crawl_reviews_after_mark(spark: SparkSession, root: str) -> DataFrame:
    return cr.crawl_reviews_after_mark(_parts(spark, root), None, DEFAULT_MARK)


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Run the page ingestion job into a fresh database and return its review rows."""
    tables = jobs.new_job_database(spark, "ingest_reviews")
    jobs.ingest_reviews_job(spark, Inputs(spark, root).review_pages, tables, DEFAULT_MARK)
    return spark.table(tables.page_reviews)


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Review page addresses 1..5 of every product."""
    return make_page_urls(Inputs(spark, root).products, REVIEW_PAGE_TEMPLATE, 5)


def fetch_urls(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the review page addresses of every product; keep status, body and error.

    Requests are spread over the session's default parallelism.  The result
    is written once (checkpointed) so later actions do not fetch again.
    """
    urls = page_urls(spark, root)
    fetched = fetch_pages(urls, partitions=spark.sparkContext.defaultParallelism)
    checkpoint_root(spark)
    return fetched.checkpoint(eager=True)


def weekly_job_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from raw inputs: API responses and crawled pages to the
    weekly correlation table."""
    src = Inputs(spark, root)
    tables = jobs.new_job_database(spark, "from_raw")
    return jobs.weekly_job_from_raw(spark, src.trackers, src.review_pages, src.case_feeds,
                                    tables)


PAGE_URLS_SQL = """
SELECT product_id, CAST(n AS INTEGER) AS page_no,
       'https://reviews.example.test/p/' || product_id ||
       '/reviews?filter=critical&sort=recent&page=' || n AS url
FROM products, range(1, 6) AS t(n)"""
