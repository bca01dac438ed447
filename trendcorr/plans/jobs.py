"""Incremental jobs: load past stored marks, merge case rows, rewrite the
weekly table, and the full refresh that rebuilds everything.

A mark is never stored on its own: it is the latest date already in the
target table (per product for reviews, per area for cases), or the default
when the table has no rows for the key.  Loading and advancing the mark are
therefore one commit, and dropping a table resets its marks.  An append may
read its own target (for marks and stored ids): the target's files are listed
when the write is planned, so the new files are never read back.  A rewrite of
a table it reads is checkpointed first, so it never reads its own output.

Plain Parquet tables assume one writer per table.  A failure inside a commit
is recovered by :func:`full_refresh`, which rebuilds all targets from the
inputs.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, utc_date
from trendcorr.functions.text import remove_emoji
from trendcorr.operators import crawl as cr
from trendcorr.operators.cases import case_quarantine, case_series
from trendcorr.operators.feeds import feed_case_series, feed_quarantine
from trendcorr.operators.reviews import (clean_reviews, daily_review_counts, text_flags,
                                          valid_reviews)
from trendcorr.plans.weekly import weekly_correlation
from trendcorr.session import checkpoint_root, new_work_dir
from trendcorr.sources import catalog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobTables:
    """Names of the target tables of one job database.

    ``prefix`` names a second set of the tables that a full refresh rebuilds.
    """

    database: str
    prefix: str = ""

    @property
    def reviews(self) -> str:
        return f"{self.database}.{self.prefix}reviews"

    @property
    def daily_cases(self) -> str:
        return f"{self.database}.{self.prefix}daily_cases"

    @property
    def weekly(self) -> str:
        return f"{self.database}.{self.prefix}weekly_correlation"

    @property
    def quarantine(self) -> str:
        return f"{self.database}.quarantine"

    @property
    def daily_counts(self) -> str:
        return f"{self.database}.daily_review_counts"

    @property
    def page_reviews(self) -> str:
        return f"{self.database}.page_reviews"

    @property
    def crawled_reviews(self) -> str:
        return f"{self.database}.crawled_reviews"

    @property
    def page_status(self) -> str:
        return f"{self.database}.page_status"

    def targets(self) -> list[str]:
        return [self.reviews, self.daily_cases, self.weekly]


def new_job_database(spark: SparkSession, label: str) -> JobTables:
    """A fresh database in a new folder under the shared checkpoint folder."""
    location = new_work_dir(spark, label)
    name = f"trendcorr_{label}_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, location)
    return JobTables(name)


def create_targets(spark: SparkSession, tables: JobTables) -> None:
    """Create missing target tables with their fixed schemas."""
    catalog.create_table(spark, tables.reviews, catalog.REVIEWS_SCHEMA)
    catalog.create_partitioned_table(spark, tables.daily_cases, catalog.DAILY_CASES_SCHEMA, "month")
    catalog.create_table(spark, tables.weekly, catalog.WEEKLY_SCHEMA)
    catalog.create_table(spark, tables.quarantine, catalog.QUARANTINE_SCHEMA)


def stored_marks(spark: SparkSession, table: str, keys: tuple[str, ...],
                 date_col: str) -> DataFrame:
    """Latest stored date per key (one row per key, read before any new append)."""
    return spark.table(table).groupBy(*keys).agg(F.max(date_col).alias("_mark"))


def append_after_marks(batch: DataFrame, table: str, keys: tuple[str, ...] = ("product_id",),
                       date_col: str = "date", default: str = DEFAULT_MARK,
                       id_col: str | None = None) -> int:
    """Append rows dated strictly after their key's stored mark; return the count.

    With ``id_col``, rows whose id is already stored are skipped too.  An
    empty batch appends nothing and leaves every mark as it was.
    """
    spark = batch.sparkSession
    marks = stored_marks(spark, table, keys, date_col)
    rows = (batch.join(marks, list(keys), "left")
            .where(F.col(date_col) > F.coalesce("_mark", F.lit(default).cast("date")))
            .drop("_mark"))
    if id_col is not None:
        # An append never sees its own new files: the scan of the stored ids
        # is listed when the write is planned.
        rows = rows.join(spark.table(table).select(id_col), id_col, "left_anti")
    return catalog.append_rows(rows, table)


def merge_cases(spark: SparkSession, reports: DataFrame, table: str) -> int:
    """Merge raw case rows into the daily case table by (area_code, obs_date).

    Only months in which a key's winner changes are rewritten; exact repeats
    and older loads change nothing.  Returns the number of changed keys (0
    means the table was left untouched).
    """
    checkpoint_root(spark)
    incoming = with_month(case_series(reports)).checkpoint(eager=True)
    current = spark.table(table).where(F.col("month").isin([*month_counts(incoming)]))
    cur = current.select("area_code", "obs_date",
                         F.struct("loaded_at", "number_of_cases").alias("_cur"))
    changed = (incoming.join(cur, ["area_code", "obs_date"], "left")
               .where(F.col("_cur").isNull() |
                      (F.struct("loaded_at", "number_of_cases") > F.col("_cur")))
               .drop("_cur")
               .checkpoint(eager=True))
    months = month_counts(changed)
    if not months:
        return 0
    kept = (current.where(F.col("month").isin([*months]))
            .join(changed.select("area_code", "obs_date"), ["area_code", "obs_date"], "left_anti"))
    merged = kept.unionByName(changed).checkpoint(eager=True)
    catalog.overwrite_partitions(merged.hint("rebalance", "month"), table)
    return sum(months.values())


def with_month(cases: DataFrame) -> DataFrame:
    """Add the first day of each row's month, by which the daily case table is partitioned."""
    return cases.withColumn("month", F.trunc("obs_date", "month"))


def month_counts(cases: DataFrame) -> dict[date, int]:
    """Number of rows per month."""
    return {month: rows for month, rows in cases.groupBy("month").count().collect()}


def upsert_case_series(spark: SparkSession, reports: DataFrame, tables: JobTables,
                       batch_unit: str = "year") -> DataFrame:
    """Merge landed case reports into the daily case table in load-time batches.

    Batches are the UTC ``batch_unit`` periods of ``loaded_at``, oldest
    first; invalid days and null counts go to the quarantine table.  Any
    batching gives the same final table.  Returns the daily case table.
    """
    create_targets(spark, tables)
    for start, end in load_periods(reports, batch_unit):
        batch = reports.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        merge_cases(spark, batch, tables.daily_cases)
        quarantine_cases(spark, batch, tables.quarantine)
    return spark.table(tables.daily_cases)


def quarantine_cases(spark: SparkSession, reports: DataFrame, table: str) -> int:
    """Record case rows with invalid days or null counts (once per distinct row)."""
    bad = case_quarantine(reports).select(
        F.lit("case_reports").alias("source"),
        F.concat_ws("|", "area_code", F.coalesce("obs_date", F.lit("")),
                    F.col("loaded_at").cast("string")).alias("key"),
        "reason").distinct()
    known = spark.table(table).select("source", "key")
    return catalog.append_rows(bad.join(known, ["source", "key"], "left_anti"), table)


def weekly_refresh_job(spark: SparkSession, trackers: DataFrame, product_reviews: DataFrame,
                       case_reports: DataFrame, tables: JobTables,
                       recover: bool = True) -> DataFrame:
    """The scheduled run.

    1. create missing targets;
    2. append cleaned reviews dated after each product's mark;
    3. merge case rows into the daily case table;
    4. rewrite the weekly correlation table from the stored reviews, the
       daily cases and the trackers.

    The weekly table is rewritten from each tracker's start date, so an
    unfinished last week heals on the next run.  Returns the weekly table.
    """
    try:
        create_targets(spark, tables)
        new_reviews = append_after_marks(clean_reviews(product_reviews), tables.reviews,
                                         id_col="review_id")
        changed_cases = merge_cases(spark, case_reports, tables.daily_cases)
        quarantine_cases(spark, case_reports, tables.quarantine)
        # Always rewritten: trackers may have changed, or an earlier run may
        # have stopped between the loads and this step.
        weekly = weekly_correlation(trackers, spark.table(tables.reviews),
                                    spark.table(tables.daily_cases))
        written = catalog.overwrite_table(weekly, tables.weekly)
        log.info("weekly run: %d reviews, %d case days, %d weekly rows",
                 new_reviews, changed_cases, written)
    except AnalysisException:
        raise  # the input lacks a table or column; a rebuild would fail as well
    except Exception:
        if not recover:
            raise
        log.exception("weekly run failed; rebuilding all targets")
        return full_refresh(spark, trackers, product_reviews, case_reports, tables)
    return spark.table(tables.weekly)


def full_refresh(spark: SparkSession, trackers: DataFrame, product_reviews: DataFrame,
                 case_reports: DataFrame, tables: JobTables) -> DataFrame:
    """Reload everything from the initial marks and replace the target tables.

    The new tables are built beside the old ones, which are dropped only once
    the build is complete: if it fails, the stored data stays as it was.
    """
    fresh = JobTables(tables.database, f"rebuild_{uuid.uuid4().hex[:8]}_")
    try:
        weekly_refresh_job(spark, trackers, product_reviews, case_reports, fresh, recover=False)
    except Exception:
        catalog.drop_tables(spark, fresh.targets())
        raise
    for new, old in zip(fresh.targets(), tables.targets()):
        catalog.replace_table(spark, old, new)
    return spark.table(tables.weekly)


def ingest_cases_job(spark: SparkSession, feeds: DataFrame, tables: JobTables,
                     default: str = DEFAULT_MARK) -> int:
    """Append new daily cumulative rows from API responses past each area's mark.

    Unusable responses go to the quarantine table with their reason; a rerun
    on the same responses appends nothing.
    """

    create_targets(spark, tables)
    bad = feed_quarantine(feeds).select(
        F.lit("case_feeds").alias("source"), F.col("feed_id").cast("string").alias("key"),
        "reason")
    known = spark.table(tables.quarantine).select("source", "key")
    catalog.append_rows(bad.join(known, ["source", "key"], "left_anti"), tables.quarantine)
    return append_after_marks(with_month(feed_case_series(feeds, default)), tables.daily_cases,
                              keys=("area_code",), date_col="obs_date", default=default)


def append_daily_counts(flags: DataFrame, table: str, default: str = DEFAULT_MARK) -> int:
    """Append per-product daily counts for days after each product's stored mark."""

    catalog.create_table(flags.sparkSession, table, catalog.DAILY_COUNTS_SCHEMA)
    marks = stored_marks(flags.sparkSession, table, ("product_id",), "date")
    batch = (flags.join(marks, "product_id", "left")
             .where(F.col("date") > F.coalesce("_mark", F.lit(default).cast("date")))
             .drop("_mark"))
    return catalog.append_rows(daily_review_counts(batch, mark=None), table)


def load_periods(loads: DataFrame, unit: str) -> list[tuple[Column, Column]]:
    """Start and end (exclusive) of the UTC periods that hold loads, oldest first.

    Both are constants, so a filter on ``loaded_at`` between them reaches the
    scan and skips files and row groups of other periods.
    """
    starts = (loads.select(F.trunc(utc_date("loaded_at"), unit).alias("start"))
              .where("start is not null").distinct().orderBy("start")
              .select(F.date_format("start", "yyyy-MM-dd").alias("start"),
                      F.date_format(F.add_months("start", {"month": 1, "year": 12}[unit]),
                                    "yyyy-MM-dd").alias("end")).collect())
    return [tuple(F.lit(f"{day} 00:00:00 UTC").cast("timestamp") for day in row) for row in starts]


def incremental_append(spark: SparkSession, product_reviews: DataFrame, table: str,
                       default: str = DEFAULT_MARK) -> int:
    """Replay the landed reviews month by month (by UTC load month), appending
    each batch past the stored marks; return the total rows appended.

    Only a review's earliest row over all batches counts: if that has no valid
    day, later loads of the review are not appended either.  Those rows are
    found once, without reviews that the table already has, and stored sorted by
    load time, so a batch reads its own files and needs no look at stored ids.
    """
    catalog.create_table(spark, table, catalog.REVIEWS_SCHEMA)
    folder = new_work_dir(spark, "first-loads")
    new = valid_reviews(product_reviews).join(spark.table(table).select("review_id"), "review_id", "left_anti")
    new.repartitionByRange("loaded_at", "review_id").sortWithinPartitions("loaded_at").write.parquet(folder)
    landed = spark.read.parquet(folder)
    total = 0
    for start, end in load_periods(landed, "month"):
        batch = landed.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        total += append_after_marks(batch.drop("loaded_at"), table, default=default)
    return total


def ingest_reviews_job(spark: SparkSession, pages: DataFrame, tables: JobTables,
                       default: str = DEFAULT_MARK, max_pages: int | None = None,
                       as_of: date | None = None) -> int:
    """Turn crawled pages into cleaned review rows past each product's mark.

    Steps: select texts and dates from the HTML (once per page), pair them by
    position, cut each crawl at its mark, append the rows (which advances
    the product's mark) and rewrite the per-page status table.  ``max_pages``
    bounds the pages read per crawl.  With ``as_of``, the day of the run, products
    whose mark has reached that day are left out before any page is parsed.
    Returns the rows appended.
    """

    checkpoint_root(spark)
    catalog.create_table(spark, tables.page_reviews, catalog.PAGE_REVIEWS_SCHEMA)
    catalog.create_table(spark, tables.page_status, catalog.PAGE_STATUS_SCHEMA)
    marks = stored_marks(spark, tables.page_reviews, ("product_id",), "date") \
        .withColumnRenamed("_mark", "mark")
    if as_of is not None:
        pages = cr.pages_due(pages, marks, as_of, default)
    parts = cr.page_parts(pages, error_pages_count=False, max_pages=max_pages)
    parts = parts.checkpoint(eager=True)
    trimmed = cr.trim_surplus_dates(parts)
    pairs = cr.pair_by_position(trimmed)
    crawl_marks = cr.crawl_marks(parts, pairs, marks, default).checkpoint(eager=True)
    rows = (pairs.join(crawl_marks, "crawl_id")
            .where((F.col("date_page_no") <= F.col("stop_page")) &
                   (F.col("date") > F.col("mark")))
            .select("crawl_id", "product_id", "position", "date",
                    remove_emoji("review").alias("review")))
    appended = catalog.append_rows(rows, tables.page_reviews)
    catalog.overwrite_table(cr.page_status(parts, crawl_marks), tables.page_status)
    return appended


def append_crawled_reviews(pages: DataFrame, table: str, default: str = DEFAULT_MARK) -> int:
    """Append the reviews of crawled pages that ``table`` doesn't hold yet, however old they are; return their number."""
    spark = pages.sparkSession
    catalog.create_table(spark, table, catalog.CRAWLED_REVIEWS_SCHEMA)
    keys = ["product_id", "review_id"]
    return catalog.append_rows(cr.crawled_reviews(pages, default).join(spark.table(table).select(*keys), keys, "left_anti"), table)


def weekly_job_from_raw(spark: SparkSession, trackers: DataFrame, pages: DataFrame,
                        feeds: DataFrame, tables: JobTables,
                        default: str = DEFAULT_MARK) -> DataFrame:
    """The whole job from raw inputs.

    1. ingest cases from the API responses into the daily case table;
    2. ingest reviews from the crawled pages;
    3. append daily review counts (default keywords) past each product's mark;
    4. rewrite the weekly correlation table from the two stored series.

    A line paired in two crawls counts in each.  Returns the weekly table.
    """

    ingest_cases_job(spark, feeds, tables, default)
    ingest_reviews_job(spark, pages, tables, default)
    page_rows = spark.table(tables.page_reviews)
    append_daily_counts(text_flags(page_rows.select("product_id", "date", "review")),
                        tables.daily_counts, default)
    weekly = weekly_correlation(trackers, page_rows, spark.table(tables.daily_cases))
    create_targets(spark, tables)
    catalog.overwrite_table(weekly, tables.weekly)
    return spark.table(tables.weekly)
