"""Operators over crawled review pages (``review_pages``).

A crawl fetches pages 1..n of one product's review listing, newest first.
Each page holds two leading highlighted-review date spans, then up to ten
reviews with a date span and a text block.  Texts and dates are related only
by position, as on the page:

* a page's text blocks are joined and split into lines; stripped lines that
  are blank or the photo placeholder are dropped;
* the first two date spans of every page are skipped; every written date in
  the others is a date;
* walking the pages, a page's dates are appended and then dates are removed
  from the end while there are more dates than lines so far;
* the nth kept date pairs with the nth line of the crawl.  A multi-line review
  becomes several rows and a dropped placeholder shifts later texts onto
  earlier dates; that is the pairing rule, not an accident of this code.

Everything runs per page (one row with small arrays, the HTML dropped right
after parsing) and per crawl with windows over its pages; the pairing is an
equi-join on (crawl_id, position).  Marks go from crawl to crawl of a product
(:func:`crawl_marks`) without one task that holds all its crawls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, extract_dates
from trendcorr.functions.text import clean_lines, remove_emoji, split_lines, strip_text
from trendcorr.operators.marks import NEVER, day_or_never, walk_marks
from trendcorr.operators.reviews import drop_blank_text
from trendcorr.session import checkpoint_root
from trendcorr.sources.html import html_reviews, html_select_text

_PAGE_KEYS = ("page_id", "product_id", "crawl_id", "page_no", "fetched_at", "http_status")


def _mark_col(mark: str | Column) -> Column:
    return F.lit(mark).cast("date") if isinstance(mark, str) else mark


def page_parts(pages: DataFrame, error_pages_count: bool = True,
               max_pages: int | None = None) -> DataFrame:
    """One row per page with its texts, lines, dates and found days.

    Columns: page ids, ``has_html``, ``texts``, ``dates`` (raw selections),
    ``lines`` (split), ``kept_lines`` (stripped, non-blank, non-placeholder),
    ``review_dates`` (date texts after the first two), ``found`` (dates written
    in them, in order) and ``last`` (the last found date).

    With ``error_pages_count=False`` a page whose status is not 200 counts as
    empty.  ``max_pages`` bounds the pages read per crawl.
    """
    src = pages
    if max_pages is not None:
        src = src.where(F.col("page_no") <= F.lit(max_pages))
    usable = F.col("html").isNotNull()
    if not error_pages_count:
        usable = usable & (F.col("http_status") == 200)
    src = src.select(*_PAGE_KEYS, usable.alias("has_html"),
                     F.when(usable, F.col("html")).alias("html"))
    parsed = html_select_text(src, keep=(*_PAGE_KEYS, "has_html"))
    review_dates = F.filter("dates", lambda _, i: i >= 2)
    found = F.flatten(F.transform(review_dates, lambda d: extract_dates(d)))
    return (parsed
            .withColumn("lines", F.when(F.col("has_html"), split_lines("texts"))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("kept_lines", clean_lines("lines"))
            .withColumn("review_dates", review_dates)
            .withColumn("found", found)
            .withColumn("last", F.when(F.size("found") > 0, F.element_at("found", -1))))


def trim_surplus_dates(parts: DataFrame) -> DataFrame:
    """Add ``kept`` (how many of the page's dates stay) and ``kept_before``.

    With R and S the running counts of lines and dates through a page, the
    walk keeps ``K = S + min(0, min over earlier-or-same pages of (R - S))``
    dates in total, so a page keeps ``K - K_before`` of its dates (a prefix).
    """
    upto = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, 0)
    by_page = Window.partitionBy("crawl_id").orderBy("page_no")
    return (parts
            .withColumn("_r", F.sum(F.size("kept_lines")).over(upto))
            .withColumn("_s", F.sum(F.size("found")).over(upto))
            .withColumn("_d", F.least(F.lit(0), F.min(F.col("_r") - F.col("_s")).over(upto)))
            .withColumn("_k", F.col("_s") + F.col("_d"))
            .withColumn("kept_before", F.coalesce(F.lag("_k").over(by_page), F.lit(0))
                        .cast("bigint"))
            .withColumn("kept", (F.col("_k") - F.col("kept_before")).cast("int"))
            .withColumn("lines_before", (F.col("_r") - F.size("kept_lines")).cast("bigint"))
            .drop("_r", "_s", "_d", "_k"))


def pages_until_mark(parts: DataFrame, mark: str | Column = DEFAULT_MARK) -> DataFrame:
    """Pages of each crawl up to and including the first whose last date is on
    or before ``mark``; pages without dates never stop the walk."""
    stops = F.min(F.when(F.col("last") <= _mark_col(mark), F.col("page_no"))).over(
        Window.partitionBy("crawl_id"))
    return (parts.withColumn("_stop", stops)
            .where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop")))
            .drop("_stop"))


def pair_by_position(trimmed: DataFrame) -> DataFrame:
    """Pair the nth kept date with the nth line of each crawl.

    Columns: crawl_id, product_id, position (from 1), date, review and
    ``date_page_no`` (the page the date came from).
    """
    texts = trimmed.select(
        "crawl_id", F.posexplode("kept_lines").alias("_i", "review"),
        "lines_before").select(
        "crawl_id", (F.col("lines_before") + F.col("_i") + 1).alias("position"), "review")
    dates = trimmed.select(
        "crawl_id", "product_id", "page_no", "kept_before", "kept",
        F.posexplode("found").alias("_i", "date")).where(F.col("_i") < F.col("kept")).select(
        "crawl_id", "product_id", (F.col("kept_before") + F.col("_i") + 1).alias("position"),
        "date", F.col("page_no").alias("date_page_no"))
    return dates.join(texts, ["crawl_id", "position"]).select(
        "crawl_id", "product_id", "position", "date", "review", "date_page_no")


def crawl_summary(parts: DataFrame) -> DataFrame:
    """Per crawl: pages, failed pages, review lines, dates and their range."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | ~F.col("has_html")
    return (parts.groupBy("crawl_id", "product_id")
            .agg(F.count("*").alias("pages"),
                 F.count_if(failed).alias("failed"),
                 F.sum(F.size("kept_lines")).cast("bigint").alias("lines"),
                 F.sum(F.size("found")).cast("bigint").alias("dates"),
                 F.max(F.array_max("found")).alias("newest"),
                 F.min(F.array_min("found")).alias("oldest")))


def crawl_moves(pages: DataFrame) -> DataFrame:
    """How each crawl moves the mark of its product (see :mod:`trendcorr.operators.marks`).

    ``pages`` has one row per page with its last found date (``last``) and the latest date paired on it (``top``).
    A crawl reads up to the first page that reaches the mark, so only pages whose last date is older than on all
    pages before them are steps; older marks than theirs are never reached and let the crawl read all pages.
    """
    upto = Window.partitionBy("crawl_id").orderBy("page_no")
    low = F.col("oldest")
    steps = (pages.withColumn("oldest", F.min("last").over(upto)).withColumn("newest", F.max("top").over(upto))
             .withColumn("before", F.lag("oldest").over(upto))
             .withColumn("step", F.when(low.isNotNull() & (F.col("before").isNull() | (low < F.col("before"))),
                                        F.struct(day_or_never("oldest").alias("start"), day_or_never("newest").alias("top")))))
    whole = F.struct(F.lit(NEVER).alias("start"), day_or_never(F.max("top")).alias("top"))
    return (steps.groupBy("product_id", "crawl_id")
            .agg(F.min("fetched_at").alias("at"), F.sort_array(F.concat(F.array(whole), F.collect_list("step"))).alias("steps"))
            .select(F.col("product_id").alias("key"), F.col("crawl_id").alias("id"), "at",
                    F.col("steps.start").alias("starts"), F.col("steps.top").alias("tops")))


def crawl_marks(parts: DataFrame, pairs: DataFrame,
                initial_marks: DataFrame | None = None,
                default: str = DEFAULT_MARK) -> DataFrame:
    """Mark and stop page of every crawl, each product's crawls taken in time order.

    A crawl's mark is the latest date kept from the product's earlier crawls
    (or the product's initial mark, else ``default``).
    """
    top = pairs.groupBy("crawl_id", F.col("date_page_no").alias("page_no")).agg(
        F.max("date").alias("top"))
    pages = (parts.select("product_id", "crawl_id", "page_no", "last", "fetched_at")
             .join(top, ["crawl_id", "page_no"], "left"))
    initial = parts.select("product_id").distinct()
    if initial_marks is not None:
        initial = initial.join(initial_marks.select("product_id", "mark"), "product_id", "left")
    else:
        initial = initial.withColumn("mark", F.lit(None).cast("date"))
    initial = initial.select(F.col("product_id").alias("key"),
                             F.coalesce("mark", F.lit(default).cast("date")).alias("mark"))
    marks = walk_marks(crawl_moves(pages), initial).select(F.col("id").alias("crawl_id"), "mark")
    stop = F.min(F.when(F.col("last") <= F.col("mark"), F.col("page_no")))
    return (parts.select("crawl_id", "page_no", "last").join(marks, "crawl_id").groupBy("crawl_id", "mark")
            .agg(F.coalesce(stop, F.max("page_no")).alias("stop_page")))


def pages_due(pages: DataFrame, marks: DataFrame, as_of: date, default: str = DEFAULT_MARK) -> DataFrame:
    """The pages that a run on day ``as_of`` reads: those of products whose mark lies before that day."""
    done = marks.where(F.col("mark") >= F.lit(as_of)).select("product_id")
    return pages.where(F.lit(as_of) > F.lit(default).cast("date")).join(done, "product_id", "left_anti")


def crawl_reviews_after_mark(parts: DataFrame, initial_marks: DataFrame | None = None,
                             default: str = DEFAULT_MARK) -> DataFrame:
    """Pairs of each crawl cut at its mark: pages up to the stop page, dates
    strictly after the mark.

    ``parts`` is read twice (pairing and the walk), so it is checkpointed
    first: each page's HTML is parsed once.
    """
    checkpoint_root(parts.sparkSession)
    parts = parts.checkpoint(eager=True)
    trimmed = trim_surplus_dates(parts)
    pairs = pair_by_position(trimmed)
    marks = crawl_marks(parts, pairs, initial_marks, default)
    return (pairs.join(marks, "crawl_id")
            .where((F.col("date_page_no") <= F.col("stop_page")) & (F.col("date") > F.col("mark")))
            .select("crawl_id", "product_id", "position", "date", "review"))


def ingest_reviews(pages: DataFrame, initial_marks: DataFrame | None = None,
                   default: str = DEFAULT_MARK, max_pages: int | None = None) -> DataFrame:
    """Cleaned (crawl, product, position, date, review) rows after each product's mark.

    Error pages and pages without HTML add nothing; emoji are removed after
    pairing, so an emoji-only line stays as ''.
    """
    parts = page_parts(pages, error_pages_count=False, max_pages=max_pages)
    rows = crawl_reviews_after_mark(parts, initial_marks, default)
    return rows.withColumn("review", remove_emoji("review"))


def crawled_reviews(pages: DataFrame, mark: str = DEFAULT_MARK) -> DataFrame:
    """Each review of the crawled pages once, with the date written beside its own text.

    Of several pages with a review the latest counts.  Only then are reviews left out that have no date after
    ``mark`` or no text, so an older version never stands in for a review that was emptied.
    """
    version = F.struct("fetched_at", "page_id", -F.col("position"))
    date = F.try_element_at(F.flatten(F.transform("dates", lambda d: extract_dates(d))), F.lit(1))
    latest = (html_reviews(pages).select("product_id", "review_id", version.alias("version"),
                                         F.struct(date.alias("date"), F.get("texts", F.lit(0)).alias("review")).alias("found"))
              .groupBy("product_id", "review_id").agg(F.max_by("found", "version").alias("found")))
    return (drop_blank_text(latest.select("product_id", "review_id", "found.*").where(F.col("date") > _mark_col(mark)))
            .withColumn("review", remove_emoji(strip_text("review"))))


def page_status(parts: DataFrame, marks: DataFrame) -> DataFrame:
    """Per page: fetch status, whether the walk read it, and what it held."""
    return (parts.join(marks, "crawl_id", "left")
            .select("page_id", "crawl_id", "product_id", "page_no", "http_status", "has_html",
                    (F.col("page_no") <= F.col("stop_page")).alias("read"),
                    F.size("kept_lines").alias("lines"), F.size("found").alias("dates")))
