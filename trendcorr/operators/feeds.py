"""Operators over raw case-history API responses (``case_feeds``).

Each response body is JSON whose ``All.dates`` object maps a day to a
cumulative count, newest day first.  Responses can be unusable (error status,
null or truncated body, missing members); they are set aside with a reason
and never stop a job.  When several usable responses give the same area and
day, the one fetched last wins, ties to the larger ``feed_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, iso_date
from trendcorr.functions.payload import parse_case_payload


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when usable) and ``dates`` (MAP<STRING,BIGINT>); drop the body.

    Of a key repeated within an object the last value counts.  Spark rejects such bodies unless told otherwise, so
    this sets the session's option for it.
    """
    feeds.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse_case_payload(F.col("body"), F.col("http_status"))
    return (feeds.withColumn("_p", parsed)
            .select("feed_id", "area_code", "fetched_at", "http_status",
                    F.col("_p.reason").alias("reason"), F.col("_p.dates").alias("dates")))


def json_member(feeds: DataFrame, strict: bool = False) -> DataFrame:
    """``All.dates`` of every response with status 200, with a ``valid`` flag.

    With ``strict=True`` the query fails on the first invalid response.
    """
    ok = parse_feeds(feeds.where(F.col("http_status") == 200))
    valid = F.col("reason").isNull()
    out = ok.select("feed_id", "area_code", valid.alias("valid"), "dates")
    if strict:
        fail = F.raise_error(F.concat(F.lit("unusable case response, feed_id="),
                                      F.col("feed_id").cast("string")))
        out = out.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(fail))
    return out


def feed_quarantine(feeds: DataFrame) -> DataFrame:
    """Unusable responses with the first reason that applies."""
    return (parse_feeds(feeds).where(F.col("reason").isNotNull())
            .select("feed_id", "area_code", "http_status", "reason"))


def map_to_rows(feeds: DataFrame) -> DataFrame:
    """One row per entry of ``All.dates`` of each usable response, key text unchanged."""
    usable = parse_feeds(feeds).where(F.col("reason").isNull())
    return usable.select("feed_id", "area_code",
                         F.explode("dates").alias("obs_date", "number_of_cases"))


def feed_entries(feeds: DataFrame, mark: str | Column | None = DEFAULT_MARK) -> DataFrame:
    """Usable entries with a valid day (after ``mark``) and an integer value,
    with the fetch time and feed id that decide between responses."""
    usable = parse_feeds(feeds).where(F.col("reason").isNull())
    entries = (usable.select("feed_id", "area_code", "fetched_at",
                             F.explode("dates").alias("day_text", "number_of_cases"))
               .withColumn("obs_date", iso_date("day_text"))
               .where(F.col("obs_date").isNotNull() & F.col("number_of_cases").isNotNull()))
    if mark is not None:
        m = F.lit(mark).cast("date") if isinstance(mark, str) else mark
        entries = entries.where(F.col("obs_date") > m)
    return entries.select("feed_id", "area_code", "fetched_at", "obs_date", "number_of_cases")


def ingest_cases(feeds: DataFrame, mark: str | Column | None = DEFAULT_MARK) -> DataFrame:
    """Daily cumulative rows per area after ``mark``: one per (area_code, obs_date),
    taken from the latest fetch (ties to the larger feed_id)."""
    win = F.max(F.struct("fetched_at", "feed_id", "number_of_cases"))
    return (feed_entries(feeds, mark).groupBy("area_code", "obs_date").agg(win.alias("w"))
            .select("area_code", "obs_date", F.col("w.number_of_cases").alias("number_of_cases")))


def feed_case_series(feeds: DataFrame, mark: str | Column | None = DEFAULT_MARK) -> DataFrame:
    """:func:`ingest_cases` shaped like a landed case series (with a load time)."""
    win = F.max(F.struct("fetched_at", "feed_id", "number_of_cases"))
    return (feed_entries(feeds, mark).groupBy("area_code", "obs_date").agg(win.alias("w"))
            .select("area_code", "obs_date", F.col("w.number_of_cases").alias("number_of_cases"),
                    F.col("w.fetched_at").alias("loaded_at")))


def stop_on_http_error(feeds: DataFrame) -> DataFrame:
    """The same responses, but reading one that came with an HTTP error status (or none) stops the job."""
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False))
    message = F.concat(F.lit("case API answered with status "), F.coalesce(F.col("http_status").cast("string"), F.lit("none")),
                       F.lit(" for area "), F.coalesce("area_code", F.lit("?")), F.lit(", feed_id="),
                       F.col("feed_id").cast("string"))
    return feeds.withColumn("http_status", F.when(answered, F.col("http_status")).otherwise(F.raise_error(message).cast("int")))


def load_runs(feeds: DataFrame, mark: str = DEFAULT_MARK, strict: bool = False) -> DataFrame:
    """What each response adds when an area's responses are loaded one after another, strictly past its mark.

    A response adds its days after the mark that have a whole number; the mark then moves to the latest of them.  So
    the mark before a load is the latest usable day of all earlier loads, and no load has to wait for another.  A
    failed response adds nothing.  With ``strict`` an HTTP error status stops the job.
    """
    parsed = parse_feeds(stop_on_http_error(feeds) if strict else feeds)
    # The days of a response stay together in an array, so a window holds one row per response of an area.
    days = F.transform(F.map_keys(F.map_filter("dates", lambda _, n: n.isNotNull())), iso_date)
    loads = parsed.select("feed_id", "area_code", "fetched_at", F.col("reason").isNotNull().alias("failed"),
                          F.filter(F.coalesce(days, F.array().cast("array<date>")), lambda d: d.isNotNull()).alias("days"))
    in_order = Window.partitionBy("area_code").orderBy("fetched_at", "feed_id")
    start = F.lit(mark).cast("date")
    before = F.max(F.array_max("days")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = loads.withColumn("before", F.greatest(start, before))
    return marked.select(
        "feed_id", "area_code", "failed",
        F.size(F.filter("days", lambda d: d > F.col("before"))).cast("bigint").alias("inserted"),
        F.greatest("before", F.array_max("days")).alias("mark"))
