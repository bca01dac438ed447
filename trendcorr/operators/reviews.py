"""Operators over landed product reviews (``product_reviews``).

A review may be loaded more than once (same ``review_id``, later
``loaded_at``).  Most steps work on :func:`first_loads`: one row per review,
its earliest load, kept when ``review_date`` is a valid ISO day.  Equal texts
under different ids are different reviews.

Scale notes: the review table is the big one and one product holds a large
share of it.  Counts need no text, so :func:`valid_review_flags` turns texts
into flags before any shuffle.  Everything here is a per-row expression or an
aggregation with map-side partial aggregation; the only keyed windows run on
pre-aggregated, time-bucketed rows (see :func:`prior_max`), never on all
reviews of a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, iso_date, week_start
from trendcorr.functions.text import (DEFAULT_KEYWORDS, is_blank_or_placeholder,
                                      keyword_flag, remove_emoji, strip_text)
from trendcorr.operators.scent import scent_loss_phrase
from trendcorr.operators.series import fill_weeks, keyword_matches


def first_loads(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: the row with the earliest ``loaded_at``.

    Rows equal in ``(review_id, loaded_at)`` are copies, so the choice among
    them does not matter.  One shuffle on ``review_id``.
    """
    first = F.min(F.struct("loaded_at", "product_id", "review_date", "review"))
    return (reviews.groupBy("review_id").agg(first.alias("r"))
            .select("review_id", "r.product_id", "r.review_date", "r.review",
                    "r.loaded_at"))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """First loads whose ``review_date`` is a valid day, with ``date`` parsed.

    Columns: review_id, product_id, date, review, loaded_at.
    """
    return (first_loads(reviews)
            .withColumn("date", iso_date("review_date"))
            .where(F.col("date").isNotNull())
            .select("review_id", "product_id", "date", "review", "loaded_at"))


def text_flags(rows: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Replace ``review`` by ``has_text`` and ``matches`` (it contains a keyword)."""
    return (rows.withColumn("has_text", F.col("review").isNotNull())
            .withColumn("matches", F.coalesce(keyword_flag("review", keywords), F.lit(False)))
            .drop("review"))


def _load_order() -> Column:
    """Load time as a number; a NULL time comes first."""
    return F.coalesce(F.unix_micros("loaded_at"), F.lit(-(1 << 63)))


def valid_review_flags(reviews: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The reviews of :func:`valid_reviews` with :func:`text_flags` in place of their text.

    Only columns of fixed width reach the shuffle on ``review_id``, so Spark
    plans a hash aggregation without sorts.
    """
    rows = text_flags(reviews.select("review_id", "product_id", "review", "loaded_at",
                                     iso_date("review_date").alias("date")), keywords)
    columns = ("product_id", "date", "has_text", "matches", "loaded_at")
    return (rows.groupBy("review_id").agg(*[F.min_by(c, _load_order()).alias(c) for c in columns])
            .where(F.col("date").isNotNull()))


def scent_loss_reviews(reviews: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Valid reviews that hold a keyword or complain of missing scent, told apart by ``complains``.

    ``phrase`` has the words of the complaint.  Texts are judged where they are read; only their phrases are
    shuffled.  A review is its first load.
    """
    phrase = scent_loss_phrase(F.col("review"))
    rows = text_flags(reviews.select("review_id", "product_id", "review", "loaded_at", phrase.alias("phrase"),
                                     iso_date("review_date").alias("date")), keywords)
    first = F.min(F.struct(_load_order(), "product_id", "date", "matches", "phrase"))
    return (rows.groupBy("review_id").agg(first.alias("r"))
            .where("r.date is not null and (r.matches or r.phrase is not null)")
            .select("review_id", "r.product_id", "r.date", "r.matches", F.col("r.phrase").isNotNull().alias("complains"),
                    "r.phrase"))


def first_load_matches(trackers: DataFrame, loads: DataFrame, flags: DataFrame) -> DataFrame:
    """:func:`keyword_matches` for reviews that may be loaded more than once.

    ``loads`` holds all loads and ``flags`` the first load of each valid
    review.  Texts are matched where they are read; only ids and times are
    shuffled to find out whether the matching load is the first one.
    """
    found = keyword_matches(trackers, loads.select("review_id", "product_id", "review", "loaded_at"))
    found = found.groupBy("review_id", "product_id", "keywords").agg(
        F.min(_load_order()).alias("first_match"))
    return (flags.select("review_id", "product_id", "date", _load_order().alias("first_match"))
            .join(found, ["review_id", "product_id", "first_match"]))


def after_mark(df: DataFrame, mark: str | Column = DEFAULT_MARK,
               date_col: str = "date") -> DataFrame:
    """Rows strictly after ``mark`` (a literal day or a per-row column)."""
    m = F.lit(mark).cast("date") if isinstance(mark, str) else mark
    return df.where(F.col(date_col) > m)


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Every row with ``review_day`` (strict ISO day or NULL) and a ``bad`` flag."""
    day = iso_date("review_date")
    return reviews.select(
        "review_id", "loaded_at", day.alias("review_day"),
        (F.col("review_date").isNotNull() & day.isNull()).alias("bad"))


def strip_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "loaded_at", strip_text("review").alias("stripped"))


def remove_review_emoji(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "loaded_at", remove_emoji("review").alias("cleaned"))


def drop_blank_text(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Drop rows whose text is NULL, blank or the photo placeholder."""
    return df.where(F.col(text_col).isNotNull() & ~is_blank_or_placeholder(text_col))


def flag_reviews(reviews: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    return reviews.select("review_id", "loaded_at",
                          keyword_flag("review", keywords).alias("flag"))


def filter_flagged(df: DataFrame, keywords: str = DEFAULT_KEYWORDS,
                   text_col: str = "review") -> DataFrame:
    """Rows whose text contains a keyword (NULL text is dropped)."""
    return df.where(keyword_flag(text_col, keywords))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The stored review table: one row per valid review with cleaned text.

    Blank and placeholder texts are dropped; kept texts are stripped and then
    emoji are removed, so an emoji-only review stays as ''.
    """
    valid = drop_blank_text(valid_reviews(reviews))
    return valid.select("review_id", "product_id", "date",
                        remove_emoji(strip_text("review")).alias("review"))


def daily_review_counts(flags: DataFrame, mark: str | Column | None = DEFAULT_MARK,
                        keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Reviews and keyword matches per key and day, in one aggregation over :func:`text_flags`.

    ``num_negative_reviews`` counts non-null texts (blank ones included);
    ``num_no_scent_reviews`` counts texts with a keyword, each once.
    """
    df = after_mark(flags, mark) if mark is not None else flags
    return (df.groupBy(*keys, "date")
            .agg(F.count_if("has_text").alias("num_negative_reviews"),
                 F.count_if("matches").alias("num_no_scent_reviews")))


def daily_count(flags: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Reviews with non-null text per key and day (days with only NULL texts give 0)."""
    return flags.groupBy(*keys, "date").agg(F.count_if("has_text").alias("n"))


def daily_match_count(flags: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Matching reviews per key and day; days without a match have no row."""
    return flags.where("matches").groupBy(*keys, "date").agg(F.count("*").alias("matches"))


def join_daily_counts(totals: DataFrame, matches: DataFrame,
                      keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Left-join daily matches onto daily totals; a missing match count is 0."""
    return (totals.join(matches, [*keys, "date"], "left")
            .withColumn("matches", F.coalesce("matches", F.lit(0).cast("bigint"))))


def weekly_review_activity(flags: DataFrame, mark: str | None = DEFAULT_MARK,
                           keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Reviews and matches per key and Monday week, empty weeks as zeros.

    The week range of a key runs from its first to its last review week.
    """
    df = after_mark(flags, mark) if mark is not None else flags
    weekly = (df.withColumn("week", week_start("date"))
              .groupBy(*keys, "week")
              .agg(F.count_if("has_text").alias("reviews"), F.count_if("matches").alias("matches")))
    return fill_weeks(weekly, keys, measures=("reviews", "matches"))


def keyword_share_by_week(activity: DataFrame,
                          keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Share of matching reviews per key and week, for weeks with reviews."""
    return (activity.where(F.col("reviews") > 0)
            .select(*keys, "week",
                    (F.col("matches") / F.col("reviews")).cast("double").alias("share")))


def repeated_review_loads(reviews: DataFrame) -> DataFrame:
    """Reviews loaded two or more times, with load count and first/last load."""
    return (reviews.groupBy("review_id")
            .agg(F.count("*").alias("loads"),
                 F.min("loaded_at").alias("first_load"),
                 F.max("loaded_at").alias("last_load"))
            .where(F.col("loads") >= 2))


def prior_max(df: DataFrame, keys: tuple[str, ...], order_col: str, value_col: str,
              out_col: str, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows of the same keys whose
    ``order_col`` timestamp is strictly earlier (NULL when there are none).

    A window over all rows of a key would put a hot key into one task.  The
    scan is split in two levels instead: rows are grouped into time buckets
    (an hour by default), and each bucket keeps the earliest time of every
    value in it.  A window over the buckets of a key gives the max of all
    earlier buckets.  Inside its own bucket a row looks up the values that
    came earlier and exceed that max.  Windows and lists are bounded by the
    time span and the number of different values (days), not by the rows.
    """
    t = F.unix_micros(F.col(order_col))
    with_bucket = df.withColumn("_t", t).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(bucket_micros)))
    per_value = (with_bucket.where(F.col(value_col).isNotNull())
                 .groupBy(*keys, "_bucket", F.col(value_col).alias("value"))
                 .agg(F.min("_t").alias("since")))
    per_bucket = per_value.groupBy(*keys, "_bucket").agg(
        F.max("value").alias("_bucket_max"), F.collect_list(F.struct("value", "since")).alias("_values"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("_before_bucket")
    prefix = (per_bucket.withColumn("_before_bucket", F.max("_bucket_max").over(earlier_buckets))
              .withColumn("_values", F.filter("_values", lambda v: before.isNull() | (v["value"] > before)))
              .drop("_bucket_max"))
    earlier = F.filter("_values", lambda v: v["since"] < F.col("_t"))
    return (with_bucket.join(prefix, [*keys, "_bucket"], "left")
            .withColumn(out_col, F.greatest(before, F.array_max(earlier)["value"]))
            .drop("_t", "_bucket", "_values", "_before_bucket"))


def late_review_rows(valid: DataFrame) -> DataFrame:
    """Reviews whose day was already reached by an earlier load of the product.

    A strict daily mark skips them.  ``lag_days`` is the latest date among the
    product's earlier-loaded reviews minus the review's own date.
    """
    with_prior = prior_max(valid.select("review_id", "product_id", "date", "loaded_at"),
                           ("product_id",), "loaded_at", "date", "prior_latest")
    return (with_prior.where(F.col("prior_latest") >= F.col("date"))
            .select("review_id", "product_id", F.col("date").alias("review_date"),
                    F.datediff("prior_latest", "date").alias("lag_days")))


def review_marks(products: DataFrame, reviews: DataFrame,
                 default: str = DEFAULT_MARK) -> DataFrame:
    """Mark per product: its latest valid review day, else ``default``."""
    latest = (reviews.select("product_id", iso_date("review_date").alias("d"))
              .groupBy("product_id").agg(F.max("d").alias("latest")))
    return (products.select("product_id").join(latest, "product_id", "left")
            .select("product_id",
                    F.coalesce("latest", F.lit(default).cast("date")).alias("mark")))
