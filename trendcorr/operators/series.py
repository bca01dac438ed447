"""Time-series operators: week grids, case/review alignment per tracker, weekly
sums and the expanding correlation.

Every keyed window here runs on rows already aggregated to one per key and
day or week (a few hundred to a few thousand rows per key), never on raw
reviews or raw case loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import week_start
from trendcorr.functions.stats import partial_correlation, pearson
from trendcorr.functions.text import fold_case, keyword_list


def fill_weeks(weekly: DataFrame, keys: tuple[str, ...], week_col: str = "week",
               measures: tuple[str, ...] = ()) -> DataFrame:
    """Add a zero row for every empty week between each key's first and last week.

    Each row emits itself plus the empty weeks up to the next present week of
    its key (``lead`` over the key's weekly rows), so the input is read once
    and no grid has to be joined back.
    """
    w = Window.partitionBy(*keys).orderBy(week_col)
    nxt = F.col("_next")
    weeks = F.when(nxt.isNull(), F.array(F.col(week_col))).otherwise(
        F.sequence(F.col(week_col), F.date_sub(nxt, 7), F.expr("INTERVAL 7 DAYS")))
    others = [c for c in weekly.columns if c not in (*keys, week_col)]
    exploded = (weekly.withColumn("_next", F.lead(week_col).over(w))
                .select(*keys, F.col(week_col).alias("_present"), *others,
                        F.explode(weeks).alias(week_col)))
    present = F.col(week_col) == F.col("_present")
    return exploded.select(
        *keys, week_col,
        *[F.when(present, F.col(c)).otherwise(F.lit(0)).cast(weekly.schema[c].dataType).alias(c)
          if c in measures else F.col(c) for c in others])


def daily_deltas(series: DataFrame, keys: tuple[str, ...] = ("area_code",),
                 date_col: str = "obs_date", value_col: str = "number_of_cases") -> DataFrame:
    """Add the previous present day and its value (``prev_date``, ``prev_value``)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return (series.withColumn("prev_date", F.lag(date_col).over(w))
            .withColumn("prev_value", F.lag(value_col).over(w)))


def keyword_matches(trackers: DataFrame, reviews: DataFrame) -> DataFrame:
    """The rows of ``reviews`` once per keyword list of their product's trackers that they match.

    Matching runs once per (product, keyword list), not once per tracker:
    trackers sharing a product and keywords share the work.  Texts are case-folded
    once, before they meet the lists, and keywords are sought as plain substrings:
    no pattern is compiled per row.  Spark measures the table of lists at run time
    and broadcasts it when it fits, and splits the hot product's partitions when it
    does not.
    """
    lists = trackers.select("product_id", "keywords").distinct().withColumn("_words", keyword_list("keywords"))
    folded = reviews.withColumn("_text", fold_case(F.col("review"))).drop("review")
    return (folded.join(lists, "product_id")
            .where(F.exists("_words", lambda w: F.contains("_text", w))).drop("_text", "_words"))


def tracker_matches(trackers: DataFrame, found: DataFrame) -> DataFrame:
    """Per tracker and day after its start date: reviews of its product that
    contain one of the tracker's own keywords, given all keyword matches."""
    per_list = (found.groupBy("product_id", "keywords", "date")
                .agg(F.count("*").alias("matches")))
    return (trackers.select("tracker_id", "product_id", "keywords", "start_date")
            .join(per_list, ["product_id", "keywords"])
            .where(F.col("date") > F.col("start_date"))
            .select("tracker_id", "date", "matches"))


def tracker_case_days(trackers: DataFrame, series: DataFrame) -> DataFrame:
    """Per tracker: the case days of its area after its start date, with new cases.

    New cases are the cumulative value minus that of the previous present
    day; the first day after the start date gives 0, and negatives are kept.
    The lag is taken once per area; only the first day after each tracker's
    start date needs the per-tracker rule.
    """
    deltas = daily_deltas(series)
    t = trackers.select("tracker_id", "area_code", "start_date")
    days = t.join(deltas, "area_code").where(F.col("obs_date") > F.col("start_date"))
    new_cases = F.when(F.col("prev_date") > F.col("start_date"),
                       F.col("number_of_cases") - F.col("prev_value")).otherwise(F.lit(0))
    return days.select("tracker_id", "start_date", F.col("obs_date").alias("date"),
                       F.col("number_of_cases").alias("cumulative"),
                       new_cases.cast("bigint").alias("new_cases"))


def align_series(case_days: DataFrame, matches: DataFrame) -> DataFrame:
    """Right join of daily matches onto case days: match counts on days without
    a case row vanish, case days without matches get 0."""
    return (case_days.join(matches, ["tracker_id", "date"], "left")
            .withColumn("matches", F.coalesce("matches", F.lit(0).cast("bigint"))))


def weekly_series(aligned: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Monday-week sums per tracker, empty weeks as zeros, weeks labelled on or
    before the tracker's start date dropped.  ``extra`` columns are summed too."""
    weekly = (aligned.withColumn("week", week_start("date"))
              .groupBy("tracker_id", "start_date", "week")
              .agg(F.sum("matches").cast("bigint").alias("num_no_scent_reviews"),
                   F.sum("new_cases").cast("bigint").alias("number_of_covid_cases_weekly"),
                   *[F.sum(c).cast("bigint").alias(c) for c in extra]))
    filled = fill_weeks(weekly, ("tracker_id",),
                        measures=("num_no_scent_reviews", "number_of_covid_cases_weekly", *extra))
    return (filled.where(F.col("week") > F.col("start_date"))
            .select("tracker_id", "week", "num_no_scent_reviews",
                    "number_of_covid_cases_weekly", *extra))


def expanding_corr(weekly: DataFrame, keys: tuple[str, ...] = ("tracker_id",),
                   order_col: str = "week", x: str = "num_no_scent_reviews",
                   y: str = "number_of_covid_cases_weekly",
                   out_col: str = "correlation_coeff") -> DataFrame:
    """Add r over all strictly earlier rows of the key (NULL for the first two)."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    return weekly.withColumn(out_col, pearson(x, y, w))


def series_pearson(weekly: DataFrame, keys: tuple[str, ...] = ("tracker_id",),
                   x: str = "num_no_scent_reviews",
                   y: str = "number_of_covid_cases_weekly") -> DataFrame:
    """r over all rows of each key, with the number of rows."""
    return weekly.groupBy(*keys).agg(F.count("*").alias("weeks"),
                                     pearson(x, y).alias("r"))


def lagged_pearson(weekly: DataFrame, max_lag: int = 4, keys: tuple[str, ...] = ("tracker_id",),
                   x: str = "num_no_scent_reviews",
                   y: str = "number_of_covid_cases_weekly") -> DataFrame:
    """r between ``x`` of a week and ``y`` of ``lag`` weeks earlier, for lag 0..max_lag.

    The ``y`` side is repeated once per lag with its week moved forward, then
    joined to the ``x`` side on (keys, week): an equi-join over one row per
    key, week and lag, never all pairs of weeks.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_weeks")
    shifted = (weekly.select(*keys, "week", F.col(y).alias("_y"), lags)
               .withColumn("week", F.date_add("week", F.col("lag_weeks") * 7)))
    paired = weekly.select(*keys, "week", F.col(x).alias("_x")).join(shifted, [*keys, "week"])
    return (paired.groupBy(*keys, "lag_weeks")
            .agg(F.count("*").alias("pairs"), pearson("_x", "_y").alias("r"))
            .withColumn("lag_weeks", F.col("lag_weeks").cast("int")))


def tracker_volume(trackers: DataFrame, flags: DataFrame) -> DataFrame:
    """Per tracker and day after its start date: all reviews of its product that have a text."""
    daily = flags.where("has_text").groupBy("product_id", "date").agg(F.count("*").alias("reviews"))
    return (trackers.select("tracker_id", "product_id", "start_date").join(daily, "product_id")
            .where("date > start_date").select("tracker_id", "date", "reviews"))


def volume_adjusted_correlation(aligned: DataFrame, volume: DataFrame) -> DataFrame:
    """Per tracker: r between all its product's reviews and new cases, and r between its matching reviews and new
    cases with the number of all reviews held constant."""
    days = aligned.join(volume, ["tracker_id", "date"], "left").withColumn("reviews", F.coalesce("reviews", F.lit(0)))
    m, c = "num_no_scent_reviews", "number_of_covid_cases_weekly"
    return (weekly_series(days, ("reviews",)).groupBy("tracker_id")
            .agg(F.count("*").alias("weeks"), pearson("reviews", c).alias("r_volume"),
                 partial_correlation(m, c, "reviews").alias("r_adjusted")))
