"""How the use of every word in reviews moves with new cases.

A word is absent from most weeks.  Only the weeks in which it occurs are summed;
the others add nothing but their number, so no grid of words and weeks is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import DEFAULT_MARK, week_start
from trendcorr.functions.text import fold_case
from trendcorr.operators.reviews import after_mark


def weekly_word_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per word and week; a word counts once per review."""
    words = F.array_distinct(F.regexp_extract_all(fold_case(F.col("review")), F.lit(r"\p{L}+"), 0))
    return reviews.select("week", F.explode(words).alias("word")).groupBy("word", "week").agg(F.count("*").alias("n"))


def words_moving_with_cases(valid_reviews: DataFrame, weekly_cases: DataFrame, mark: str = DEFAULT_MARK) -> DataFrame:
    """Per word: the reviews holding it and r between its weekly share of reviews and new cases.

    ``weekly_cases`` has new_cases per area and week.  Weeks count if they have both reviews after ``mark`` and case
    rows.  r is NULL with fewer than two weeks or when either series is constant.
    """
    reviews = (after_mark(valid_reviews.where("review is not null"), mark)
               .select(week_start("date").alias("week"), "review"))
    weeks = (reviews.groupBy("week").agg(F.count("*").alias("reviews"))
             .join(weekly_cases.groupBy("week").agg(F.sum("new_cases").alias("cases")), "week"))
    # One row per calendar week, so one task can hold them all.
    every = Window.partitionBy(F.lit(0))
    weeks = (weeks.withColumn("weeks", F.count("*").over(every))
             .withColumn("gap", F.col("cases") - F.avg("cases").over(every)).withColumn("spread", F.sum(F.col("gap") ** 2).over(every))
             .withColumn("moves", F.min("cases").over(every) < F.max("cases").over(every)))
    share = F.col("n") / F.col("reviews")
    # Gaps from the mean add up to 0, so absent weeks drop out of the covariance as well.
    sums = (weekly_word_counts(reviews).join(weeks, "week").groupBy("word").agg(
        F.sum("n").alias("reviews"), F.count("*").alias("present"), F.first("weeks").alias("weeks"),
        F.first("spread").alias("spread"), F.first("moves").alias("moves"), F.min(share).alias("low"),
        F.max(share).alias("high"), F.sum(share).alias("s"), F.sum(share * share).alias("ss"),
        F.sum(share * F.col("gap")).alias("sc")))
    varies = F.col("moves") & ((F.col("present") < F.col("weeks")) | (F.col("low") < F.col("high")))
    r = F.col("sc") / F.sqrt((F.col("ss") - F.col("s") * F.col("s") / F.col("weeks")) * F.col("spread"))
    return sums.select("word", "reviews", F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
