"""Operators over landed cumulative case reports (``case_reports``).

A day of an area may be loaded several times (revisions, exact repeats,
late loads).  :func:`case_series` reduces the loads to one current value per
area and day: the latest ``loaded_at`` wins, ties to the larger count.  The
reduction is an aggregation with partial aggregation before the shuffle; the
per-area windows that follow run on at most one row per area and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcorr.functions.dates import iso_date, week_start
from trendcorr.operators.series import daily_deltas, fill_weeks


def valid_case_rows(reports: DataFrame) -> DataFrame:
    """Rows whose ``obs_date`` is a strict ISO day, with ``obs_date`` as DATE."""
    return (reports.withColumn("obs_date", iso_date("obs_date"))
            .where(F.col("obs_date").isNotNull()))


def case_series(reports: DataFrame) -> DataFrame:
    """One row per (area_code, obs_date): the winning cumulative value and its load time.

    Only rows with a valid day and a non-null count take part.
    """
    rows = valid_case_rows(reports).where(F.col("number_of_cases").isNotNull())
    win = F.max(F.struct("loaded_at", "number_of_cases"))
    return (rows.groupBy("area_code", "obs_date").agg(win.alias("w"))
            .select("area_code", "obs_date", "w.number_of_cases", "w.loaded_at"))


def merge_case_series(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw case rows into a current series by (area_code, obs_date).

    Invalid days and null counts in the batch are ignored (see
    :func:`case_quarantine`).  Applying batches in any grouping gives the
    same final series, because the winner rule is an associative max.
    """
    incoming = case_series(batch)
    merged = current.select("area_code", "obs_date", "number_of_cases", "loaded_at") \
        .unionByName(incoming)
    win = F.max(F.struct("loaded_at", "number_of_cases"))
    return (merged.groupBy("area_code", "obs_date").agg(win.alias("w"))
            .select("area_code", "obs_date", "w.number_of_cases", "w.loaded_at"))


def case_quarantine(reports: DataFrame) -> DataFrame:
    """Raw rows the series cannot use, with the reason."""
    day = iso_date("obs_date")
    reason = (F.when(day.isNull(), F.lit("invalid_day"))
              .when(F.col("number_of_cases").isNull(), F.lit("null_count")))
    return (reports.withColumn("reason", reason).where(F.col("reason").isNotNull()))


def cumulative_to_daily(series: DataFrame) -> DataFrame:
    """New cases per area and day: cumulative minus the previous present day's.

    The first day of an area gives 0; falling counts give negative values.
    """
    d = daily_deltas(series)
    new = F.coalesce(F.col("number_of_cases") - F.col("prev_value"), F.lit(0))
    return d.select("area_code", "obs_date", new.cast("bigint").alias("new_cases"))


def negative_case_deltas(series: DataFrame) -> DataFrame:
    return cumulative_to_daily(series).where(F.col("new_cases") < 0)


def case_gaps(series: DataFrame) -> DataFrame:
    """Runs of missing days strictly between two present days of an area."""
    d = daily_deltas(series)
    gap = F.datediff("obs_date", "prev_date") - 1
    return (d.where(gap > 0)
            .select("area_code", F.date_add("prev_date", 1).alias("gap_start"),
                    F.date_sub("obs_date", 1).alias("gap_end"), gap.alias("days")))


def weekly_new_cases(series: DataFrame) -> DataFrame:
    """New cases per area and Monday week with the number of series days;
    empty weeks between an area's first and last week give (0, 0)."""
    weekly = (cumulative_to_daily(series).withColumn("week", week_start("obs_date"))
              .groupBy("area_code", "week")
              .agg(F.sum("new_cases").alias("new_cases"), F.count("*").alias("days")))
    return fill_weeks(weekly, ("area_code",), measures=("new_cases", "days"))


def case_week_labels(reports: DataFrame) -> DataFrame:
    """Every row with a valid day, labelled with its Monday week."""
    return valid_case_rows(reports).select("area_code", "obs_date",
                                           week_start("obs_date").alias("week"))


def revised_case_reports(reports: DataFrame) -> DataFrame:
    """Area-days loaded with two or more distinct values, with first and last value."""
    rows = valid_case_rows(reports).where(F.col("number_of_cases").isNotNull())
    first = F.min(F.struct(F.col("loaded_at"), (-F.col("number_of_cases")).alias("neg")))
    last = F.max(F.struct("loaded_at", "number_of_cases"))
    return (rows.groupBy("area_code", "obs_date")
            .agg(F.count_distinct("number_of_cases").alias("versions"),
                 first.alias("f"), last.alias("l"))
            .where(F.col("versions") >= 2)
            .select("area_code", "obs_date", "versions",
                    (-F.col("f.neg")).alias("first_value"),
                    F.col("l.number_of_cases").alias("last_value")))


def latest_rows(reports: DataFrame) -> DataFrame:
    """All rows at each area's latest valid day, repeats and revisions included.

    The latest day per area comes from an aggregation (one row per area) and
    is joined back, so no task has to hold all rows of a busy area.
    """
    rows = valid_case_rows(reports)
    latest = rows.groupBy("area_code").agg(F.max("obs_date").alias("obs_date"))
    return (rows.join(latest, ["area_code", "obs_date"])
            .select("area_code", "obs_date", "number_of_cases", "loaded_at"))


def sort_by_date(series: DataFrame) -> DataFrame:
    """The series of each area numbered 1.. from the newest day."""
    w = Window.partitionBy("area_code").orderBy(F.col("obs_date").desc())
    return (series.select("area_code", "obs_date",
                          F.row_number().over(w).alias("pos"), "number_of_cases")
            .orderBy("area_code", F.col("obs_date").desc()))
