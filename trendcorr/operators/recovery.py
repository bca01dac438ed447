"""Rows that quarantine holds for an unreadable day, and their way back into the loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcorr.functions.dates import DAY_LAYOUTS, format_date, iso_date, written_day


def unreadable_days(rows: DataFrame, day_col: str) -> DataFrame:
    """Rows with a day text that isn't exactly ``YYYY-MM-DD`` naming a real day."""
    return rows.where(F.col(day_col).isNotNull() & iso_date(day_col).isNull())


def recovered_days(rows: DataFrame, source: str, key_col: str, day_col: str,
                   layouts: Sequence[str] = DAY_LAYOUTS) -> DataFrame:
    """What ``layouts`` make of unreadable days; ``recovered`` is NULL for rows that stay in quarantine."""
    return unreadable_days(rows, day_col).select(
        F.lit(source).alias("source"), F.col(key_col).cast("string").alias("row_key"), F.col(day_col).alias("day_text"),
        "loaded_at", written_day(day_col, layouts).alias("recovered"))


def with_recovered_days(rows: DataFrame, day_col: str, layouts: Sequence[str] = DAY_LAYOUTS) -> DataFrame:
    """The same rows with every day that ``layouts`` can read written as ``YYYY-MM-DD``, as all loads expect it.

    Days that stay unreadable are left unchanged, so the loads set those rows aside again.
    """
    day = F.coalesce(iso_date(day_col), written_day(day_col, layouts))
    return rows.withColumn(day_col, F.coalesce(format_date(day), F.col(day_col)))
