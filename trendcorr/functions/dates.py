"""Date expressions: strict ISO parsing, UTC days, Monday weeks, dates in free text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendcorr.functions.text import strip_text

# Marks default to this day: loads keep only days strictly after it.
DEFAULT_MARK = "2020-01-01"

# Full English month names, as written in "Reviewed in ... on March 3, 2021".
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")

# "Month d, yyyy" or ISO "yyyy-mm-dd", found anywhere in a text.
WRITTEN_DATE_REGEX = ("(?:" + "|".join(MONTHS) + ") [0-9]{1,2}, [0-9]{4}"
                      "|[0-9]{4}-[0-9]{2}-[0-9]{2}")

# Layouts in which days are written besides YYYY-MM-DD; ``*`` stands for anything.
DAY_LAYOUTS = ("MM/DD/YYYY", "DD.MM.YYYY", "YYYY-MM-DD", "YYYY-MM-DDT*")

_MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Date for text that is exactly ``YYYY-MM-DD`` naming a real day, else NULL.

    No trimming and no other layouts: ``' 2021-01-02'``, ``'2021-02-30'`` and
    ``'2021-01-02T00:00:00'`` all give NULL.
    """
    s = _as_col(c)
    shaped = (F.length(s) == 10) & s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(s, "yyyy-MM-dd"))


def written_day(c: Column | str, layouts: Sequence[str] = DAY_LAYOUTS) -> Column:
    """The day that a text names in the first of ``layouts`` that fits all of it; NULL if none does or it isn't real.

    White space around the text is ignored.  ``YYYY``, ``MM`` and ``DD`` stand for that many ASCII digits, ``*`` for
    any text, and everything else for itself.
    """
    text, days = strip_text(c), []
    for layout in layouts:
        parts = re.split(r"(YYYY|MM|DD|\*)", layout)
        fields = [p for p in parts if p in ("YYYY", "MM", "DD")]
        pattern = "".join({"YYYY": "([0-9]{4})", "MM": "([0-9]{2})", "DD": "([0-9]{2})", "*": ".*"}.get(p, re.escape(p))
                          for p in parts)
        found = [F.regexp_extract(text, rf"(?s)\A{pattern}\z", fields.index(f) + 1) for f in ("YYYY", "MM", "DD")]
        days.append(iso_date(F.concat_ws("-", *found)))
    return F.coalesce(*days)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    day = F.floor(F.unix_micros(_as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def week_start(c: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.trunc(_as_col(c), "week")


def format_date(c: Column | str) -> Column:
    """Date as ``YYYY-MM-DD`` text."""
    return F.date_format(_as_col(c), "yyyy-MM-dd")


def extract_dates(c: Column | str) -> Column:
    """Every real calendar date written in the text, left to right.

    Recognises "Month d, yyyy" (full English month name, case-sensitive) and
    ISO dates.  Impossible days such as "February 30, 2022" are skipped, so
    the result may be an empty array; NULL text gives NULL.
    """
    found = F.regexp_extract_all(_as_col(c), F.lit(WRITTEN_DATE_REGEX), 0)
    parsed = F.transform(found, lambda x: F.coalesce(
        F.try_to_date(x, "MMMM d, yyyy"), iso_date(x)))
    return F.filter(parsed, lambda d: d.isNotNull())
