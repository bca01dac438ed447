"""Parsing of case-history API responses (JSON bodies) with explicit schemas.

A response body looks like ``{"All": {"country": ..., "dates": {"2020-01-06":
10, ...}}}``.  Bodies are parsed strictly, as JSON variants: text behind the
object or a string in place of an object never passes, each way a body can be
unusable gets its own reason, and none of them stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a response cannot be used, in the order they are checked.
REASONS = ("http_status", "null_body", "bad_json", "no_all", "no_dates")


def parse_case_payload(body: Column, http_status: Column | None = None) -> Column:
    """Struct ``(reason STRING, dates MAP<STRING,BIGINT>)`` for one response.

    ``reason`` is NULL for a usable response and otherwise the first of
    :data:`REASONS` that applies.  ``dates`` holds every entry of
    ``All.dates`` with its key as sent; null and non-integer values give NULL.
    """
    # Inside brackets a complete body is the only element; anything behind it shows.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))

    def member(path: str, kind: str) -> Column:
        return F.try_variant_get(parsed, path, kind)

    all_members = member("$[0].All", "map<string,variant>")
    dates = member("$[0].All.dates", "map<string,variant>")
    as_long = F.transform_values(
        dates,
        lambda _, v: F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint")))
    bad_json = member("$[0]", "variant").isNull() | member("$[1]", "variant").isNotNull()
    reason = (
        F.when(http_status.isNull() | (http_status != 200), F.lit("http_status"))
        if http_status is not None else F.lit(None).cast("string"))
    reason = (F.when(reason.isNotNull(), reason)
              .when(body.isNull(), F.lit("null_body"))
              .when(bad_json, F.lit("bad_json"))
              .when(all_members.isNull(), F.lit("no_all"))
              .when(dates.isNull(), F.lit("no_dates")))
    return F.struct(reason.alias("reason"),
                    F.when(reason.isNull(), as_long).alias("dates"))
