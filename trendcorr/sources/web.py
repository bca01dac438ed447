"""Page addresses and fetching.

:func:`page_urls` numbers listing pages 1..n per row of a table (one
``explode(sequence)``, no driver loop).  :func:`fetch_urls` fetches every
address of a table inside ``mapInPandas`` with an injectable transport, so
the fetches spread over the executors; write its result once so that pages
are not fetched again by later actions.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Spark's Python workers; they are shipped
# by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request headers sent with every page request.
DEFAULT_HEADERS = {"Accept-Language": "en-US, en;q=0.5"}

Transport = Callable[[str, dict], tuple[int | None, str | None, str | None]]


def page_urls(df: DataFrame, template: str, max_pages: int,
              key_col: str = "product_id") -> DataFrame:
    """One row per key and page number 1..max_pages with the filled-in address.

    ``template`` uses ``{product_id}`` (or ``{<key_col>}``) and ``{page_no}``.
    """
    parts = template.replace("%", "%%").replace("{" + key_col + "}", "%1$s") \
        .replace("{page_no}", "%2$s")
    return (df.select(key_col, F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("_n"))
            .select(key_col, F.col("_n").cast("int").alias("page_no"))
            .select(key_col, "page_no",
                    F.format_string(parts, F.col(key_col).cast("string"),
                                    F.col("page_no").cast("string")).alias("url")))


def http_transport(timeout: float = 10.0) -> Transport:
    """GET with ``urllib``: returns (status, body, error); HTTP errors keep their status."""
    def get(url: str, headers: dict) -> tuple[int | None, str | None, str | None]:
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, None
        except Exception as exc:  # DNS, refused, timeout: no status
            return None, None, f"{type(exc).__name__}: {exc}"
    return get


def fetch_urls(df: DataFrame, url_col: str = "url", transport: Transport | None = None,
               headers: dict | None = None, partitions: int | None = None,
               strict: bool = False) -> DataFrame:
    """Add ``status INT``, ``body STRING`` and ``error STRING`` for every address.

    An HTTP error status is kept as data; a failed request gives a NULL status
    and the error text.  With ``strict`` either of them stops the job instead.  ``partitions`` spreads the addresses before fetching.
    """
    send = transport or http_transport()
    hdrs = dict(DEFAULT_HEADERS if headers is None else headers)
    src = df.repartition(partitions) if partitions else df
    out_schema = T.StructType(list(src.schema.fields) + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType())])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            got = [send(u, hdrs) for u in pdf[url_col]]
            for url, (status, _, error) in zip(pdf[url_col], got):
                if strict and (status is None or status >= 400):
                    raise RuntimeError(f"{url} answered with status {status}: {error or 'HTTP error'}")
            out = pdf.copy()
            out["status"] = pd.array([g[0] for g in got], dtype="Int32")
            out["body"] = [g[1] for g in got]
            out["error"] = [g[2] for g in got]
            yield out

    return src.mapInPandas(fetch, out_schema)
