"""Test helpers: the test data folder, DuckDB views and row comparison."""

from __future__ import annotations

import io
import math
import os
import datetime as dt
import time
from contextlib import redirect_stdout
from decimal import Decimal

import duckdb
import pytest

# Spark hands timestamps to Python in the process time zone; pin it to UTC so
# they compare with DuckDB's UTC instants.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("areas", "products", "trackers", "case_reports", "case_feeds",
          "review_pages", "product_reviews")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return root


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        r = round(v, 6) + 0.0
        return repr(r)
    if isinstance(v, Decimal):
        return _norm_value(float(v))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return "[" + ",".join(_norm_value(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm_value(x)}" for k, x in sorted(v.items())) + "}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    return str(v)


def normalized_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return sorted(out)


def spark_rows(df):
    cols = df.columns
    return cols, normalized_rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, normalized_rows(rows, cols)


def assert_same(spark_df, con, sql):
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        only_s = sorted(set(srows) - set(drows))[:5]
        only_d = sorted(set(drows) - set(srows))[:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; "
                             f"only duckdb: {only_d}")


def plan_text(df) -> str:
    """What ``explain`` prints."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
