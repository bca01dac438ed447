"""What past runs knew and stored, against a replay that recomputes the weekly series for each run."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from support import duck_for, folder
from trendcorr.operators import feeds
from trendcorr.plans import feed_queries
from trendcorr.plans.review_queries import CLEAN_REVIEWS_SQL
from trendcorr.plans.tracker_queries import WEEKLY_CORRELATION_SQL, WEEKLY_SERIES_SQL

MARK = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def replay():
    """Run a statement as of a past time, with a mark in place of the tracker's start date."""
    con = duck_for(folder("sf0.001"))
    con.execute(f"CREATE VIEW job_runs AS SELECT * FROM read_parquet('{os.path.join(folder('sf0.001'), 'job_runs.parquet')}')")
    for t in ("trackers", "product_reviews", "case_reports"):
        con.execute(f"CREATE TABLE all_{t} AS SELECT * FROM {t}")

    def run(sql, tracker, seen, mark=None):
        start = f"DATE '{mark}'" if mark else "start_date"
        con.execute(f"CREATE OR REPLACE VIEW trackers AS SELECT * REPLACE ({start} AS start_date) FROM all_trackers "
                    f"WHERE tracker_id = {tracker}")
        for t in ("product_reviews", "case_reports"):
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM all_{t} WHERE loaded_at <= TIMESTAMPTZ '{seen}'")
        return con.execute(f"SELECT * FROM ({sql}) ORDER BY week").fetchall()

    run.runs = con.execute("SELECT run_id, tracker_id, started_at, start_date FROM job_runs JOIN all_trackers "
                           "USING (tracker_id) WHERE status = 'success' ORDER BY started_at, run_id").fetchall()
    return run


def r_of(rows):
    import numpy as np

    x, y = np.array([r[2] for r in rows], float), np.array([r[3] for r in rows], float)
    return None if len(rows) < 2 or x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])


def plain_loads(runs, reviews):
    """Run by run over (run_id, tracker, started, start_date); ``reviews`` has (day, load time) per tracker."""
    marks, stored, out = {}, defaultdict(set), {}
    for run_id, tracker, started, start in runs:
        mark = marks.setdefault(tracker, start)
        seen = {i for i, (day, known) in enumerate(reviews[tracker]) if known <= started and day > start}
        skipped = started.date() <= mark
        new = set() if skipped else {i for i in seen if reviews[tracker][i][0] > mark}
        marks[tracker] = max([mark, *(reviews[tracker][i][0] for i in new)])
        stored[tracker] |= new
        out[run_id] = (tracker, started.date(), skipped, len(new), len(seen - stored[tracker]), marks[tracker])
    return out


def test_case_load_runs(spark):
    con = duck_for(folder("sf0.01"))
    usable = {r.feed_id for r in feeds.parse_feeds(spark.read.parquet(os.path.join(folder("sf0.01"), "case_feeds.parquet")))
              .where("reason is null").collect()}
    marks, expected = defaultdict(lambda: MARK), {}
    for feed, area, body in con.execute("SELECT feed_id, area_code, body FROM case_feeds ORDER BY fetched_at, feed_id").fetchall():
        days = [dt.date.fromisoformat(d) for d, n in json.loads(body)["All"]["dates"].items()
                if type(n) is int] if feed in usable else []
        new = [d for d in days if d > marks[area]]
        marks[area] = max([marks[area], *new])
        expected[feed] = (area, feed not in usable, len(new), marks[area])
    assert {r.feed_id: tuple(r)[1:] for r in feed_queries.case_load_runs(spark, folder("sf0.01")).collect()} == expected


def test_repeated_keys_and_strict_loads(spark):
    """Of a repeated key the last value counts, even if it is no number; a strict load stops at an error status."""
    bodies = ['{"All":{"dates":{"2021-01-02":5,"2021-01-02":7,"2021-01-03":1,"2021-01-03":null}}}',
              '{"All":{"dates":{"2021-01-02":9,"2021-01-05":"8","2021-01-04":8}}}', '{"All":{"dates":{"2021-01-09":']
    rows = [(i, "x", dt.datetime(2021, 2, 1 + i), 200, b) for i, b in enumerate(bodies)]
    schema = "feed_id long, area_code string, fetched_at timestamp, http_status int, body string"
    good = spark.createDataFrame(rows, schema)
    second, fourth = dt.date(2021, 1, 2), dt.date(2021, 1, 4)
    expected = [(0, "x", False, 1, second), (1, "x", False, 1, fourth), (2, "x", True, 0, fourth)]
    assert sorted(map(tuple, feeds.load_runs(good).collect())) == expected
    assert sorted(map(tuple, feeds.load_runs(good, strict=True).collect())) == expected
    assert feeds.ingest_cases(good).where("obs_date = '2021-01-02'").first().number_of_cases == 9
    bad = spark.createDataFrame([*rows, (9, "y", dt.datetime(2021, 3, 1), 503, None)], schema)
    assert feeds.load_runs(bad).where("area_code = 'y'").first().failed
    with pytest.raises(Exception, match="status 503 for area y"):
        feeds.load_runs(bad, strict=True).collect()
