"""Chance, change and local effect of correlations, and marks of loads, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from support import duck_for, folder
from trendcorr.operators import evidence, marks
from trendcorr.plans import tracker_queries
from trendcorr.plans.tracker_queries import WEEKLY_SERIES_SQL

MONDAY = dt.date(2021, 1, 4)
WEEKLY = "tracker_id long, week date, num_no_scent_reviews long, number_of_covid_cases_weekly long"


@pytest.fixture(scope="module")
def series():
    """Weeks, matches and cases per tracker."""
    found = defaultdict(list)
    for tracker, *row in duck_for(folder("sf0.001")).execute(f"SELECT * FROM ({WEEKLY_SERIES_SQL}) ORDER BY 1, 2").fetchall():
        found[tracker].append([row[0], int(row[1]), int(row[2])])
    return found


def weekly_frame(spark, series):
    return spark.createDataFrame([(t, MONDAY + dt.timedelta(7 * k), m, c) for t, (ms, cs) in series.items()
                                  for k, (m, c) in enumerate(zip(ms, cs))], WEEKLY)


def plain_r(x, y):
    if len(x) < 2 or len(set(x)) == 1 or len(set(y)) == 1:
        return None
    return float(np.corrcoef(np.array(x, float), np.array(y, float))[0, 1])


def plain_p(m, c):
    sums = [sum(a * b for a, b in zip(m, c[len(c) - s:] + c[:len(c) - s])) for s in range(len(c))]
    return sum(s >= sums[0] for s in sums) / len(c)


def plain_change(rows, side=26):
    best = None
    for k in range(side, len(rows) - side + 1):
        rs = [plain_r([r[1] for r in part], [r[2] for r in part]) for part in (rows[:k], rows[k:])]
        if None in rs or max(map(abs, rs)) > 1 - 1e-12:
            continue
        z = (math.atanh(rs[0]) - math.atanh(rs[1])) / math.sqrt(1 / (k - 3) + 1 / (len(rows) - k - 3))
        if best is None or abs(z) > abs(best[3]) * (1 + 1e-9):
            best = (rows[k][0], *rs, z)
    return best or (None,) * 4


def test_correlation_chance_test(spark, series):
    found = {r.tracker_id: tuple(r)[1:] for r in tracker_queries.correlation_chance_test(spark, folder("sf0.001")).collect()}
    assert found.keys() == series.keys()
    for tracker, rows in series.items():
        m, c = [r[1] for r in rows], [r[2] for r in rows]
        r = plain_r(m, c)
        assert found[tracker] == (len(rows), pytest.approx(r), None if r is None else plain_p(m, c))


def test_shifts_are_compared_exactly(spark):
    """Numbers beyond 64 bits, ties, a constant series and a single week."""
    big = 1 << 45
    data = {1: ([1, 2, 1, 2], [3, 5, 3, 5]), 2: ([big, big + 1, big], [big, big + 1, big]), 3: ([1, 1], [2, 3]), 4: ([1], [1])}
    found = {r.tracker_id: (r.weeks, r.p) for r in evidence.chance_shares(weekly_frame(spark, data)).collect()}
    assert found == {1: (4, 0.5), 2: (3, 1 / 3), 3: (2, None), 4: (1, None)}


def test_correlation_change_point(spark, series):
    found = {r.tracker_id: tuple(r)[1:] for r in tracker_queries.correlation_change_point(spark, folder("sf0.001")).collect()}
    expected = {t: (len(rows), *(pytest.approx(v) if isinstance(v, float) else v for v in plain_change(rows)))
                for t, rows in series.items()}
    assert found == expected and any(v[1] for v in found.values())


def test_change_of_a_planted_link(spark):
    """The link turns round after 40 weeks; lines (r is 1) and short series have no split."""
    noise = np.random.default_rng(1).integers(0, 5, 80)
    cases = [k % 13 for k in range(80)]
    turned = [int(10 * c + e if k < 40 else 200 - 10 * c + e) for k, (c, e) in enumerate(zip(cases, noise))]
    frame = weekly_frame(spark, {1: (turned, cases), 2: (cases, cases), 3: (cases[:51], cases[1:52])})
    found = {r.tracker_id: r for r in evidence.change_points(frame).collect()}
    assert found[1].change_week == MONDAY + dt.timedelta(7 * 40) and found[1].z > 10
    assert tuple(found[2])[1:] == (80,) + (None,) * 4 and tuple(found[3])[1:] == (51,) + (None,) * 4


def plain_effect(trackers):
    """Least squares with one column per tracker and week."""
    rows = []
    for t, series in enumerate(trackers):
        y, x = (np.array([r[i] for r in series], float) for i in (1, 2))
        rows += [(t, r[0], a, b) for r, a, b in zip(series, (x - x.mean()) / x.std(), (y - y.mean()) / y.std())]
    weeks = {w: i for i, w in enumerate(sorted({r[1] for r in rows}))}
    levels = np.zeros((len(rows), len(trackers) + len(weeks)))
    for i, (t, w, *_) in enumerate(rows):
        levels[i, t] = levels[i, len(trackers) + weeks[w]] = 1
    x, y = (np.array([r[i] for r in rows]) for i in (2, 3))
    left = x - levels @ np.linalg.lstsq(levels, x, rcond=None)[0]
    return float(left @ y / (left @ left)) if left @ left > 1e-9 * (x @ x) else None


def test_local_case_effect(spark, series):
    kinds = dict(duck_for(folder("sf0.001")).execute(
        "SELECT tracker_id, category FROM trackers JOIN products USING (product_id)").fetchall())
    groups = defaultdict(list)
    for tracker, rows in series.items():
        if tracker in kinds and all(len({r[i] for r in rows}) > 1 for i in (1, 2)):
            groups[kinds[tracker]].append(rows)
    found = {r.category: tuple(r)[1:] for r in tracker_queries.local_case_effect(spark, folder("sf0.001")).collect()}
    assert found == {k: (len(g), sum(map(len, g)), pytest.approx(plain_effect(g), abs=1e-8)) for k, g in groups.items()}


def test_moves_in_turn():
    """Two moves joined do what they do one after the other, for every mark."""
    rng = np.random.default_rng(3)

    def move():
        starts = np.unique(np.append(marks.NEVER, rng.integers(0, 20, rng.integers(0, 5))))
        tops = rng.integers(0, 25, len(starts))
        return starts, np.where(rng.random(len(starts)) < 0.3, marks.NEVER, tops)

    for _ in range(500):
        first, then = move(), move()
        joined = marks.in_turn(first, then)
        for mark in (marks.NEVER, *range(-1, 27)):
            step = max(mark, marks.top_from(*first, mark))
            assert max(mark, marks.top_from(*joined, mark)) == max(step, marks.top_from(*then, step))


def test_marks_of_many_loads(spark, monkeypatch):
    """Several loads a span, keys without an initial mark, and loads that only a low enough mark lets read."""
    monkeypatch.setattr(marks, "SPAN", marks.SPAN // marks.SPAN_DAYS)
    rng = np.random.default_rng(4)
    loads = [(int(rng.integers(0, 3)), k, dt.datetime(2021, 1, 1) + dt.timedelta(hours=int(rng.integers(0, 200))),
              [marks.NEVER, int(rng.integers(18600, 18700))], [int(rng.integers(18600, 18700)), marks.NEVER]) for k in range(200)]
    initial = {0: dt.date(2020, 12, 10), 1: dt.date(2020, 12, 20)}
    found = marks.walk_marks(spark.createDataFrame(loads, "key long, id long, at timestamp, starts array<int>, tops array<int>"),
                             spark.createDataFrame(list(initial.items()), "key long, mark date"))
    found = {r.id: (r.mark, r.moved) for r in found.collect()}
    assert len(found) == len(loads)
    day, state = dt.date(1970, 1, 1), dict(initial)
    for key, k, _, starts, tops in sorted(loads, key=lambda r: (r[0], r[2], r[1])):
        before = state.get(key)
        if before is None or (before - day).days < starts[1]:
            top = day + dt.timedelta(tops[0])
            state[key] = top if before is None else max(before, top)
        assert found[k] == (before, state[key] if key in state else None)
