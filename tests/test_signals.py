"""Words and complaints that move with cases, and recovered days, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import duck_for, folder
from trendcorr.functions.stats import partial_correlation
from trendcorr.operators.recovery import recovered_days, with_recovered_days
from trendcorr.operators.reviews import valid_reviews
from trendcorr.operators.words import fold_case
from trendcorr.plans import review_queries, tracker_queries
from trendcorr.plans.case_queries import WEEKLY_NEW_CASES_SQL
from trendcorr.plans.sql_fragments import REVIEWS_CTE


def plain_r(x, y):
    x, y = np.array(x, float), np.array(y, float)
    return None if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0 else pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-9)


def test_words_moving_with_cases(spark):
    con = duck_for(folder("sf0.001"))
    cases = Counter()
    for week, new in con.execute(f"SELECT week, new_cases FROM ({WEEKLY_NEW_CASES_SQL})").fetchall():
        cases[week] += int(new)
    total, by_word = Counter(), defaultdict(Counter)
    for day, text in con.execute(f"WITH {REVIEWS_CTE} SELECT date, review FROM reviews "
                                 "WHERE date > '2020-01-01' AND review IS NOT NULL").fetchall():
        week = day - dt.timedelta(day.weekday())
        if week in cases:
            total[week] += 1
            for word in set(re.findall(r"[^\W\d_]+", text.casefold())):
                by_word[word][week] += 1
    weeks = sorted(total)
    found = {r.word: r for r in review_queries.words_moving_with_cases(spark, folder("sf0.001")).collect()}
    plain = {w for w in by_word if w.isascii() and w.isalpha()}
    assert len(plain) > 100 and plain <= found.keys()
    for word in plain:
        assert found[word].reviews == by_word[word].total()
        assert found[word].r == plain_r([by_word[word][w] / total[w] for w in weeks], [cases[w] for w in weeks])


def test_simple_case_folding(spark):
    texts = ["SCENT", "ſcent", "STRASSE ß ẞ", "İIı", "Σς", "K", "\U00010400"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(fold_case(F.col("t"))).collect()] == [
        "scent", "scent", "strasse ß ß", "İiı", "σσ", "k", "\U00010428"]


def test_partial_correlation(spark):
    rng = np.random.default_rng(1)
    n = rng.integers(0, 50, 60)
    series = {"free": (rng.integers(0, 9, 60) + n, rng.integers(0, 99, 60) - 3 * n, n), "linear": (3 * n + 2, rng.integers(0, 9, 60), n),
              "constant": (n * 0 + 4, rng.integers(0, 9, 60), n), "steady": (n, n * n, n * 0 + 1), "short": (n[:2], n[1:3], n[2:4])}
    rows = [(k, *map(int, v)) for k, s in series.items() for v in zip(*s)]
    found = dict(spark.createDataFrame(rows, "k string, x long, y long, n long").groupBy("k")
                 .agg(partial_correlation("x", "y", "n")).collect())
    x, y, n = (a - np.mean(a) for a in series["free"])
    x, y = (a - n * (a @ n) / (n @ n) for a in (x, y))
    assert found.pop("free") == pytest.approx(x @ y / np.sqrt((x @ x) * (y @ y)))
    assert set(found.values()) == {None} and len(found) == 4


def test_volume_adjusted_correlation(spark):
    """One row per tracker with weeks; the weeks and r of the matches are those of the plain weekly series."""
    found = {r.tracker_id: r for r in tracker_queries.volume_adjusted_correlation(spark, folder("sf0.001")).collect()}
    weekly = tracker_queries.tracker_pearson(spark, folder("sf0.001")).collect()
    assert {t: r.weeks for t, r in found.items()} == {r.tracker_id: r.weeks for r in weekly}
    assert any(r.r_adjusted is not None for r in found.values())
    assert all(v is None or -1 <= v <= 1 for r in found.values() for v in (r.r_volume, r.r_adjusted))


def test_recovered_days_can_be_loaded(spark):
    texts = ["03/04/2021", " 04.03.2021　", "2021-02-30", "2021-03-04T07:00\nZ", "2021-03-04 ", "", "3/4/2021", "13/13/2021",
             "2021-03-04", None, "March 4"]
    at = dt.datetime(2021, 4, 1)
    rows = spark.createDataFrame([(i, 1, t, "fine", 1, at) for i, t in enumerate(texts)],
                                 "review_id long, product_id long, review_date string, review string, stars int, loaded_at timestamp")
    march = dt.date(2021, 3, 4)
    found = recovered_days(rows, "product_reviews", "review_id", "review_date").collect()
    assert {int(r.row_key): r.recovered for r in found} == {
        0: march, 1: march, 2: None, 3: march, 4: march, 5: None, 6: None, 7: None, 10: None}
    assert {r.day_text for r in found} == set(texts) - {"2021-03-04", None}
    assert {r.review_id for r in valid_reviews(with_recovered_days(rows, "review_date")).collect()} == {0, 1, 3, 4, 8}
    british = with_recovered_days(rows, "review_date", ("DD/MM/YYYY",)).where("review_id = 0").first()
    assert british.review_date == "2021-04-03"
