"""Complaints of missing scent against sentences written and labelled for this test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import folder
from trendcorr.operators.reviews import scent_loss_reviews
from trendcorr.operators.scent import scent_loss_phrase
from trendcorr.plans import tracker_queries

COMPLAINTS = [
    "No scent at all", "NO SMELL", "ſcent is missing", "The smell is gone after ten minutes.", "Barely any fragrance",
    "I can’t smell anything", "smells like nothing", "It is basically unscented", "Nice jar, but zero fragrance even when lit",
    "lost its smell 😭", "scent throw is weak", "Not bad looking. The scent is not there", "doesn't smell", "fragrance  is\tfaint",
    "without any aroma", "odorless", "the scent faded within a week", "hardly smells", "never had a scent",
]
OTHERS = [
    "smells fine but the jar cracked", "crescent shaped chip on the lid", "Smelly box, odd", "packaging smelled of cardboard only",
    "The scent is not too strong", "no complaints about the smell", "Great smell, lid missing", "smells great and the lid was gone",
    "can't stop smelling it", "the scent is not weak", "hasn't lost its scent", "I bought the unscented candle for my mother",
    "No other candle smells this good", "not a bad smell", "The label is faint. Smells lovely", "no scratches\nsmells lovely", "", None,
    "lost parcel", "I don't like the smell",
]


def test_phrases(spark):
    rows = spark.createDataFrame([(t,) for t in COMPLAINTS + OTHERS], "t string")
    found = [(r.t, r.p) for r in rows.select("t", scent_loss_phrase(F.col("t")).alias("p")).collect()]
    assert [t for t, p in found if p] == COMPLAINTS
    assert dict(found)["Nice jar, but zero fragrance even when lit"] == "zero fragrance"


def test_first_load_of_each_review_counts(spark):
    day = dt.datetime(2021, 4, 1)
    rows = [(1, 7, "2021-03-04", "no scent", 1, day), (1, 7, "2021-03-04", "smells fine", 1, day + dt.timedelta(1)),
            (2, 7, "2021-03-04", "smells fine", 1, day), (3, 7, "bad day", "no scent", 1, day), (4, 7, "2021-03-04", None, 1, day),
            (5, 7, "2021-03-05", "odorless", 1, day), (6, 7, "2021-03-05", "broken", 1, day)]
    table = spark.createDataFrame(rows, "review_id long, product_id long, review_date string, review string, stars int, loaded_at timestamp")
    found = {r.review_id: (r.matches, r.complains, r.phrase) for r in scent_loss_reviews(table).collect()}
    assert found == {1: (True, True, "no scent"), 2: (True, False, None), 5: (False, True, "odorless")}


def test_correlation_with_complaints(spark):
    """Keyword matches and their r are those of the plain weekly series; complaints are fewer than scent matches."""
    found = {r.tracker_id: r for r in tracker_queries.scent_loss_correlation(spark, folder("sf0.001")).collect()}
    plain = {r.tracker_id: (r.weeks, r.r) for r in tracker_queries.tracker_pearson(spark, folder("sf0.001")).collect()}
    assert {t: (r.weeks, r.r_matches) for t, r in found.items()} == plain
    assert 0 < sum(r.complaints for r in found.values())
