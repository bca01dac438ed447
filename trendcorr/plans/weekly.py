"""The weekly correlation job: reviews and case counts to weekly sums and the
expanding Pearson r, per tracker.

A tracker pairs a product's review series with an area's case series, with
its own keywords and start date.  The steps, in order:

1. matching reviews per tracker and day after the start date
   (:func:`~trendcorr.operators.series.tracker_matches`);
2. case days of the tracker's area after the start date with new cases
   (:func:`~trendcorr.operators.series.tracker_case_days`);
3. right join of the matches onto the case days;
4. Monday-week sums, empty weeks as zeros, weeks on or before the start
   date dropped;
5. r over the strictly earlier weeks of the tracker.

No review text is shuffled, unless the trackers' keyword lists are too large
to broadcast; windows only see one row per tracker and day or week.  No Python
runs in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendcorr.operators.reviews import first_load_matches, valid_review_flags
from trendcorr.operators.series import (align_series, expanding_corr, keyword_matches,
                                        tracker_case_days, tracker_matches, weekly_series)


def loaded_matches(trackers: DataFrame, product_reviews: DataFrame) -> DataFrame:
    """Keyword matches of landed reviews, of which some were loaded more than once."""
    return first_load_matches(trackers, product_reviews, valid_review_flags(product_reviews))


def tracker_aligned_days(trackers: DataFrame, found: DataFrame, series: DataFrame) -> DataFrame:
    """Per tracker and case day: matches, cumulative value and new cases."""
    matches = tracker_matches(trackers, found)
    days = tracker_case_days(trackers, series)
    return align_series(days, matches)


def tracker_weekly_series(trackers: DataFrame, found: DataFrame, series: DataFrame) -> DataFrame:
    """Weekly matching reviews and new cases per tracker, before correlation."""
    return weekly_series(tracker_aligned_days(trackers, found, series))


def weekly_correlation(trackers: DataFrame, valid_reviews: DataFrame,
                       series: DataFrame) -> DataFrame:
    """Weekly rows per tracker with the expanding coefficient.

    ``valid_reviews`` has (review_id, product_id, date, review); ``series``
    has one current cumulative value per (area_code, obs_date).
    """
    found = keyword_matches(trackers, valid_reviews.select("product_id", "date", "review"))
    return expanding_corr(tracker_weekly_series(trackers, found, series))


def loaded_weekly_correlation(trackers: DataFrame, product_reviews: DataFrame,
                              series: DataFrame) -> DataFrame:
    """:func:`weekly_correlation` straight from landed reviews."""
    found = loaded_matches(trackers, product_reviews)
    return expanding_corr(tracker_weekly_series(trackers, found, series))
