"""Marks that move from load to load.

An incremental load reads what lies after its mark and moves the mark to the latest day that it found.  How far it
reads can depend on the mark as well: a crawl stops at the first page that reaches it.  So each load needs the mark
of the one before.

Still, no task has to hold all loads of a key.  A load is a step function, "from this mark on, move it to that day",
and two loads in turn are such a function again, mostly one of a single step.  Loads are joined to one function per
span of SPAN_DAYS days, the marks are carried from span to span, and each span is then walked on its own.

A move has ``starts`` (ascending marks) and ``tops`` (the day that a load beginning there finds), both as day numbers.
A mark only ever rises: a top before it leaves it as it is.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shipped by value, so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEVER = -(1 << 31)                    # before every day; the first start of each move
SPAN_DAYS = 100                       # long enough that few groups hold a single load
SPAN = SPAN_DAYS * 86_400_000_000     # in microseconds
MOVE = "key long, id long, at long, starts array<int>, tops array<int>"


def day_or_never(day: Column | str) -> Column:
    """Day number of a date, NEVER for NULL."""
    return F.coalesce(F.unix_date(day), F.lit(NEVER))


def top_from(starts: np.ndarray, tops: np.ndarray, mark: np.ndarray | int) -> np.ndarray:
    return tops[np.searchsorted(starts, mark, "right") - 1]


def in_turn(first: tuple[np.ndarray, np.ndarray], then: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The move that does what two moves do one after the other."""
    starts = np.union1d(first[0], then[0])
    tops = top_from(*first, starts)
    tops = np.maximum(tops, top_from(*then, np.maximum(starts, tops)))
    # A step is needed only where it moves a mark elsewhere than the step before.
    new = np.maximum(starts[1:], tops[1:]) != np.maximum(starts[1:], tops[:-1])
    return starts[np.append(True, new)], tops[np.append(True, new)]


def _join_span(loads: pd.DataFrame) -> pd.DataFrame:
    loads = loads.sort_values(["at", "id"])
    moves = list(zip(loads["starts"], loads["tops"]))
    joined = moves[0]
    for move in moves[1:]:
        joined = in_turn(joined, move)
    span = int(loads["at"].iloc[0]) // SPAN
    return pd.DataFrame({"key": loads["key"].iloc[:1], "id": span, "at": span, "starts": [joined[0]], "tops": [joined[1]]})


def _walk(loads: pd.DataFrame) -> pd.DataFrame:
    loads = loads.sort_values(["at", "id"])
    marks = [int(loads["mark"].iloc[0])]
    for starts, tops in zip(loads["starts"], loads["tops"]):
        marks.append(max(marks[-1], int(top_from(starts, tops, marks[-1]))))
    return pd.DataFrame({"key": loads["key"], "id": loads["id"], "mark": marks[:-1], "moved": marks[1:]})


def walk_marks(moves: DataFrame, initial: DataFrame) -> DataFrame:
    """The mark that each load finds (``mark``) and leaves (``moved``).

    ``moves`` has key, id, at (a timestamp), starts and tops; the loads of a key go by ``at``, then ``id``.
    ``initial`` has the mark before the first load of each key (key, mark); a key without one starts at NEVER.
    """
    walked = "key long, id long, mark int, moved int"
    moves = moves.withColumn("at", F.unix_micros("at")).withColumn("span", F.floor(F.col("at") / F.lit(SPAN)))
    spans = moves.groupBy("key", "span").applyInPandas(_join_span, MOVE)
    begin = initial.select("key", day_or_never("mark").alias("mark"))
    by_span = (spans.join(begin, "key", "left").fillna(NEVER, ["mark"]).groupBy("key").applyInPandas(_walk, walked)
               .select("key", F.col("id").alias("span"), "mark"))
    return (moves.join(by_span, ["key", "span"]).groupBy("key", "span").applyInPandas(_walk, walked)
            .select("key", "id", *[F.when(F.col(c) != NEVER, F.date_from_unix_date(c)).alias(c) for c in ("mark", "moved")]))
