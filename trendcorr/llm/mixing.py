"""Mix sources to target weights by dependent rounding.

Each source gets a number of words to contribute.  A document's expected
number of copies is its source's target over its source's size; the whole part
is taken at once and the fraction is rounded so that the words taken from a
source stay on target.  Two documents with fractional probabilities trade
probability, weighted by their words, until one of them is 0 or 1; the other
goes on to the next pair.  Every leaf group of a source ends with at most one
undecided document.  Those meet again in groups further up a tree, until one
is left for the source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, free_name, stored, word_count

LEAF_ROWS = 4096   # documents rounded together at the bottom of the tree
FAN_IN = 256       # undecided documents that meet further up


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source, given ``sizes(source, source_size, ...)``.

    Sources sorted by name, NULL last, take ``weights`` in turn, repeating.
    The targets add up to the size of all sources.  No target is above
    ``max_repeats`` times its source's size; what that cuts off is shared out
    among the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)) \
        .withColumn("most", F.col("source_size") * max_repeats)
    # Sources reach their limit in the order of limit / weight.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    ahead = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(every)
                                     - F.coalesce(F.sum("most").over(ahead), F.lit(0)))
                           / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    level = F.max(F.when(F.col("open"), F.struct(-F.col("most") / F.col("weight"), "level"))).over(every)
    return rows.withColumn("target", F.least(
        F.col("most").cast("double"),
        F.coalesce(level["level"] * F.col("weight"), F.col("most").cast("double")))) \
        .drop("weight", "most", "level", "open")


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Round one group's fractions ``p``; at most one row keeps a fraction."""
    group = group.sort_values(["no_id", "doc_id", "size"], kind="stable").reset_index(drop=True)
    p, words = group["p"].to_numpy().copy(), (group["size"] * group["n"]).to_numpy().astype(float)
    p[words == 0] = 0
    draws = np.random.default_rng([int(group[c].iloc[0]) for c in ("source_no", "level", "leaf")]) \
        .random(len(group))
    left = -1
    for i in np.flatnonzero((p > 0) & (p < 1)):
        if left < 0:
            left = i
            continue
        j, ratio = left, words[i] / words[left]
        up, down = min(1 - p[i], p[j] / ratio), min(p[i], (1 - p[j]) / ratio)
        step = up if draws[i] * (up + down) < down else -down
        p[i] += step
        p[j] -= step * ratio
        for k in (i, j):
            p[k] = round(p[k]) if abs(p[k] - round(p[k])) < 1e-9 else p[k]
        left = next((k for k in (i, j) if 0 < p[k] < 1), -1)
    if left >= 0 and group["last"].iloc[0]:
        p[left] = float(draws[left] < p[left])
    group["copies"] += (p == 1).astype("int64")
    group["p"] = np.where(p == 1, 0.0, p)
    return group


def copy_counts(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns ``doc_id, source, size, n, source_size, target, copies``: ``size`` is
    the document's words and ``n`` the number of rows that are equal in id,
    source and size, which share one decision.  A NULL source is a source of its
    own; a document without words adds nothing and gets only the whole copies.
    An empty table gives an empty result.  The same rows always give the same mix.
    """
    units = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                        F.count("*").alias("units"))
    sources = stored(source_targets(sizes, weights, max_repeats)
                     .withColumn("leaves", F.ceil(F.col("units") / LEAF_ROWS))
                     .withColumn("source_no", F.row_number().over(Window.orderBy("source"))), "mix-sources")
    width = sources.agg(F.max("leaves")).first()[0] or 1
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = units.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("copies", F.floor(expected)).withColumn("p", expected - F.col("copies")) \
        .withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size"), F.col("leaves"))) \
        .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
                "source", "size", "n", "source_size", "target", "source_no", "leaf", "copies", "p")
    done, level = [], 0
    while True:
        rows = rows.withColumn("level", F.lit(level)).withColumn("last", F.lit(width <= 1))
        rows = stored(rows.groupBy("source_no", "leaf").applyInPandas(_settle, rows.schema), "mix-level")
        done.append(rows.where("p = 0"))
        if width <= 1:
            break
        rows = rows.where("p > 0").withColumn("leaf", F.floor(F.col("leaf") / FAN_IN))
        width, level = -(-width // FAN_IN), level + 1
    every = done[0]
    for part in done[1:]:
        every = every.union(part)
    return every.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "source", "size", "n",
                        "source_size", "target", "copies")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    The copies have a row per document, so they are never broadcast, whatever the size of their files.
    """
    size, times = free_name(docs, "size"), free_name(docs, "times")
    counts = copy_counts(docs, weights, max_repeats).where("copies > 0") \
        .select(F.struct("doc_id", "source", "size").alias("unit"), "copies")
    unit = F.struct("doc_id", "source", F.col(size).alias("size"))
    return docs.withColumn(size, word_count(F.col("text"))) \
        .join(counts.hint("merge"), (unit["doc_id"].eqNullSafe(counts["unit.doc_id"]))
              & (unit["source"].eqNullSafe(counts["unit.source"])) & (unit["size"] == counts["unit.size"])) \
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all documents takes from each document."""
    counts = copy_counts(documents(spark, root))
    return counts.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                "source", "copies")
