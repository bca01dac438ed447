"""SimHash near-duplicates by a self-join of binary tries.

Documents get 64-bit fingerprints of their word shingles; those at most a few
bits apart are linked.  Each distinct fingerprint enters several tries, each of
which starts with another choice of bit blocks and spends no error on them: two
fingerprints within the budget always agree on one such choice.  Below that
prefix a trie is joined with itself: pairs of nodes go down together, add up the
bits in which they differ, and are dropped once they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import components, documents, stored

GROUP_ROWS = 2048       # fingerprints of one subtree that a task joins at once
NODE_PAIRS = 1 << 21    # bound on the node pairs held while going down


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of ``text``: a bit is set if over half of the shingles' hashes set it."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(g, 42) for g in grams], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def near_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> np.ndarray:
    """Index pairs within the ranges ``[start, end)`` whose values differ in at most ``budget`` bits.

    ``values`` are unsigned and sorted within each range, so a trie node is a range.
    """
    a0, a1, b0, b1 = starts, ends, starts, ends
    spent, found = np.zeros(len(starts), np.int64), []
    for bit in range(63, -2, -1):
        lone = (a1 - a0 == 1) & (b1 - b0 == 1)
        if lone.any():
            a, b = a0[lone], b0[lone]
            near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= budget)
            found.append(np.stack([a[near], b[near]], 1))
            a0, a1, b0, b1, spent = (x[~lone] for x in (a0, a1, b0, b1, spent))
        if not len(a0) or bit < 0:
            break
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        am, bm, own = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0], a0 == b0
        cross = ~own
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in (
            (a0, am, a0, am[cross]), (am, a1, am, a1[cross]), (b0, bm, bm, b0[cross]), (bm, b1, b1, bm[cross]),
            (spent, spent, spent + 1, spent[cross] + 1)))
        go = (a1 > a0) & (b1 > b0) & (spent <= budget)
        a0, a1, b0, b1, spent = (x[go] for x in (a0, a1, b0, b1, spent))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def spanning(pairs: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items the smallest item that ``pairs`` connect it with."""
    root = np.arange(size)
    while len(pairs):
        low = root[pairs].min(axis=1)
        before = root.copy()
        np.minimum.at(root, root[pairs[:, 0]], low)
        np.minimum.at(root, root[pairs[:, 1]], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            break
    return root


def _join_tries(budget: int):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links that connect each group's near fingerprints; groups arrive whole, one after another."""
        rest = None
        for frame in frames:
            rows = frame if rest is None else pd.concat([rest, frame])
            last = rows["trie"].to_numpy() == rows["trie"].iloc[-1]
            rest = rows[last]
            yield from join(rows[~last])
        if rest is not None:
            yield from join(rest)

    def join(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if rows.empty:
            return
        trie, value = rows["trie"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
        order = np.lexsort((value, trie))
        trie, value = trie[order], value[order]
        starts = np.flatnonzero(np.concatenate([[True], trie[1:] != trie[:-1]]))
        ends = np.append(starts[1:], len(trie))
        load = np.cumsum((ends - starts) ** 2) // NODE_PAIRS
        for k in np.unique(load):
            at = load == k
            lo, hi = starts[at][0], ends[at][-1]
            root = spanning(near_pairs(value[lo:hi], starts[at] - lo, ends[at] - lo, budget), hi - lo)
            moved = np.flatnonzero(root != np.arange(hi - lo))
            yield pd.DataFrame({"a": value[lo + moved].view(np.int64), "b": value[lo + root[moved]].view(np.int64)})

    return links


def near_links(prints: DataFrame, budget: int, spare: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most ``budget`` bits apart.

    The 64 bits fall into ``budget + spare`` blocks.  Two near fingerprints agree on
    ``spare`` blocks at least, so each choice of ``spare`` blocks starts one trie.
    A larger ``spare`` gives more, smaller tries.  Of a subtree with more than GROUP_ROWS
    fingerprints every two parts meet in a task of their own.
    """
    blocks = budget + spare
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), spare)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    prefix = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]))
    rows = prints.select("fp", prefix.alias("trie"))
    sizes = rows.groupBy("trie").count().where("count > 1")
    parts = F.when(F.col("count") > GROUP_ROWS, F.ceil(F.col("count") * 2 / GROUP_ROWS)).otherwise(F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meets = F.when(F.col("parts") > 1, F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != own)) \
        .otherwise(F.array(F.lit(0).cast("long")))
    rows = rows.join(sizes, "trie").withColumn("parts", parts.cast("long")) \
        .select("fp", "trie", own.alias("own"), F.explode(meets).alias("other")) \
        .select("fp", F.xxhash64("trie", F.least("own", "other"), F.greatest("own", "other")).alias("trie"))
    return rows.repartition("trie").sortWithinPartitions("trie").mapInPandas(_join_tries(budget), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of each row of ``docs(doc_id, text)``.

    Returns ``doc_id, fp, component_id``; ``component_id`` is the smallest id among the
    documents that links of at most ``budget`` differing bits reach.  Texts without
    words, NULL included, have fingerprint 0 and are linked like others.  Shorter texts
    than a shingle count as one.  Repeated rows are kept; rows without an id take part,
    and get NULL only if no document they reach has one.
    """
    fingerprints = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    prints = stored(docs.select("doc_id", fingerprints("text").alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(distinct.select("fp"), budget))
    member = distinct.join(groups, distinct["fp"] == groups["node"], "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(lowest, "root").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id count as one document.  Rows without an id all stay.

    Most documents stay and have an id of their own, so the texts are compared with the
    stored ids of the others.  Spark moves texts only if those are too many to broadcast.
    """
    ids = near_duplicates(docs, shingle, budget).groupBy("doc_id") \
        .agg(F.count("*").alias("n"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    others = stored(ids.where("doc_id is not null and (n > 1 or not first)"), "repeated-documents")
    once = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    shared = docs.join(others.where("first"), "doc_id", "left_semi").select(*docs.columns)
    return once.union(shared.dropDuplicates(["doc_id"]))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, root)) \
        .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
