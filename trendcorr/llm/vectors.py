"""Embedding near-duplicates by sorted projection passes.

Each pass cuts the space with random hyperplanes, writes the sides on which a
vector lies as a bit string, and sorts the vectors by it.  Similar vectors tend
to share long prefixes and so come to stand near each other; each vector is
compared with the next few.  The pairs that are similar enough join vectors to
groups.  Within each group all pairs are then compared, so that links are counted
in full however dense the group is.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import components, ranked, stored
from trendcorr.sources.tables import table_path

PASSES = 28        # sorted passes at least; large tables get more
MISSED = 1e-3      # accepted probability that no pass brings a pair at the threshold together
NEIGHBOURS = 40    # following vectors that each vector is compared with in a pass
BITS = 48          # hyperplanes of a pass
BLOCK = 4096       # vectors that a task compares at once
SIDE = BLOCK // 2  # members of a group that are compared with as many others at once
SEED = 7


def pass_count(n_vectors: int, threshold: float) -> int:
    """Passes needed for ``n_vectors`` spread evenly.

    To stand within NEIGHBOURS places, two vectors must lie on the same side of more planes the
    more vectors there are.
    """
    same_side = min(max(1 - acos(min(max(threshold, -1.0), 1.0)) / pi, 0.5), 0.99)
    together = same_side ** max(1.0, log2(max(n_vectors, 1) / NEIGHBOURS))
    return max(PASSES, ceil(log(MISSED) / log(1 - together)))


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of norm 1."""
    x = np.stack(vectors.to_numpy()).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(passes: int):
    def codes(vectors: pd.Series) -> pd.Series:
        """The bit strings of each vector, one per pass, as numbers."""
        out = [None] * len(vectors)
        lengths = vectors.map(len).to_numpy()
        bits = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            x, draw = _units(vectors.iloc[at]), np.random.default_rng([SEED, int(size)])
            found = np.stack([(x @ draw.normal(size=(size, BITS)) > 0) @ bits for _ in range(passes)], axis=1)
            for i, row in zip(at, found):
                out[i] = row
        return pd.Series(out)

    return codes


def _firsts(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of the places 0 to n - 1 that each place reaches over the links ``a``-``b``."""
    first = np.arange(n)
    while (first[a] != first[b]).any():
        low = np.minimum(first[a], first[b])
        for side in (a, b):
            np.minimum.at(first, first[side], low)
        while (first[first] != first).any():
            first = first[first]
    return first


def _compare(threshold: float):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Vectors that similar neighbours join in one block of a sorted pass, each with the first of its group."""
        block = block.sort_values("rank")
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        size = block["vector"].map(len).to_numpy()
        for n in np.unique(size):
            rows = block[size == n]
            x, node = _units(rows["vector"]), rows["node"].to_numpy()
            near = [np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= threshold)
                    for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1)]
            if near:
                a, b = np.concatenate(near), np.concatenate([at + step for step, at in enumerate(near, 1)])
                first = _firsts(len(rows), a, b)
                joined = first != np.arange(len(rows))
                found.append(pd.DataFrame({"a": node[joined], "b": node[first[joined]]}))
        return pd.concat(found)

    return links


def _count(threshold: float):
    def others(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        """Copies of similar vectors that each vector meets in a block of whole groups or of two parts of one."""
        _, low, high = key
        block = block[block["root"].duplicated(keep=False)].sort_values("root")
        root, part = block["root"].to_numpy(), block["part"].to_numpy()
        node, copies, counts = block["node"].to_numpy(), block["copies"].to_numpy(), np.zeros(len(block), np.int64)
        starts = np.flatnonzero(np.diff(root, prepend=root[:1] - 1))
        for first, end in zip(starts, [*starts[1:], len(root)]):
            x, own = _units(block["vector"].iloc[first:end]), counts[first:end]
            if 0 <= low < high:
                left, right = np.flatnonzero(part[first:end] == low), np.flatnonzero(part[first:end] == high)
                near = x[left] @ x[right].T >= threshold
                own[left], own[right] = near @ copies[first:end][right], copies[first:end][left] @ near
            else:
                near = x @ x.T >= threshold
                np.fill_diagonal(near, False)
                own[:] = near @ copies[first:end]
        return pd.DataFrame({"node": node, "others": counts})

    return others


def _linked(members: DataFrame, groups: DataFrame, n_vectors: int, threshold: float) -> DataFrame:
    """Number of rows similar to each of ``members(node, root, vector, copies)``, by comparing all pairs of a group.

    Groups of over SIDE members are dealt into parts, and each two parts meet in a task of their own.
    Smaller groups share tasks.
    """
    large = groups.groupBy("root").agg((F.count("*") + 1).alias("size")).where(F.col("size") > SIDE) \
        .select("root", F.ceil(F.col("size") / SIDE).alias("parts"))
    dealt = members.join(F.broadcast(large), "root", "left") \
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), "parts"), F.lit(0)))
    own = F.pmod(F.xxhash64("root"), F.lit(ceil((n_vectors + 1) / SIDE)))
    partners = F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long"))) \
        .otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return dealt.withColumn("home", F.when(F.col("parts").isNull(), own).otherwise(F.col("root"))) \
        .withColumn("partner", F.explode(partners)) \
        .groupBy("home", F.least("part", "partner").alias("low"), F.greatest("part", "partner").alias("high")) \
        .applyInPandas(_count(threshold), "node long, others long") \
        .groupBy("node").agg(F.sum("others").alias("others"))


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between rows of ``vectors(vec_id, embedding)`` with a cosine of ``threshold`` or more.

    Returns ``vec_id, n_links, component_id, kept``: the number of other rows linked
    directly, the smallest id reachable by links, and whether that is the row itself.
    Equal vectors are one class and always linked.  Sorted passes search for groups of
    different classes; they may miss that two groups belong together, but never link a pair
    below the threshold.  Links within a group are counted in full.  NULL, empty and zero vectors and those with a NULL or non-finite
    component link with nothing.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")))
                          .alias("vector"))
    classes = stored(rows.where("vector is not null").groupBy("vector")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    n_vectors = classes.count()
    codes = F.pandas_udf(_codes(pass_count(n_vectors, threshold)), "array<long>")
    # Among equal codes each pass has an order of its own, so that vectors meet others each time.
    passes = ranked(classes.select("node", F.posexplode(codes("vector")).alias("pass", "code"))
                    .withColumn("tie", F.xxhash64("pass", "node")), ["pass", "code", "tie", "node"], "passes")
    block = F.floor(F.col("rank") / BLOCK)
    # The first vectors of a block are also neighbours of the last ones before it.
    blocks = F.when((F.col("rank") % BLOCK < NEIGHBOURS) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    found = passes.select("node", "rank", F.explode(blocks).alias("block")).join(classes.select("node", "vector"), "node") \
        .groupBy("block").applyInPandas(_compare(threshold), "a long, b long")
    groups = components(found)
    members = classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    linked = _linked(members, groups, n_vectors, threshold)
    classes = members.join(linked, "node", "left") \
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.col("root").alias("component_id"))
    return rows.join(classes, "vector", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return similar_vectors(spark.read.parquet(table_path(root, "embeddings")))
