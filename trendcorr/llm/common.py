"""Helpers shared by the corpus operators: stored steps, ranks, link components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.session import new_work_dir
from trendcorr.sources.tables import table_path

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(table_path(root, "documents"))


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps start from the written rows, so a lost executor costs only the
    tasks it was running, and the rows stay the same however often they are read.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, order: list[str], label: str) -> DataFrame:
    """Store ``df`` range-sorted by ``order`` with each row's place in ``rank``, from 0.

    Only one row count per partition passes through the driver.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()), label)
    part = F.shiftright("at", 33)
    first, offsets = 0, []
    for number, count in sorted(tuple(r) for r in rows.groupBy(part).count().collect()):
        offsets.append((number, first))
        first += count
    starts = df.sparkSession.createDataFrame(offsets, "part long, first long")
    return (rows.join(F.broadcast(starts), part == F.col("part"))
            .withColumn("rank", F.col("first") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("at", "part", "first"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)`` as rows ``(node, root)``.

    ``root`` is the smallest node reachable.  Nodes that are their own root, or
    stand in no link with another node, have no row.  Large-star and small-star
    steps alternate until every node points straight at its root; a node with
    very many neighbours is handled by minimum aggregations and joins alone.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("u <> v").distinct()
    edges = stored(edges, "links")
    while not _flat(edges):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.union(low.select("u", "m")).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _flat(edges: DataFrame) -> bool:
    """True if each node has one parent and no parent has a parent."""
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")) \
        .union(edges.select("v", F.lit(0), F.lit(1)))
    bad = roles.groupBy("n").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")) \
        .where("child > 1 or (child = 1 and parent = 1)")
    return bad.isEmpty()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
