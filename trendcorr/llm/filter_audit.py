"""What each filter of a chain removes, for every order in which the filters could run.

Each filter has a table of the ids that fail it.  Left-semi and left-anti joins with these tables part the documents
into those that fail a filter and those that pass, filter by filter.  What a prefix of any order leaves over is then a
union of such parts, so all orders follow from their sizes and no document is filtered twice.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import WORD, documents, stored
from trendcorr.sources.tables import table_path


def text_checks(text: Column) -> dict[str, Column]:
    """When a text fails: A too short, B repetitive words, C capital letters, D symbols of markup or code."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeated_texts(rows: DataFrame) -> DataFrame:
    """The rows ``(row, doc_id, digest)`` whose digest a smaller ``doc_id`` has too; a NULL id has no smaller one.

    The smallest id of a digest is found by aggregation, so a text with very many copies stays spread out.
    """
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return rows.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti").select("row")


def failed_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``: one bit per filter of ``failing`` (tables of ``row``), the first filter's the lowest.

    The rows that pass and those that fail are stored after each filter; they are only ids and labels.
    """
    parted = rows.withColumn("failed", F.lit(0))
    for bit, ids in enumerate(failing.values()):
        passed = parted.join(ids, "row", "left_anti")
        removed = parted.join(ids, "row", "left_semi").withColumn("failed", F.col("failed") + (1 << bit))
        parted = stored(passed.union(removed), "filtered")
    return parted


def order_effects(counts: DataFrame, names: str) -> DataFrame:
    """Effects of every step of every order of the filters ``names``, from ``counts(part, failed, n, good, toxic)``.

    ``kept`` and ``removed`` count the documents that are left after a step and that it takes, ``redundant`` those
    that fail its filter but were gone before, ``unique_fails`` those that fail no other filter.  ``shapley`` is what
    the filter removes, summed over all orders.  The work grows with the number of parts, not of documents.
    """
    spark, n = counts.sparkSession, len(names)
    # A step's effect depends on its filter and on the set of earlier ones, which so many orders share.
    cases = [(before, f, factorial(bin(before).count("1")) * factorial(n - 1 - bin(before).count("1")))
             for f in range(n) for before in range(1 << n) if not before >> f & 1]
    steps = [("".join(names[f] for f in order), k + 1, sum(1 << f for f in order[:k]), order[k])
             for order in permutations(range(n)) for k in range(n)]
    case = F.inline(F.array(*[F.struct(F.lit(before).alias("before"), F.lit(f).alias("filter"), F.lit(t).alias("orders"))
                              for before, f, t in cases]))
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.expr("shiftright(failed, filter) & 1") == 1

    def total(which: Column, value: str = "n") -> Column:
        return F.sum(F.when(which, F.col(value)).otherwise(0))

    per_case = (counts.select("*", case).groupBy("part", "before", "filter", "orders").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.expr("shiftleft(1, filter)")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost")))
    shapley = per_case.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return (per_case.join(shapley, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of the four :func:`text_checks` and of a filter for repeated texts (E), in all 120 orders, per source.

    NULL texts and sources count as empty; a document without a label is neither good nor toxic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    checks = text_checks(F.col("text"))
    facts = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
             .select("doc_id", "part", F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest"),
                     *[check.alias(f"fails_{name}") for name, check in checks.items()])
             .withColumn("row", F.monotonically_increasing_id()))
    facts = stored(facts, "filter-facts")
    failing = {name: stored(facts.where(f"fails_{name}").select("row"), f"fails-{name}") for name in checks}
    failing["E"] = stored(repeated_texts(facts.select("row", "doc_id", "digest")), "fails-E")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = facts.select("row", "doc_id", "part").join(marks, "doc_id", "left").drop("doc_id").na.fill(0, ["good", "toxic"])
    counts = failed_filters(rows, failing).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return order_effects(counts, "".join(failing))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """:func:`audit` of the ``documents`` and ``labels`` tables under ``root``."""
    return audit(documents(spark, root), spark.read.parquet(table_path(root, "labels")))
