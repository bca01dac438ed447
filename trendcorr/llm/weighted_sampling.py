"""Fingerprints of weighted word counts, by consistent weighted sampling.

A text is a set of words, each weighing as often as it occurs.  Every position
of a fingerprint draws one (word, weight level) from that set such that two
texts draw the same with probability equal to their generalised Jaccard
similarity: the sum of the smaller counts over the sum of the larger ones.  So
the share of equal positions estimates that similarity.

For each word a position takes ``c`` and ``r`` from Gamma(2, 1) and ``b`` from
U(0, 1), all fixed by the word and the position.  The weight ``w`` is rounded
down to a level ``t = floor(ln w / r + b)``, and the word with the smallest
``a = c * exp(-r * (t - b + 1))`` is drawn.  ``a`` depends on the word and its
level alone, so it serves as the name of the draw.

Both gamma numbers are built as sums of two exponential ones, ``c = x + y`` and
``r = s + z`` with ``s = r * (1 - b) = ln(c / x)``.  Then ``a`` is ``x`` on the
level that holds weight 1, and shrinks by ``exp(-r)`` with each level above it.
As most words of a text occur once, few logarithms are left to compute.

Only built-in functions run here: no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcorr.llm.common import WORD, documents

SAMPLES = 64
# Hexadecimal digits of a position in the written fingerprint.
DIGITS = 4


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_weights(text: Column) -> Column:
    """The different words of ``text`` as structs (hash of the word, number of occurrences); empty for NULL."""
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), lambda w: F.xxhash64(w))

    def counted(words: Column) -> Column:
        # Places behind the last occurrence of each word in the sorted hashes.
        ends = F.filter(F.transform(words, lambda w, i: F.when(F.get(words, i + 1) == w, 0).otherwise(i + 1)),
                        lambda end: end > 0)
        return _with(ends, lambda e: F.transform(e, lambda end, i: F.struct(
            F.get(words, end - 1).alias("word"), (end - F.coalesce(F.get(e, i - 1), F.lit(0))).alias("weight"))))

    return _with(F.sort_array(hashes), counted)


def _uniform(draw: int) -> Column:
    """A number between 0 and 1 that the word and ``draw`` fix."""
    return (F.shiftrightunsigned(F.xxhash64("word", F.lit(draw)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def _draw(position: int) -> Column:
    """``exp(-a)`` of the word at its weight; the largest one is drawn."""
    u, v, w = (_uniform(3 * position + i) for i in range(3))
    x, y = -F.ln(u), -F.ln(v)
    s = F.ln(1 + y / x)
    r = s - F.ln(w)
    steps = F.floor((F.ln("weight") - s) / r) + 1  # levels above that of weight 1
    return (F.when(F.col("weight") == 1, u).when((F.col("weight") - 1) * x < y, u)
            .otherwise(F.exp(-x * F.exp(-r * steps))))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Each row's ``keys`` with its ``fingerprint``: ``DIGITS`` hexadecimal digits per position.

    ``keys`` must tell the rows apart.  NULL and texts without words get a fingerprint of zeros.  The words of
    a text are counted within its row; only one row per text leaves a task.
    """
    words = texts.select(*keys, F.explode_outer(word_weights(F.col(text))).alias("w")).select(*keys, "w.*")
    drawn = words.groupBy(*keys).agg(*[F.max(_draw(i)).alias(f"draw_{i}") for i in range(samples)])
    digits = [F.when(F.col(f"draw_{i}").isNull(), "0" * DIGITS).otherwise(
        F.right(F.concat(F.lit("0" * DIGITS), F.hex(F.xxhash64(f"draw_{i}"))), F.lit(DIGITS))) for i in range(samples)]
    return drawn.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal positions of two fingerprints: an estimate of the similarity of their texts."""
    def parts(fingerprint: Column) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f".{{{DIGITS}}}"), F.lit(0))

    same = F.zip_with(parts(a), parts(b), lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(same)


def _starts(ids: DataFrame) -> list[int]:
    """The smallest id of each of many ranges that hold about as many rows each; one number per range is collected."""
    ranges = 8 * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (ids.repartitionByRange(ranges, "id").groupBy(F.spark_partition_id()).agg(F.min("id")).collect())
    return sorted(first for _, first in found)


def _range_of(number: Column, starts: list[int]) -> Column:
    """Index of the last of ``starts`` that isn't above ``number``; looks through blocks first, then through one block."""
    def fixed(numbers: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")

    width = max(1, int(len(starts) ** 0.5))
    block = F.size(F.filter(fixed(starts[::width]), lambda s: s <= number)) - 1
    return _with(block, lambda k: k * width + F.size(F.filter(
        F.slice(fixed(starts), k * width + 1, F.lit(width)), lambda s: s <= number)) - 1)


def with_next_text(docs: DataFrame) -> DataFrame:
    """The documents with ``next_text``, the text of the one with the next higher ``doc_id``; the first follows the last.

    Returns ``part`` and ``place``, which tell rows apart and order them, ``guest``, ``doc_id``, ``text`` and
    ``next_text``.  Ids are cut into ranges, and each range also holds the first document of the next one as a
    guest, so no task sees more than a few ranges.  Texts are shuffled once.  NULL ids come first; rows of equal id
    are ordered by text.
    """
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("id"))
    starts = _starts(docs.select(order.alias("id")))
    if not starts:
        return rows.select(F.lit(0).alias("part"), F.lit(0).alias("place"), F.lit(False).alias("guest"),
                           "doc_id", "text", F.lit("").alias("next_text"))
    own = _range_of(F.col("id"), starts)
    before = F.pmod(F.col("own") - 1, F.lit(len(starts)))
    is_start = F.array_contains(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("id"))
    seats = F.when(is_start, F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("guest")),
                                     F.struct(before.alias("part"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("guest"))))
    by_id = Window.partitionBy("part").orderBy("guest", "id", "text")
    return (rows.withColumn("own", own).select("doc_id", "text", "id", F.explode(seats).alias("seat"))
            .select("seat.part", "seat.guest", "doc_id", "text", "id")
            .select("part", F.row_number().over(by_id).alias("place"), "guest", "doc_id", "text",
                    F.lead("text", 1, "").over(by_id).alias("next_text")))


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of all documents and of what an edit leaves of them, to see how far likeness follows an edit.

    The edit replaces the last half of a text (rounded down) by the start of the next document.  ``near_edited``
    is the likeness of a text to its edited form, ``near_next`` that to the next document.  One row per input row;
    a NULL text counts as empty, and two texts without words are alike in full.
    """
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), chars - half), F.left(F.col("next_text"), half))
    keys = ["part", "place", "guest", "doc_id", "n_chars", "edited_sha256", "form"]
    forms = (with_next_text(docs)
             .select("part", "place", "guest", "doc_id", chars.cast("long").alias("n_chars"), "text", edited.alias("edited"))
             .withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256))
             .select(*keys[:-1], F.posexplode(F.array("text", "edited")).alias("form", "text")))
    # In this order a text is followed by its edited form, then by the next text.
    in_order = Window.partitionBy("part").orderBy("place", "form")
    found = fingerprints(forms, keys, samples=samples)
    return (found.withColumn("edited_fingerprint", F.lead("fingerprint").over(in_order))
            .withColumn("next_fingerprint", F.lead("fingerprint", 2).over(in_order))
            .where("form = 0 and not guest")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """:func:`edited_fingerprints` of the ``documents`` table under ``root``."""
    return edited_fingerprints(documents(spark, root))
