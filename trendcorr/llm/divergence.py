"""How far the sources of each language differ in their words, and by which words.

Words are counted with Arrow's string and grouping functions where the texts are read, so only one row per
(language, source, word) and chunk of texts is shuffled.  Merged counts become whole shares per billion, and all
later sums run on whole numbers: results don't depend on the order of rows or on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, stored

# What stands between terms: anything but ASCII letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UNIT = 1_000_000_000
# A chunk of texts that is counted at once: at most so many characters, unless a single text is longer.
CHUNK_CHARS = 1 << 22
# Numbers held at once while pairs of sources are compared.
BLOCK_CELLS = 1 << 20

_COUNTS = "lang string, source string, term string, n long, docs long"
_PAIRS = "lang string, a int, b int, value long"


def _count(chunk: pa.Table) -> pa.Table:
    """Occurrences and documents per language, source and term of a few texts.

    A (language, source) without terms still gets a row: the empty term, which every text counts once.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(chunk["text"].combine_chunks()), SEPARATORS)
    doc = pc.list_parent_indices(words)
    flat = pc.list_flatten(words)
    filled = pc.not_equal(flat, "")
    doc, flat = doc.filter(filled), flat.filter(filled)
    every = pa.array(np.arange(len(chunk)), doc.type)
    doc = pa.concat_arrays([doc, every])
    coded = pa.concat_arrays([flat, pa.array([""] * len(chunk), flat.type)]).dictionary_encode()
    per_doc = pa.table({"doc": doc, "code": coded.indices}).group_by(["doc", "code"]).aggregate([([], "count_all")])
    found = pa.table({"lang": chunk["lang"].take(per_doc["doc"]), "source": chunk["source"].take(per_doc["doc"]),
                      "code": per_doc["code"], "n": per_doc["count_all"]})
    found = found.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    term = coded.dictionary.take(found["code"].combine_chunks())
    return pa.table({"lang": found["lang"], "source": found["source"], "term": term,
                     "n": found["n_sum"], "docs": found["n_count"]})


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Slices of a batch of about ``CHUNK_CHARS`` characters each."""
    rows = pa.Table.from_batches([batch])
    ends = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(rows):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
        yield rows.slice(start, stop - start)
        start = stop


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _chunks(batch):
            yield from _count(chunk).combine_chunks().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` per language, source and term.

    NULL languages, sources and texts count as empty.  The empty term stands for the documents themselves, so a
    group without any term is still there.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> str:
    """1 + floor(UNIT * (count + 1) / total); decimals keep it exact for any count."""
    return f"1 + (cast({count} + 1 as decimal(20, 0)) * {UNIT}) div greatest({total}, 1)"


def _gain(p: str, q: str) -> str:
    """floor((p - q)^2 / q), which fits a long as shares are about ``UNIT`` at most."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of floor((p - q)^2 / q) per ordered pair of a language's sources, over the terms of a task.

    A sum can't overflow: it is at most the square of the summed shares, which are about ``UNIT`` plus one per term.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for lang in pc.unique(rows["lang"]).to_pylist():
            own = rows.filter(pc.equal(rows["lang"], lang)).combine_chunks()
            unseen = np.array(own["unseen"][0].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(unseen), len(unseen)), np.int64))
            slots, shares = own["slots"].combine_chunks(), own["shares"].combine_chunks()
            term = pc.list_parent_indices(slots).to_numpy()
            slot, share = (pc.list_flatten(x).to_numpy() for x in (slots, shares))
            step = max(1, BLOCK_CELLS // len(unseen))
            for start in range(0, len(own), step):
                stop = min(start + step, len(own))
                lo, hi = np.searchsorted(term, (start, stop))
                table = np.tile(unseen, (stop - start, 1))
                table[term[lo:hi] - start, slot[lo:hi]] = share[lo:hi]
                for a in range(len(unseen)):
                    gap = table[:, a:a + 1] - table
                    total[a] += (gap * gap // table).sum(axis=0)
    for lang, total in sums.items():
        n = len(total)
        a, b = np.divmod(np.arange(n * n), n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (n * n), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
             pa.array(total.ravel(), pa.int64())], ["lang", "a", "b", "value"])


def divergences(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language with one another, and each source with its whole language.

    Terms count that at least ``min_docs`` documents of the language hold.  ``part`` ``pair`` has the divergence of
    each source from each other source of its language, summed over all these terms; ``part`` ``term`` has the
    ``top_terms`` terms that a source uses most beyond their share in the language.  ``rank`` orders the items of a
    source by value.  The pairs of a language are as many as its sources squared, in the result and in each task.
    """
    counts = term_counts(docs)
    merged = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source")),
        "term-counts")
    kept = merged.where((F.col("term") != "") & (F.col("docs") >= min_docs))
    by_source = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (merged.where("term = ''").select("lang", F.inline("by_source")).drop("n")
              .join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0)
              .withColumn("slot", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
              .selectExpr("lang", "source", "slot", "total + terms as total", "lang_total + terms as lang_total"))
    groups = stored(groups.withColumn("unseen", F.expr(_share("0", "total"))), "term-totals")
    used = by_source.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "slot", F.expr(_share("n", "total")).alias("p"),
        F.expr(_share("lang_n", "lang_total")).alias("q"))

    unseen = groups.groupBy("lang").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("slot", "unseen"))), lambda x: x["unseen"]).alias("unseen"))
    per_term = (used.groupBy("lang", "term").agg(F.collect_list(F.struct("slot", "p")).alias("by_slot"))
                .join(unseen, "lang").select("lang", F.col("by_slot.slot").alias("slots"), F.col("by_slot.p").alias("shares"),
                                             "unseen"))
    sums = per_term.mapInArrow(_pair_sums, _PAIRS).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", F.col("slot").alias("a")), groups.select(
        "lang", F.col("source").alias("item"), F.col("slot").alias("b"))
    pairs = (one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       F.expr(_gain("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """:func:`divergences` of the ``documents`` table under ``root``."""
    return divergences(documents(spark, root))
