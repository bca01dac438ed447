"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents, look-alike letters of other alphabets and
digits standing for letters become plain letters, anything else a blank.  An
Aho-Corasick automaton then finds all lexicon entries in one sweep.  Entries are
word beginnings with weights learned from labelled documents; inside phrases in
which an entry is harmless it doesn't count.  The sum, also in relation to the
text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, held_out
from trendcorr.sources.tables import table_path

# Letters of other alphabets, digits and signs that are used in place of Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "8": "b", "@": "a", "$": "s", "!": "i",
}

MAX_TRAINING_DOCS = 4000    # labelled documents of each class that the lexicon is learned from
MAX_TRAINING_BYTES = 50_000 # longer documents are scored like all others, but nothing is learned from them
STEMS = range(4, 10)        # lengths of the word beginnings considered
MIN_DOCS = 8                # toxic documents that must hold an entry
MIN_WEIGHT = 1.5            # log odds that an entry needs
MIN_GAIN = 1.5              # log odds by which a longer entry must beat its own beginning
MIN_HARMLESS = 3            # clean documents that make a phrase an exception


class Folding(dict):
    """Translation table from code points to plain lower-case letters or blanks."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code).lower()[:1]
        plain = LOOKALIKES.get(char) or unicodedata.normalize("NFKD", char)[:1].lower()
        plain = LOOKALIKES.get(plain, plain)
        self[code] = None if unicodedata.combining(char) else plain if plain.isalpha() else " "
        return self[code]


def fold(text: str | None, table: Folding) -> str:
    return f" {(text or '').translate(table)} "


@dataclass
class Lexicon:
    """Weights of entries, phrases in which entries are harmless, and the coefficients of the final score."""

    weights: dict[str, float]
    coefficients: list[float]
    exceptions: set[str] = field(default_factory=set)

    def sums(self, texts: list[str]) -> np.ndarray:
        """Summed weight of the entries in each folded text, without those inside exception phrases.

        A word that is repeated counts once.
        """
        import ahocorasick

        if not self.weights:
            return np.zeros(len(texts))
        automaton = ahocorasick.Automaton()
        for known in (*self.weights, *self.exceptions):
            automaton.add_word(known, known)
        automaton.make_automaton()
        return np.array([self._sum(text, automaton.iter(text)) for text in texts])

    def _sum(self, text: str, matches: Iterator[tuple[int, str]]) -> float:
        found = []      # where each entry begins, the entry, and what follows: it tells apart words that begin alike
        for last, known in matches:
            begin = last + 1 - len(known)
            if known in self.exceptions:
                while found and found[-1][0] >= begin:
                    found.pop()
            else:
                found.append((begin, known, text[last + 1:last + 4]))
        return sum(self.weights[entry] for entry, _ in sorted({f[1:] for f in found}))

    def scores(self, sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(sums, lengths) @ np.array(self.coefficients))))


def _features(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Constant, amount, and amount per thousand characters (short texts count as 200)."""
    return np.stack([np.ones(len(sums)), np.log1p(sums), np.log1p(1000 * sums / np.maximum(lengths, 200))], 1)


def _distinct(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The texts without near copies, whose every word would look telling."""
    seen, keep = set(), []
    for i, text in enumerate(texts):
        words = text.split()
        grams = np.array([zlib.crc32(" ".join(g).encode()) for g in zip(words, words[1:], words[2:])] or
                         [zlib.crc32(text.encode())], np.uint64)
        marks = {(k, int((grams * np.uint64(m) % np.uint64(4294967291)).min()))
                 for k, m in enumerate((2654435761, 2246822519, 3266489917))}
        if not marks & seen:
            keep.append(i)
        seen |= marks
    return [texts[i] for i in keep], labels[keep]


def learn_lexicon(texts: list[str], labels: list[int], class_sizes: tuple[int, int]) -> Lexicon:
    """Learn entries, exceptions and coefficients from labelled texts (1 is toxic).

    ``class_sizes`` are the numbers of clean and toxic documents the texts stand for.
    """
    table = Folding()
    texts, toxic = _distinct([fold(t, table) for t in texts], np.array(labels, bool))
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic):
        seen[bool(label)].update({" " + w[:n] for w in set(text.split()) for n in STEMS if len(w) >= n})
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    weights: dict[str, float] = {}
    for entry in sorted(seen[True], key=lambda e: (len(e), e)):
        hits, clean = seen[True][entry], seen[False][entry]
        weight = float(np.log((hits + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean + 0.5)))
        if hits >= MIN_DOCS and weight >= MIN_WEIGHT \
                and not any(weights.get(entry[:n], -9) > weight - MIN_GAIN for n in range(5, len(entry))):
            weights[entry] = weight
    lexicon = Lexicon(weights, [0.0] * 3)
    phrases = {True: Counter(), False: Counter()}
    for text, label, total in zip(texts, toxic, lexicon.sums(texts)):
        words = text.split() if total else []
        phrases[bool(label)].update({f" {a} {b} " for a, b in zip(words, words[1:])
                                     if any(" " + w[:n] in weights for w in (a, b) for n in STEMS)})
    for phrase, clean in phrases[False].items():
        if clean >= MIN_HARMLESS and clean * n_toxic > phrases[True][phrase] * n_clean:
            lexicon.exceptions.add(phrase)
    x = _features(lexicon.sums(texts), np.array([len(t) for t in texts]))
    share = np.where(toxic, class_sizes[1] / max(n_toxic, 1), class_sizes[0] / max(n_clean, 1))
    lexicon.coefficients = _logistic(x, toxic.astype(float), share / max(share.sum(), 1e-9)).tolist()
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (share * (p - y)) + penalty * beta
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        beta -= np.linalg.solve(curve, slope)
    return beta


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pd.DataFrame, dict]:
    """Up to ``per_class`` labelled texts of each class, and the class sizes; held-out documents never count.

    With MAX_TRAINING_BYTES this bounds what the driver gets, 400 MB for two classes of 4,000.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
    sizes = {int(k): int(n) for k, n in usable.groupBy(label).count().collect()}
    picked = [usable.where(F.col(label) == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = picked[0].union(picked[1]).select("doc_id", F.col(label).alias("label"))
    rows = (docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= MAX_TRAINING_BYTES)
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label").toPandas())
    return rows.sort_values("doc_id", kind="stable"), sizes


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """Learn from the labelled rows of ``docs(doc_id, text)``; returns a function that scores a text column.

    The lexicon is learned from at most MAX_TRAINING_DOCS documents of each class in
    ``labels(doc_id, toxic)``.  NULL counts as empty text, which holds no entry and gets
    the score of clean text; without labels all texts score alike, at 0.5.
    """
    rows, sizes = training_texts(docs, labels, "toxic", MAX_TRAINING_DOCS)
    lexicon = learn_lexicon(rows["text"].tolist(), rows["label"].tolist(), (sizes.get(0, 0), sizes.get(1, 0)))
    table = Folding()

    def score(texts: pd.Series) -> pd.Series:
        folded = [fold(t, table) for t in texts]
        return pd.Series(lexicon.scores(lexicon.sums(folded), np.array([len(t) for t in folded], float)))

    return F.pandas_udf(score, "double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs(doc_id, text)``; see toxicity_scorer."""
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_scorer(docs, labels)("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, or at 0.5 because nothing could be learned."""
    return docs.where(toxicity_scorer(docs, labels)("text") <= 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity_scores(documents(spark, root), spark.read.parquet(table_path(root, "labels")))
