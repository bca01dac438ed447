"""Quality classifier on supervised subword embeddings.

Words and their character n-grams are hashed into a table of learned vectors.  A
word's vector is the mean of its n-grams' vectors and its own, a document's the
mean over its words, and a softmax layer turns that into the probability of good
quality.  A word pair that the text has held before adds a vector of its own, as
repetition does not show in single words.  Vectors and layer are trained together
by stochastic gradient descent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, held_out
from trendcorr.llm.toxicity import training_texts
from trendcorr.sources.tables import table_path

MAX_TRAINING_DOCS = 2000   # labelled documents of each class
BUCKETS = 1 << 17          # hashed vectors; one more stands for repeated word pairs
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5
GRAMS = (3, 4)             # lengths of character n-grams
SPREAD = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 300_000
TEXTS_AT_ONCE = 200


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of ``words`` and their n-grams of UTF-8 bytes, and the word that each row belongs to."""
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    text = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    owner, starts = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
    letters = (text + np.uint64(1)) * SPREAD
    place = np.arange(len(text)) - starts[owner]
    hashes = [np.add.reduceat((letters ^ (letters >> np.uint64(29))) * (2 * place + 1).astype(np.uint64) * SPREAD, starts)]
    owners = [np.arange(len(words))]
    for n in GRAMS:
        found = np.full(max(0, len(text) - n + 1), n, np.uint64)
        for k in range(n):
            found = (found ^ letters[k:k + len(found)]) * SPREAD
        inside = owner[:len(found)] == owner[n - 1:]
        hashes.append(found[inside])
        owners.append(owner[:len(found)][inside])
    mixed = np.concatenate(hashes)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def repeats(words: list[bytes]) -> int:
    """Word pairs that the text has held before."""
    return max(0, len(words) - 1 - len(set(zip(words, words[1:]))))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a text and their weights, which add up to 1; empty without words."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    times = Counter(words)
    rows, owner = subwords(list(times))
    weights = (np.array(list(times.values())) / np.bincount(owner))[owner]
    again = repeats(words)
    if again:
        rows, weights = np.append(rows, BUCKETS), np.append(weights, again)
    rows, at = np.unique(rows, return_inverse=True)
    return rows, np.bincount(at, weights) / (len(words) + again)


@dataclass
class Model:
    """Each table row's pull towards good quality, in log odds, and the layer's bias."""

    pulls: np.ndarray
    bias: float


def train(texts: list[str | None], labels: list[int], class_sizes: tuple[int, int]) -> Model:
    """Learn from labelled texts; each class weighs as much as the documents it stands for."""
    rng = np.random.default_rng(0)
    table = rng.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    bags, y = [bag(t) for t in texts], np.array(labels, int)
    share = np.array([class_sizes[k] / max(1, (y == k).sum()) for k in (0, 1)])
    share = share / max(share.max(), 1e-9)
    steps = EPOCHS * len(bags)
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(EPOCHS)]).astype(int)
                             if bags else []):
        rate = RATE * (1 - step / steps) * share[y[i]]
        rows, weights = bags[i]
        mean = (weights[:, None] * table[rows]).sum(axis=0)
        odds = np.exp((z := mean @ layer + bias) - z.max())
        error = odds / odds.sum()
        error[y[i]] -= 1
        pull = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        # A table row moves by its share of the text; the factor makes up for its small size.
        table[rows] -= rate * 20 * np.outer(weights, pull)
    return Model((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class WordPulls(dict):
    """Each word's pull: the mean over its table rows."""

    def __init__(self, pulls: np.ndarray):
        self.pulls = pulls

    def learn(self, words: set[bytes]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
            new = list(words)
        else:
            new = list(words - self.keys())
        if new:
            rows, owner = subwords(new)
            self.update(zip(new, (np.bincount(owner, self.pulls[rows]) / np.bincount(owner)).tolist()))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs(doc_id, text)``.

    Trained on at most MAX_TRAINING_DOCS documents of each class in ``labels(doc_id,
    quality)``.  A document passes (``predicted`` 1) from a score of 0.3.  Texts without
    words, NULL included, get the score of the layer's bias alone.
    """
    rows, sizes = training_texts(docs, labels, "quality", MAX_TRAINING_DOCS)
    model = train(rows["text"].tolist(), rows["label"].tolist(), (sizes.get(0, 0), sizes.get(1, 0)))
    pulls, bias = docs.sparkSession.sparkContext.broadcast(model.pulls), model.bias

    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordPulls(pulls.value)
        for texts in frames:
            odds = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                several = [(t or "").encode().split() for t in texts.iloc[first:first + TEXTS_AT_ONCE]]
                known.learn(set().union(*several))
                for words in several:
                    again = repeats(words)
                    total = sum(map(known.__getitem__, words)) + again * float(known.pulls[BUCKETS])
                    odds.append(total / max(1, len(words) + again) + bias)
            yield pd.Series(1 / (1 + np.exp(-np.array(odds, float))))

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.pandas_udf(score, "double")("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents."""
    return quality_scores(documents(spark, root), spark.read.parquet(table_path(root, "labels")))
