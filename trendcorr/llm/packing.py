"""Pack token sequences by bulk-synchronous best fit.

All pieces are range-sorted by length, longest first, which gives each its
rank.  The pieces of one length then move together in one step: a sweep finds
the smallest gaps that hold them, the rank decides which piece gets which gap,
the gaps shrink, and the next length follows.  Equal gaps are one entry with a
count, so the sweeps work on tables that the sequence length bounds, however
many documents there are; Spark does the sorting, the counting and the placing.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, ranked, stored

CACHED_WORDS = 600_000
CACHED_LENGTH = 100     # bytes of the longest word that is kept
TEXTS_AT_ONCE = 200
CLOSING = re.compile(rb"[.,!?;:|&%*$#](?<=[a-z].)[.,!?;:|&%*$#]*(?=\s|$)")
COMBINING = re.compile(b"[\xcc\xcd]")    # first byte of the marks U+0300 to U+036F
PIECES = "doc_id long, no_id boolean, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids, as little-endian unsigned 32-bit numbers, of single words.

    For tokenizers that drop white space, ignore case and split words between a letter and
    punctuation: words that differ only in these are looked up as one.
    """

    def __init__(self, tokenizer, known: dict[bytes, bytes]):
        self.tokenizer, self.known = tokenizer, known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        words = [self.words(t.encode()) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return ids

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        """Words in small letters, with closing punctuation as words of its own.

        Texts that may hold special tokens, which have a case, or combining marks, which join
        some small letters but not their capitals, keep their letters.
        """
        if b"<" not in text and not COMBINING.search(text):
            text = text.lower()
        return CLOSING.sub(rb" \g<0>", text).split()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, add ``end_id`` and cut what is longer than ``capacity``.

    The file is read on the driver.  Each Python worker gets the tokenizer once, with an empty
    table of known words that its later tasks go on using.
    """
    from tokenizers import Tokenizer

    tokenizer = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer_file), {}))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads only cost it time
        words, end = WordIds(*tokenizer.value), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for first in range(0, len(frame), TEXTS_AT_ONCE):
                several = frame.iloc[first:first + TEXTS_AT_ONCE]
                encoded = words.encode([t or "" for t in several["text"]])
                for doc_id, no_id, ids in zip(several["doc"], several["no_id"], encoded):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, no_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc"), F.col("doc_id").isNull().alias("no_id"), "text") \
        .mapInPandas(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are of each.

    Returns rows (first rank, first sequence, pieces per sequence, offset,
    length) sorted by rank; ranks run over all pieces, longest first.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (first sequence, sequences)
    sizes: list[int] = []
    moves, rank, opened = [], 0, 0

    def add(size: int, first: int, width: int) -> None:
        if size and width:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, width))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                width = -(-left // (capacity // length))
                add(capacity, opened, width)
                opened += width
                continue
            size = sizes[at]
            first, width = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            each = size // length
            placed = min(left, width * each)
            moves.append((rank, first, each, capacity - size, length))
            full, rest = divmod(placed, each)
            add(size - each * length, first, full)
            add(size - rest * length, first + full, 1 if rest else 0)
            used = full + (rest > 0)
            add(size, first + used, width - used)
            rank, left = rank + placed, left - placed
    return np.array(moves, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` in sequences of at most ``capacity`` tokens.

    Returns one row per piece with its ``sequence_id`` and ``offset`` there.
    Only documents longer than a sequence are cut.  NULL text counts as empty
    and takes one token; repeated rows are placed as often as they occur; an
    empty table gives no rows.
    """
    # Stored first: range-sorting samples its input, which would tokenize everything twice.
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "tokens")
    pieces = ranked(pieces.withColumn("short", -F.col("length")),
                    ["short", "no_id", "doc_id", "piece", "ids_crc32"], "pieces")
    counts = {int(n): int(c) for n, c in pieces.groupBy("length").count().collect()}
    moves = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    def place(ranks: pd.Series) -> pd.DataFrame:
        first, sequence, each, offset, length = moves.value.T
        at = np.searchsorted(first, ranks, side="right") - 1
        over, slot = np.divmod(ranks.to_numpy() - first[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + over, "offset": offset[at] + slot * length[at]})

    return pieces.withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")("rank")) \
        .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "piece", "start", "length", "ids_crc32",
                "place.sequence_id", "place.offset")


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(documents(spark, root), tokenizer_path())
