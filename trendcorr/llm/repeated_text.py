"""Remove passages that an earlier document already holds, byte by byte.

Every string of ``window`` bytes that also starts in a document with a smaller id
is found by comparing hashes, from coarse to fine.  Suffixes are not sorted:

1. Each window is represented by its smallest 20-byte string, so that neighbouring
   windows mostly share one.  These strings are the first digit: they are dealt out
   by hash, and those that one document alone holds are settled.
2. The whole stretch of text under neighbouring windows is the second digit.  If an
   earlier document has the same stretch, all its windows are repeated.
3. What is left, mostly the edges of passages, is compared window by window.

A string that very many documents hold, such as a common line, never fills a bucket: each batch of
documents sends at most a few stretches around it, which suffice to tell that it is shared, and
leaves its others to the third step.  There, each task sends equal windows once.

Digits, as the hashes are called here, travel as packed arrays, a few per task and bucket, and not as rows.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, stored

GRAM = 20               # bytes of the first digit
SEGMENT = 1 << 20       # bytes hashed at once
BUCKET_BYTES = 16e6     # text per bucket
COMMON = 8              # stretches around one string from which on a batch sends only two of them to its bucket
NO_ID = np.iinfo(np.int64).max
PACKED = "kind string, bucket long, data binary"
BASE = 0x9E3779B97F4A7C15   # odd, so that it has an inverse modulo 2**64
RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as bytes; grouping the bytes of equal weight makes them compress well."""
    import zstandard

    planes = [(a.dtype.str, len(a), a.view(np.uint8).reshape(len(a), -1).T.tobytes()) for a in arrays]
    return zstandard.compress(pickle.dumps(planes), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    import zstandard

    return [np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(-1, size).T).reshape(-1).view(kind) if size
            else np.empty(0, kind) for kind, size, raw in pickle.loads(zstandard.decompress(data))]


def scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of all substrings of a text from sums over its prefixes."""

    def __init__(self, size: int):
        self.letters = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up, self.down = (self.powers(b, size + 1) for b in (BASE, pow(BASE, -1, 1 << 64)))

    @staticmethod
    def powers(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def read(self, text: bytes) -> None:
        values = self.letters[np.frombuffer(text, np.uint8)] * self.up[:len(text)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scatter((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        count = max(0, len(self.sums) - size)
        return scatter((self.sums[size:] - self.sums[:count]) * self.down[:count] + np.uint64(size))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:size - width], x[width - size:]) if size < width else x


def segments(texts: list[bytes], window: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined, or cut, to about SEGMENT bytes: bytes, then row, first byte and size of each part.

    Cut parts overlap so that each window lies in one part.
    """
    parts, total = [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(0, len(text) - window + 1), SEGMENT):
            part = text[at:at + SEGMENT + window - 1]
            if total + len(part) > SEGMENT + window and parts:
                yield b"".join(p[2] for p in parts), *(np.array(x) for x in zip(*((r, a, len(p)) for r, a, p in parts)))
                parts, total = [], 0
            parts.append((row, at, part))
            total += len(part)
    if parts:
        yield b"".join(p[2] for p in parts), *(np.array(x) for x in zip(*((r, a, len(p)) for r, a, p in parts)))


def stretches(texts: list[bytes], window: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest string.

    Returns the hashes of that string and of the text under the run, the row, the first window's start
    and the number of windows.
    """
    found = []
    for text, rows, firsts, sizes in segments(texts, window):
        hasher.read(text)
        grams = hasher.every(GRAM)
        low = np.uint64((1 << 22) - 1)
        least = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - GRAM + 1)
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(rows)), sizes)[:len(least)]
        starts = np.flatnonzero(ends[part] - np.arange(len(least)) >= window)
        at, part = (least[starts] & low).astype(np.int64), part[starts]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (part[1:] != part[:-1])]))
        count, begin = np.diff(np.append(new, len(starts))), starts[new]
        found.append((grams[at[new]], hasher.of(begin, begin + count - 1 + window), rows[part[new]],
                      begin - (ends - sizes)[part[new]] + firsts[part[new]], count))
    empty = (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found)) if found else empty


def firsts_of(keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest ``doc`` among the items that are equal in all ``keys``."""
    order = np.lexsort((doc, *keys[::-1]))
    new = np.concatenate([[True], np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)])[:len(doc)]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    low, high = np.empty_like(doc), np.empty_like(doc)
    low[order] = doc[order][starts][group]
    high[order] = doc[order][np.append(starts[1:], len(doc)) - 1][group] if len(doc) else 0
    return low, high


def inner_items(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks all but the first and last item of each key with COMMON items or more from several documents.

    Items are sorted by key and ``doc``.  Equal stretches of several documents are gone before, so the two that
    stay differ in document and stretch: whoever shares the key learns from them that it is shared.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[:len(keys)]
    sizes = np.diff(np.append(starts, len(keys)))
    ends = starts + sizes - 1
    inner = np.repeat((sizes >= COMMON) & (doc[starts] < doc[ends]), sizes)
    inner[starts] = inner[ends] = False
    return inner


def send(kind: str, bucket: np.ndarray, doc: np.ndarray, check: np.ndarray, row: np.ndarray,
         *items: np.ndarray) -> pd.DataFrame:
    """One packed row per bucket: the documents concerned, then the items, each with its document's place."""
    order, out = np.argsort(bucket, kind="stable"), []
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for at in np.split(order, edges[1:]) if len(order) else []:
        used, place = np.unique(row[at], return_inverse=True)
        out.append((kind, int(bucket[at[0]]), pack(doc[used], check[used], place.astype(np.uint32), *(x[at] for x in items))))
    return pd.DataFrame(out, columns=["kind", "bucket", "data"])


def gathered(packed: pd.Series) -> list[np.ndarray]:
    """Packed rows of one kind put together: documents and checksums, places, items."""
    total, out = 0, []
    for docs, checks, place, *items in map(unpack, packed):
        out.append((docs, checks, place.astype(np.int64) + total, *items))
        total += len(docs)
    return [np.concatenate(x) for x in zip(*out)]


def home(doc: np.ndarray, check: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket where a document's text and the findings on it meet."""
    return (scatter(doc.astype(np.uint64) * np.uint64(BASE) ^ check.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _batch(frame: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    texts = [t.encode() for t in frame["text"]]
    return texts, frame["doc"].to_numpy(), np.array([zlib.crc32(t) for t in texts], np.uint32)


def _first_digits(window: int, buckets: int) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(SEGMENT + 2 * window)
        for frame in frames:
            texts, doc, check = _batch(frame)
            gram, stretch, row, start, count = stretches(texts, window, hasher)
            # What an earlier document of the same batch holds needs no further search.
            known = firsts_of([gram, stretch], doc[row])[0] < doc[row]
            start, count = start.astype(np.uint32), count.astype(np.uint16)
            yield send("repeated", home(doc, check, buckets)[row[known]], doc, check, row[known], start[known], count[known])
            new = np.flatnonzero(~known)
            new = new[np.lexsort((doc[row[new]], gram[new]))]
            common = inner_items(gram[new], doc[row[new]])
            left, new = new[common], new[~common]
            yield send("open", home(doc, check, buckets)[row[left]], doc, check, row[left], start[left], count[left])
            yield send("digit", (gram[new] % np.uint64(buckets)).astype(np.int64), doc, check, row[new],
                       gram[new], stretch[new] >> np.uint64(16), start[new], count[new])

    return run


def _second_digits(buckets: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = [rows[rows["kind"] != "digit"]]
        digits = rows.loc[rows["kind"] == "digit", "data"]
        if len(digits):
            doc, check, row, gram, stretch, start, count = gathered(digits)
            own = doc[row]
            low, high = firsts_of([gram], own)
            same, _ = firsts_of([gram, stretch], own)
            least, most = firsts_of([gram], stretch)
            where = home(doc, check, buckets)[row]
            for kind, at in (("repeated", same < own), ("open", (same == own) & (low < high) & (least < most))):
                out.append(send(kind, where[at], doc, check, row[at], start[at], count[at]))
        return pd.concat(out)

    return run


def _texts(buckets: int) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        for frame in frames:
            texts, doc, check = _batch(frame)
            where = home(doc, check, buckets)
            order = np.argsort(where, kind="stable")
            rows = [("text", int(where[at[0]]), zstandard.compress(pickle.dumps([(int(doc[i]), int(check[i]), texts[i]) for i in at])))
                    for at in np.split(order, np.flatnonzero(np.diff(where[order])) + 1) if len(at)]
            yield pd.DataFrame(rows, columns=["kind", "bucket", "data"])

    return run


def _opened(rows: pd.DataFrame) -> Iterator[list[tuple[int, int, bytes]]]:
    import zstandard

    for data in rows.loc[rows["kind"] == "text", "data"]:
        yield pickle.loads(zstandard.decompress(data))


def _by_document(packed: pd.Series) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Starts and numbers of windows for each document, told apart by id and checksum."""
    if not len(packed):
        return {}
    doc, check, row, start, count = gathered(packed)
    order = np.lexsort((start, check[row], doc[row]))
    own, sums = doc[row][order], check[row][order]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (sums[1:] != sums[:-1])]))
    parts = zip(np.split(start[order].astype(np.int64), new[1:]), np.split(count[order].astype(np.int64), new[1:]))
    return dict(zip(zip(own[new].tolist(), sums[new].tolist()), parts))


def _last_digits(window: int, buckets: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """The hashes of all windows that are still open."""
        open_runs, hasher, pieces = _by_document(rows.loc[rows["kind"] == "open", "data"]), Hasher(SEGMENT + 2 * window), []
        ids, checks, held = [], [], set()
        for texts in _opened(rows):
            for doc, check, text in texts:
                if (doc, check) in open_runs and (doc, check) not in held:
                    held.add((doc, check))
                    pieces += [(len(ids), int(s), text[s:s + c + window - 1]) for s, c in zip(*open_runs[doc, check])]
                    ids.append(doc)
                    checks.append(check)
        out, found = [], []
        for text, part, _, sizes in segments([p[2] for p in pieces], window):
            hasher.read(text)
            within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.flatnonzero(np.repeat(sizes, sizes) - within >= window)
            piece = np.repeat(part, sizes)[at]
            found.append((hasher.of(at, at + window), piece, within[at]))
        if found:
            hashes, piece, within = (np.concatenate(x) for x in zip(*found))
            row, start = np.array([p[0] for p in pieces])[piece], np.array([p[1] for p in pieces])[piece] + within
            doc, check, start = np.array(ids, np.int64), np.array(checks, np.uint32), start.astype(np.uint32)
            # Of equal windows in this task only those of the first document need to be compared with other tasks.
            known = firsts_of([hashes], doc[row])[0] < doc[row]
            out.append(send("repeated", home(doc, check, buckets)[row[known]], doc, check, row[known], start[known],
                            np.ones(known.sum(), np.uint16)))
            new = np.flatnonzero(~known)
            new = new[np.argsort(hashes[new], kind="stable")]
            out.append(send("window", (hashes[new] % np.uint64(buckets)).astype(np.int64), doc, check, row[new],
                            hashes[new], start[new]))
        return pd.concat(out) if out else pd.DataFrame({"kind": [], "bucket": [], "data": []})

    return run


def _settle(buckets: int) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        windows, settled = rows.loc[rows["kind"] == "window", "data"], rows[rows["kind"] == "repeated"]
        if not len(windows):
            return settled
        doc, check, row, hashes, start = gathered(windows)
        at = firsts_of([hashes], doc[row])[0] < doc[row]
        return pd.concat([settled, send("repeated", home(doc, check, buckets)[row[at]], doc, check, row[at], start[at],
                                        np.ones(at.sum(), np.uint16))])

    return run


def _cut(window: int, with_text: bool) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        repeated, out = _by_document(rows.loc[rows["kind"] == "repeated", "data"]), []
        for texts in _opened(rows):
            for doc, check, text in texts:
                kept, removed, spans = text, 0, 0
                if (doc, check) in repeated:
                    start, count = repeated[doc, check]
                    end = np.maximum.accumulate(start + count - 1 + window)
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    begin, end = start[new], end[np.append(new[1:], len(end)) - 1]
                    removed, spans = int((end - begin).sum()), len(new)
                    kept = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)]))
                out.append((doc, len(text), removed, spans, hashlib.sha256(kept).hexdigest(),
                            kept.decode(errors="ignore") if with_text else None))
        return pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    return run


def without_repeats(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """Cut from each row of ``docs(doc_id, text)`` what an earlier document holds.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a document with a
    smaller id.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text``; ``text`` is what
    remains, without characters that were cut in half, or NULL unless ``with_text``.
    NULL texts count as empty.  Rows without an id come after all others, and
    rows that share an id, or have none, take nothing from each other.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    texts = rows.mapInPandas(_texts(buckets), PACKED)
    digits = rows.mapInPandas(_first_digits(window, buckets), PACKED)
    found = stored(digits.groupBy("bucket").applyInPandas(_second_digits(buckets), PACKED), "repeats")
    windows = texts.union(found.where("kind = 'open'")).groupBy("bucket").applyInPandas(_last_digits(window, buckets), PACKED)
    edges = stored(windows.groupBy("bucket").applyInPandas(_settle(buckets), PACKED), "repeat-edges")
    return texts.union(found.where("kind = 'repeated'")).union(edges).groupBy("bucket") \
        .applyInPandas(_cut(window, with_text), RESULT) \
        .withColumn("doc_id", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all documents without passages of 50 bytes that earlier ones hold."""
    return without_repeats(documents(spark, root), with_text=False).drop("text")
