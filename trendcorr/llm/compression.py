"""Quality rules on compression: text that compresses far better or worse than prose is rejected.

Repetitive text and text made of few symbols compress too well, random strings
too badly.  How well prose compresses depends on its length, so the limits do
too.  The ratio is taken over the whole document and over fixed chunks of it,
the shorter last one included, which finds documents that are only partly junk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents

# Lowest and highest zstandard ratio (level 3) of acceptable text by its length
# in bytes; between two lengths the limits are interpolated over log2(length).
BANDS = {
    128: (0.60, 1.25), 256: (0.48, 1.05), 512: (0.50, 0.95), 1024: (0.475, 0.85), 2048: (0.45, 0.80),
    4096: (0.432, 0.75), 8192: (0.415, 0.72), 16384: (0.40, 0.70), 32768: (0.39, 0.68), 65536: (0.375, 0.66),
    131072: (0.36, 0.65),
}
CHUNK = 4096            # bytes in a chunk
MAX_BAD_CHUNKS = 0.25   # share of a document's bytes that may be in chunks outside the band
LEVEL = 3
SYMBOLS = b"#*$%&|<>"

PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, bad_chunks double, in_band boolean")


def limits(n_bytes: int) -> tuple[float, float]:
    """Lowest and highest ratio allowed for a text of ``n_bytes``."""
    at = np.log2(list(BANDS))
    low, high = zip(*BANDS.values())
    return tuple(float(np.interp(np.log2(max(n_bytes, 1)), at, side)) for side in (low, high))


def bad_share(data: bytes, pack: Callable[[bytes], bytes]) -> float:
    """Share of the bytes of ``data`` in chunks that ``pack`` makes too small or too large; 0 if one chunk holds all."""
    if len(data) <= CHUNK:
        return 0.0
    bad = 0
    for start in range(0, len(data), CHUNK):
        size = min(CHUNK, len(data) - start)
        # Limits hold from the shortest length in BANDS on, so a shorter rest is tested with bytes before it.
        part = data[min(start, len(data) - min(BANDS)):start + size]
        low, high = limits(len(part))
        bad += size * (not low <= len(pack(part)) / len(part) <= high)
    return bad / len(data)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def profile_texts(texts: pd.Series) -> pd.DataFrame:
    """The figures of PROFILE for each text."""
    import zstandard

    pack, rows = zstandard.ZstdCompressor(level=LEVEL).compress, []
    for text in texts:
        text = text or ""
        data = text.encode()
        words = data.split()
        spaces = len(data) - sum(map(len, words))
        lines = [x for x in data.split(b"\n") if x.strip()]
        ratio = len(pack(data)) / len(data) if data else 0.0
        bad = bad_share(data, pack)
        low, high = limits(len(data))
        rows.append((len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)),
                     len(lines) - len(set(lines)), repeated_words(words), ratio, bad,
                     low <= ratio <= high and bad <= MAX_BAD_CHUNKS))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PROFILE.split(", ")])


def compression_verdicts(docs: DataFrame) -> DataFrame:
    """Word and compression figures of each row of ``docs(doc_id, text)`` with a verdict.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word windows; ``kept`` is true for the others if
    their compression is within the limits.  NULL counts as empty text, which
    fails.  Repeated rows give repeated results.
    """
    profile = F.pandas_udf(profile_texts, PROFILE)
    return docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*") \
        .withColumn("base_failed", (F.col("n_words") < 50)
                    | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))) \
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all documents."""
    return compression_verdicts(documents(spark, root)) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "ratio", "bad_chunks")
