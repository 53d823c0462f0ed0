"""Quality rules on words and lines, and bands of how well a text compresses.

Text that compresses far better than writing of its length repeats itself; text that hardly
compresses is encoded or random data.  Short texts compress worse, so each length has its own
limits.  Whole documents and overlapping chunks are both measured, since a long document can
hide a repetitive or encoded part.
"""

from __future__ import annotations

from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import map_texts

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
WINDOW = 8
# Chunks start every half chunk, so a part of one and a half chunks always fills one.
CHUNK, STEP = 4096, 2048
# Bytes below which a row holds, and the lowest and highest ratio of compressed to whole size.
# The highest lies between writing and base64, which compresses to 0.95 of 256 bytes, 0.85 of
# 512, 0.80 of 1,024 and 0.76 of 4,096.
BANDS = ((128, 0.0, 9.0), (256, 0.3, 0.94), (512, 0.25, 0.84), (1024, 0.25, 0.78),
         (4096, 0.2, 0.7), (float("inf"), 0.15, 0.7))
CHUNK_BAND = (0.12, 0.7)

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_bytes bigint, ratio double, low_chunks bigint, "
            "high_chunks bigint, n_chunks bigint")


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of 8 words that occur at least twice in the text."""
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    runs = [line[a:b - 1] for a, b in zip([0, *ends], ends[WINDOW - 1:])]
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[bytes, int] = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    covered = end = 0
    for i, r in enumerate(runs):
        if seen[r] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The MEASURES of one text."""
    raw = text.encode("utf-8")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    squeeze = lambda part: len(compressor.compress(part)) / len(part)
    # The last chunk is a full one too, so that it overlaps the one before.
    starts = [*range(0, len(raw) - CHUNK, STEP), len(raw) - CHUNK] if len(raw) >= CHUNK else []
    ratios = [squeeze(raw[s:s + CHUNK]) for s in starts]
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, SPACES))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(raw), squeeze(raw) if raw else 0.0,
            sum(r < CHUNK_BAND[0] for r in ratios), sum(r > CHUNK_BAND[1] for r in ratios),
            len(ratios))


def assess(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, the MEASURES of each whole text, and the verdicts on it.

    ``base_failed``: fewer than 20 words, or more than 30 % of them in repeated runs.
    ``repetitive`` and ``incompressible``: outside the compression band of its length, or with
    any chunk outside the band of chunks.  ``kept``: none of these.  Null and empty texts have
    no words and fail.  A kept column with the name of one of these is replaced.
    """
    def compute(texts: list[str]) -> list[list]:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [measure(t, compressor) for t in texts]
        return [list(c) for c in zip(*rows)] or [[] for _ in MEASURES.split(",")]

    measured = map_texts(docs, keep, MEASURES, text, compute)
    low, high = F.lit(BANDS[-1][1]), F.lit(BANDS[-1][2])
    for size, least, most in reversed(BANDS[:-1]):
        low = F.when(F.col("n_bytes") < size, least).otherwise(low)
        high = F.when(F.col("n_bytes") < size, most).otherwise(high)
    return (measured
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("repetitive", (F.col("ratio") < low) | (F.col("low_chunks") > 0))
            .withColumn("incompressible", (F.col("ratio") > high)
                        | (F.col("high_chunks") > 0))
            .withColumn("kept", ~(F.col("base_failed") | F.col("repetitive")
                                  | F.col("incompressible"))))
