"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score double, simhash string, ids string, secrets string, mix string")
WORDS = [a + b for a in ("ba", "do", "ke", "mi", "su", "ra") for b in ("lon", "ter", "ne", "vis",
                                                                        "cal", "por", "fe")]


def prose(seed: int, words: int) -> str:
    """Invented sentences."""
    r = random.Random(seed)
    text = " ".join(r.choice(WORDS) + (". The" if r.random() < 0.1 else "") for _ in range(words))
    return text[:1].upper() + text[1:] + "."


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text, source) with columns that operators use as names of their own."""
    full = [(i, t, "en", s, None if t is None else len(t), 0.5, "x", "y", "z", "w")
            for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty and very long texts, null ids and sources, repeated rows and ids."""
    long = prose(1, 30_000)
    return documents(spark, [
        (1, None, "a"), (2, "", "a"), (3, long, "b"), (4, " \n\t ", None), (5, "one", "b"),
        (None, prose(2, 50), None), (None, prose(3, 50), "a"), (6, prose(4, 80), "b"),
        (6, prose(4, 80), "b"), (7, prose(5, 60), "b"), (7, prose(6, 60), "b"),
        (8, "é🙂日本語 ça  va bien <|endoftext|>", "c"), (9, "a" * 5000, "c")])


def empty_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
