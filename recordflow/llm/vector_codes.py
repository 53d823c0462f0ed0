"""Short codes for vectors: the numbers of the codebook entries nearest to their parts.

Vectors are made integers and cut into equal parts, and each part position has a codebook of
its own.  The distinct parts of many vectors, sorted by their components, form a trie: parts
that begin alike share the distances summed up to where they part.  Walking it from left to
right needs far fewer sums than comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.common import saved

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Components are cut off here, so that squared distances stay below 2^63.
LARGEST = 2 ** 25
# Neighbouring leaves of the trie that are reached together; bounds the distances held at once.
LEAVES = 16_384


def whole(vector: Column) -> Column:
    """A vector in integers, floor(256 x), or null if a component is null or not finite."""
    component = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), x.cast("double") * 256))).cast("int")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, component))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct parts, the nearest entry (the first of equals) and its distance."""
    found = np.empty(len(parts), dtype=np.int64)
    least = np.empty(len(parts), dtype=np.int64)
    for start in range(0, len(parts), LEAVES):
        leaves = parts[start:start + LEAVES]
        node = np.zeros(len(leaves), dtype=np.int64)
        reached = np.zeros((1, len(entries)), dtype=np.int64)
        begins = np.zeros(len(leaves), dtype=bool)
        begins[0] = True
        for depth in range(parts.shape[1]):
            # A prefix begins where it, or a shorter one, differs from that of the leaf before.
            begins[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            first = np.flatnonzero(begins)
            gap = leaves[first, depth, None] - entries[None, :, depth]
            reached = reached[node[first]] + gap * gap
            node = np.cumsum(begins) - 1
        best = reached.argmin(axis=1)
        found[start:start + LEAVES] = best[node]
        least[start:start + LEAVES] = reached[np.arange(len(best)), best][node]
    return found, least


class Codebooks:
    """One array of entries for each part position."""

    def __init__(self, vectors: np.ndarray, parts: int = PARTS):
        self.size, self.parts = vectors.shape[1], parts
        self.entries = list(self.cut(vectors))

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors by part position; lengths that don't divide evenly are filled with zeros."""
        padded = np.pad(vectors.astype(np.int64), ((0, 0), (0, -self.size % self.parts)))
        width = padded.shape[1] // self.parts
        return padded.reshape(len(vectors), self.parts, width).transpose(1, 0, 2)

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each part position: distinct parts, how often each occurs, which part each
        vector has, and each distinct part's nearest entry and distance."""
        for parts, entries in zip(self.cut(vectors), self.entries):
            distinct, which, counts = np.unique(parts, axis=0, return_inverse=True,
                                                return_counts=True)
            yield distinct, counts, which.reshape(-1), *nearest(distinct, entries)

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-separated decimals."""
        listed = ",".join(str(x) for e in self.entries for x in e.reshape(-1).tolist())
        return hashlib.sha256(listed.encode()).hexdigest()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def fit(vectors: DataFrame, vec_id: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
        rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for integer vectors (see ``whole``), or None where there are none.

    They start as the parts of the vectors with the smallest ids.  In each round, every task
    adds up its parts by their nearest entry, and each entry becomes the floored mean of its
    parts.  Only those sums leave the tasks; their number depends on the codebooks alone.
    Vectors of another length than the first don't count.
    """
    first = vectors.orderBy(vec_id, vector).select(vector).limit(entries).collect()
    if not first or not first[0][0]:
        return None
    size = len(first[0][0])
    same = vectors.where(F.size(vector) == size).select(vector)
    books = Codebooks(np.array([r[0] for r in first if len(r[0]) == size]), parts)

    def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(e) for e in books.entries]
        counts = [np.zeros(len(e), dtype=np.int64) for e in books.entries]
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            for p, (distinct, n, _, entry, _) in enumerate(books.assign(rows)):
                np.add.at(sums[p], entry, distinct * n[:, None])
                np.add.at(counts[p], entry, n)
        shape = np.array(sums).shape
        part, entry, place = (x.reshape(-1) for x in np.indices(shape))
        columns = [part, entry, place, np.array(sums).reshape(-1),
                   np.repeat(np.array(counts).reshape(-1), shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns],
                                         names=["part", "entry", "place", "total", "n"])

    for _ in range(rounds):
        tasks = same.mapInArrow(lambda b, known=books: add_up(b, known),
                                "part bigint, entry bigint, place bigint, total bigint, n bigint")
        for r in (tasks.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"),
                                                              F.sum("n").alias("n"))
                  .where("n > 0").collect()):
            books.entries[r.part][r.entry, r.place] = r.total // r.n
    return books


def encode(vectors: DataFrame, books: Codebooks, keep: list[str], vector: str,
           into: str = "coded") -> DataFrame:
    """The ``keep`` columns and ``into``: code (two hex digits for each part) and error.

    ``error`` is the squared distance between an integer vector and its entries.  Vectors of
    another length than the codebooks have neither.  A kept column named ``into`` is replaced.
    """
    keep = [c for c in keep if c != into]
    source = vectors.select(*keep, F.when(F.size(vector) == books.size, F.col(vector))
                            .alias("__vector"))
    schema = StructType(source.select(*keep).schema.fields).add(
        into, StructType.fromDDL("code string, error bigint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            there = column.is_valid().to_numpy(zero_copy_only=False)
            rows = _matrix(column.drop_null(), books.size)
            codes = np.zeros((len(rows), books.parts), dtype=np.uint8)
            errors = np.zeros(len(rows), dtype=np.int64)
            for p, (_, _, which, entry, distance) in enumerate(books.assign(rows)):
                codes[:, p] = entry[which]
                errors += distance[which]
            made = iter([{"code": c.tobytes().hex(), "error": e}
                         for c, e in zip(codes, errors.tolist())])
            coded = pa.array([next(made) if t else None for t in there],
                             pa.struct([("code", pa.string()), ("error", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], coded], names=schema.names)

    return source.mapInArrow(run, schema)


def compress(spark: SparkSession, vectors: DataFrame, vec_id: str = "vec_id",
             vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors: vec_id, code, error, label_error, codebooks_sha256.

    ``label_error`` is the error of all vectors with the same label; null is a label too.
    Null vectors and those with null or non-finite components are left out.  Equal vectors
    have equal codes; rows that repeat an id are all coded.  Components beyond 131,072 count as
    that.  An empty table gives no rows.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                            whole(F.col(vector)).alias("vector")).where("vector IS NOT NULL")
    books = fit(usable, "vec_id", "vector", parts, entries, rounds)
    columns = ["vec_id", "coded.code", "coded.error"]
    if books is None:
        return usable.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long")
                             .alias("error"), F.lit(0).cast("long").alias("label_error"),
                             F.lit("").alias("codebooks_sha256"))
    coded = saved(spark, encode(usable, books, ["vec_id", "label"], "vector")
                  .select(*columns, "label"), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error")
                                                                .alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
