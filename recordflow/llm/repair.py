"""Token ids of a corpus as compact files with random access.

Documents are encoded in the order of their ids and packed into shards.  Each shard has a
grammar of its own (Re-Pair): the most frequent pairs of neighbouring ids are replaced by new
symbols, again and again, and the rules are kept with the number of ids each symbol expands
to.  Any part of a document is decoded by expanding only the symbols that cover it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from recordflow.llm.bpe import read_definition
from recordflow.llm.merging import gather, word_encoder
from recordflow.llm.ordered import in_order, record_batch

# New symbols start above all token ids.
FIRST = 1 << 24
ROUNDS, RULES, LEAST = 8, 4096, 8


@dataclass
class Shard:
    """Symbols of some documents, the rules behind them, and where each document starts.

    ``left`` and ``right`` are the pairs of symbols FIRST, FIRST+1, ...; ``widths`` are the
    numbers of ids they expand to; ``starts`` has one more entry than there are documents.
    """

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    widths: np.ndarray
    starts: np.ndarray

    def ids(self, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document, expanding only the symbols they need."""
        part = self.symbols[self.starts[document]:self.starts[document + 1]]
        ends = np.cumsum(self._width(part))
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return part[:0]
        a, b = np.searchsorted(ends, [start, stop - 1], "right")
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(part[a:b + 1])[start - skipped:stop - skipped]

    def _width(self, symbols: np.ndarray) -> np.ndarray:
        width = np.ones(len(symbols), dtype=np.int64)
        new = symbols >= FIRST
        width[new] = self.widths[symbols[new] - FIRST]
        return width

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids behind symbols."""
        if len(symbols) < len(self.left):
            return self._replace(symbols)
        # Every rule is expanded once, then copied to where its symbol stands.
        used = np.zeros(len(self.left), dtype=bool)
        new = symbols >= FIRST
        used[symbols[new] - FIRST] = True
        rules = self._replace(np.flatnonzero(used) + FIRST)
        at = np.cumsum(np.where(used, self.widths, 0)) - self.widths
        single = symbols[~new]
        places = np.empty(len(symbols), dtype=np.int64)
        places[new] = at[symbols[new] - FIRST]
        places[~new] = len(rules) + np.arange(len(single))
        return gather(np.append(rules, single), places, self._width(symbols))[0]

    def _replace(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids behind symbols, by replacing them with their pairs again and again."""
        while (new := symbols >= FIRST).any():
            at = np.arange(len(symbols)) + np.cumsum(new) - new
            longer = np.repeat(symbols, 1 + new)
            rule = symbols[new] - FIRST
            longer[at[new]], longer[at[new] + 1] = self.left[rule], self.right[rule]
            symbols = longer
        return symbols


def _short(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of 17 bits for each pair of symbols."""
    mixed = left.astype(np.uint32, copy=False) * np.uint32(2654435761)
    mixed += right.astype(np.uint32, copy=False)
    mixed *= np.uint32(2246822519)
    mixed >>= np.uint32(15)
    return mixed


def _frequent(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs from 0 that occur ``least`` times or more, in order, and their counts."""
    ordered = np.sort(pairs)
    # Of equal neighbours, all but the last least - 1 are followed by themselves that much later.
    often = ordered[:max(len(ordered) - least + 1, 0)]
    often = often[often == ordered[least - 1:]]
    often = often[np.searchsorted(often, 0):]
    edges = np.flatnonzero(np.diff(often, prepend=-1))
    return often[edges], np.diff(edges, append=len(often)) + least - 1


def compress(documents: list[np.ndarray], rounds: int = ROUNDS, rules: int = RULES,
             least: int = LEAST) -> Shard:
    """The grammar of some documents' ids.

    Each round replaces up to ``rules`` of the most frequent pairs that occur ``least`` times
    or more.  Pairs never reach over the end of a document.
    """
    symbols = np.concatenate([np.empty(0, np.int32), *documents]).astype(np.uint32)
    full = np.array([len(d) > 0 for d in documents], dtype=bool)
    last = np.cumsum([len(d) for d in documents if len(d)], dtype=np.int64) - 1
    left, right = np.empty(0, np.int64), np.empty(0, np.int64)
    widths = np.empty(0, np.int64)
    for _ in range(rounds):
        pairs = symbols[:-1].astype(np.int64)
        pairs <<= 32
        pairs |= symbols[1:]
        pairs[last[:-1]] = -1
        found, counts = _frequent(pairs, least)
        if not len(found):
            break
        best = np.sort(found[np.argsort(-counts, kind="stable")[:rules]])
        # A table of short hashes names the rule of nearly every pair; the rest are looked up.
        table = np.full(1 << 17, -1, dtype=np.int32)
        table[_short(best >> 32, best & 0xFFFFFFFF)] = np.arange(len(best))
        rule = table[_short(symbols[:-1], symbols[1:])]
        at = np.flatnonzero(rule >= 0)
        rule, these = rule[at], pairs[at]
        other = np.flatnonzero(best[rule] != these)
        rule[other] = np.minimum(np.searchsorted(best, these[other]), len(best) - 1)
        chosen = best[rule] == these
        at, rule = at[chosen], rule[chosen]
        # Of overlapping pairs, take every other one.
        place = np.arange(len(at))
        first = np.diff(at, prepend=-2) != 1
        taken = (place - np.maximum.accumulate(place * first)) & 1 == 0
        at, rule = at[taken], rule[taken]
        symbols[at] = FIRST + len(left) + rule
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        last -= np.searchsorted(at + 1, last, "right")
        parts = best >> 32, best & 0xFFFFFFFF
        width = lambda s: np.where(s < FIRST, 1, np.append(widths, 0)[
            np.where(s < FIRST, -1, s - FIRST)])
        new = width(parts[0]) + width(parts[1])
        left, right = np.append(left, parts[0]), np.append(right, parts[1])
        widths = np.append(widths, new)
    starts = np.zeros(len(documents) + 1, dtype=np.int64)
    starts[1:][full] = last + 1
    return Shard(symbols.astype(np.int32), left, right, widths, np.maximum.accumulate(starts))


def by_bytes(batch: pa.RecordBatch, text: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text each, or of a single longer text."""
    part = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(), dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


FIELDS = ("symbols", "left", "right", "widths", "starts")


def write_shards(docs: DataFrame, tokenizer: str, path: str, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = 0, shard_ids: int = 500_000) -> None:
    """Encodes whole texts and writes them, each followed by ``end_id``, to a new folder.

    Documents lie in ascending order of their ids (null first).  A row of the files is a
    shard of about ``shard_ids`` ids: its place, its documents with their lengths, and the
    grammar as arrays of little-endian 32-bit integers.  Null and empty texts are just the
    end id.  Rows that repeat an id all stay, in an order that depends on their texts alone.
    """
    definition = read_definition(tokenizer)
    ordered = in_order(docs, doc_id, text)
    schema = StructType([
        StructField("doc_ids", ArrayType(ordered.schema["doc_id"].dataType)),
        *StructType.fromDDL("range int, shard int, lengths array<int>, n_ids bigint, "
                            + ", ".join(f"`{f}` binary" for f in FIELDS))])

    def pack(ids: list, held: list[np.ndarray], number: int) -> pa.RecordBatch:
        lengths = [len(h) for h in held]
        shard = compress(held)
        values = [ids, TaskContext.get().partitionId(), number, lengths, sum(lengths),
                  *(getattr(shard, f).astype("<u4").tobytes() for f in FIELDS)]
        return record_batch([[v] for v in values], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, size = word_encoder(definition), 0, 0
        ids: list = []
        held: list[np.ndarray] = []
        for batch in batches:
            for part in by_bytes(batch, 1):
                for i, found in zip(part.column(0).to_pylist(), known.encode(part.column(1))):
                    ids.append(i)
                    held.append(np.append(found, np.int32(end_id)))
                    size += len(held[-1])
                    if size >= shard_ids:
                        yield pack(ids, held, number)
                        ids, held, size, number = [], [], 0, number + 1
        if ids:
            yield pack(ids, held, number)

    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def load(row: dict) -> Shard:
    """A shard from a row of the files."""
    return Shard(*(np.frombuffer(row[f], dtype="<u4").astype(np.int64) for f in FIELDS))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of shards: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the checksum of
    its ids as little-endian unsigned 32-bit integers.  Without ``with_ids`` all ids are decoded
    for their checksum but not returned.
    """
    shards = spark.read.parquet(path)
    # Two sums over small rows: ids of earlier ranges, and of earlier shards of the range.
    ranges = shards.groupBy("range").agg(F.sum("n_ids").alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(
        F.sum("n").over(before(Window.orderBy("range"))), F.lit(0)).alias("range_start"))
    starts = (shards.select("range", "shard", "n_ids").join(ranges, "range").select(
        "range", "shard", (F.col("range_start") + F.coalesce(F.sum("n_ids").over(before(
            Window.partitionBy("range").orderBy("shard"))), F.lit(0))).alias("start")))
    kind = shards.schema["doc_ids"].dataType.elementType
    schema = StructType([StructField("doc_id", kind), *StructType.fromDDL(
        "range int, shard int, offset bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = load(row)
                ids = shard.expand(shard.symbols).astype("<u4")
                sizes = np.array(row["lengths"], dtype=np.int64)
                cuts = np.append(0, np.cumsum(sizes))
                spans, data = (4 * cuts).tolist(), memoryview(ids.tobytes())
                columns = [row["doc_ids"], [row["range"]] * len(sizes), [row["shard"]] * len(sizes),
                           cuts[:-1], sizes, [zlib.crc32(data[a:b]) for a, b in zip(spans, spans[1:])]]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(cuts.astype(np.int32),
                                                            pa.array(ids.view("<i4"))))
                yield record_batch(columns, schema)

    columns = ["doc_ids", "range", "shard", "lengths", *FIELDS]
    return (shards.select(*columns).mapInArrow(run, schema).join(starts, ["range", "shard"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens",
                    "ids_crc32", *["ids"] * with_ids))
