"""Token counts of whole texts, without encoding the texts.

A tokenizer that drops white space treats each run of other characters on its own.  So each
distinct run of the corpus is counted once, by the task that owns it, and a text has as many
tokens as its runs together.  Documents are described in blocks: the distinct runs of a block,
and for each document which of them it holds, and how often.  Only the distinct runs of each
block travel to their owners, and only their counts come back.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from recordflow.llm.bpe import read_definition
from recordflow.llm.blocks import text_blocks
from recordflow.llm.common import saved
from recordflow.llm.ordered import record_batch

# Runs of characters that one task counts, and of these the most that it remembers.
OWNED, REMEMBERED = 250_000, 500_000
# Bytes of text that are described together.
BLOCK = 12 << 20


def packed(numbers: np.ndarray) -> bytes:
    """Small integers in few bytes: their lowest bytes first, then the higher ones."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(planes, 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1)


def load(definition: str):
    """The tokenizer of a JSON text, if it counts runs of characters independently."""
    # A task has one core, and every further thread would keep memory of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" \n") or ids("one,\t Two") != ids("one,") + ids("Two"):
        raise ValueError("only tokenizers that drop white space are supported")
    return tokenizer


def _describe(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of some texts, in the order of their hashes, and for each text the
    number of different runs, their places and how often each occurs."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    runs = coded.dictionary.to_pylist()
    order = np.argsort([zlib.crc32(r.encode()) for r in runs], kind="stable")
    place = np.empty(len(runs), dtype=np.int64)
    place[order] = np.arange(len(runs))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    found, times = np.unique(text * len(runs) + place[coded.indices.to_numpy()],
                             return_counts=True)
    held = np.bincount(found // max(len(runs), 1), minlength=len(texts))
    return [runs[i] for i in order], held, found % max(len(runs), 1), times


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the rows of ``docs`` (id, text), with what ``_describe`` says, packed."""
    schema = StructType().add("ids", ArrayType(docs.schema[0].dataType))
    for f in StructType.fromDDL("sizes array<bigint>, held binary, steps binary, times binary, "
                                "runs string, n_runs bigint, task int, block int"):
        schema.add(f)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(text_blocks(batches, 1, BLOCK)):
            texts = block.column(1).combine_chunks()
            runs, held, places, times = _describe(texts)
            # Steps from one place to the next are smaller than places, and pack better.
            steps = np.diff(places, prepend=0)
            values = [block.column(0).to_pylist(), pc.binary_length(texts).to_pylist(),
                      packed(held), packed(steps), packed(times),
                      "\n".join(runs), len(runs), TaskContext.get().partitionId(), number]
            yield record_batch([[v] for v in values], schema)

    return docs.mapInArrow(run, schema)


def _deal(blocks: DataFrame, owners: int) -> DataFrame:
    """The runs of each block, cut by their hashes into one row for each owner."""
    schema = StructType.fromDDL("task int, block int, owner int, runs string")
    limits = [(i << 32) // owners for i in range(1, owners)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task, block, joined in zip(*(c.to_pylist() for c in batch.columns)):
                runs = joined.split("\n")
                hashes = np.array([zlib.crc32(r.encode()) for r in runs])
                cuts = [0, *np.searchsorted(hashes, limits).tolist(), len(runs)]
                parts = [(i, "\n".join(runs[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                         if b > a]
                n = len(parts)
                yield record_batch([[task] * n, [block] * n, *map(list, zip(*parts))], schema)

    return blocks.select("task", "block", "runs").mapInArrow(run, schema)


def _count_runs(dealt: DataFrame, definition: str) -> DataFrame:
    """The number of tokens of each run: task, block, owner, counts."""
    schema = StructType.fromDDL("task int, block int, owner int, counts binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load(definition), {}
        for batch in batches:
            counts = []
            for joined in batch.column(3).to_pylist():
                runs = joined.split("\n")
                if len(known) > REMEMBERED:
                    known = {}
                new = [r for r in runs if r not in known]
                for start in range(0, len(new), 2000):  # the library's results are large
                    part = new[start:start + 2000]
                    known.update(zip(part, map(len, tokenizer.encode_batch_fast(
                        part, add_special_tokens=False))))
                counts.append(np.array([known[r] for r in runs], dtype="<i4").tobytes())
            yield record_batch([*batch.columns[:3], counts], schema)

    return dealt.mapInArrow(run, schema)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The size of each whole text: doc_id, n_bytes (UTF-8), n_tokens.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space.  No special
    tokens are added; their strings in a text count as the library counts them.  Null and empty
    texts have no tokens.  Every row is counted, also where ids are null or repeated.
    """
    definition = read_definition(tokenizer)
    load(definition)
    light = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = saved(spark, _blocks(light), "text_blocks")
    runs = blocks.agg(F.coalesce(F.sum("n_runs"), F.lit(0))).first()[0]
    owners = math.ceil((runs + 1) / OWNED)
    dealt = _deal(blocks, owners).repartition(owners, "owner")
    counted = (_count_runs(dealt, definition).groupBy("task", "block")
               .agg(F.array_sort(F.collect_list(F.struct("owner", "counts"))).alias("owned"))
               .select("task", "block", F.col("owned.counts").alias("counts")))
    schema = StructType([light.schema[0], *StructType.fromDDL("n_bytes bigint, n_tokens bigint")])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes, held, steps, times, counts = (
                    c[0] for c in batch.slice(i, 1).to_pydict().values())
                held, steps, times = map(unpacked, (held, steps, times))
                tokens = np.frombuffer(b"".join(counts), "<i4")[np.cumsum(steps, dtype=np.int64)]
                ends = np.cumsum(held)
                totals = np.append(0, np.cumsum(tokens.astype(np.int64) * times))
                yield record_batch([ids, sizes, totals[ends] - totals[ends - held]], schema)

    return (blocks.join(counted, ["task", "block"])
            .select("ids", "sizes", "held", "steps", "times", "counts").mapInArrow(add_up, schema))
