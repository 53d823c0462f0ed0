"""Work on documents in the order of their ids, spread over tasks by range."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from recordflow.llm.common import saved


def in_order(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids and texts, each task holding one range of ids in order; null ids come first."""
    light = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return light.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))


def _compressed_in_order(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Like ``in_order``, but each text is compressed before it is shuffled."""
    whole = F.coalesce(text, F.lit(""))
    light = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("place"),
                        whole.alias("text"))
    schema = StructType([*light.schema.fields[:2], StructField("text", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [compressor.compress(t.encode()) for t in batch.column(2).to_pylist()]
                yield record_batch([*batch.columns[:2], texts], schema)

    return light.mapInArrow(run, schema).repartitionByRange("doc_id", "place").sortWithinPartitions(
        "doc_id", "place").select("doc_id", "text")


def record_batch(columns: list, schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema
    target = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)


def with_next(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, schema: str,
              compute: Callable[[list[tuple[str, str]]], list[list]]) -> DataFrame:
    """Columns computed from each text and the text that follows it in the order of ids.

    Returns doc_id and the columns of ``schema``, for which ``compute`` gets pairs of texts.
    The last document is followed by the first, a single one by itself.  Compressed texts are
    shuffled once: each task pairs those of its range, and only the last one of each range is paired
    with the first one of the next range afterwards.
    """
    ordered = _compressed_in_order(docs, doc_id, text)
    results = StructType.fromDDL(schema)
    pairs = StructType(list(ordered.schema)[:1] + list(results))
    edges = StructType([*pairs, *StructType.fromDDL(
        "range int, first_text string, last_text string")])

    def rows(ids: list, texts: list[tuple[str, str]], kind: StructType) -> pa.RecordBatch:
        columns = [ids, *(compute(texts) if texts else [[] for _ in results])]
        return record_batch(columns + [[None] * len(ids)] * (len(kind) - len(columns)), kind)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        decompressor = zstandard.ZstdDecompressor()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids, texts = (c.to_pylist() for c in batch.columns)
                texts = [decompressor.decompress(t).decode() for t in texts]
                if last is None:
                    first = texts[0]
                else:
                    ids, texts = [last[0], *ids], [last[1], *texts]
                last = ids[-1], texts[-1]
                yield rows(ids[:-1], list(zip(texts, texts[1:])), edges)
        if last is not None:
            blank = [[None] for _ in results]
            yield record_batch([[last[0]], *blank, [TaskContext.get().partitionId()], [first],
                          [last[1]]], edges)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *texts = (c.to_pylist() for c in batch.columns)
            yield rows(ids, list(zip(*texts)), pairs)

    done = saved(spark, ordered.mapInArrow(within, edges), "neighbours")
    ends = done.where(F.col("range").isNotNull())
    order = Window.orderBy("range")  # one small row for each range
    start = ends.agg(F.min("range")).first()[0]
    following = ends.select("range", F.coalesce(F.lead("range").over(order), F.lit(start))
                            .alias("next"))
    last = (ends.select("doc_id", "range", "last_text").join(following, "range")
            .join(ends.select(F.col("range").alias("next"), "first_text"), "next")
            .select("doc_id", "last_text", "first_text").mapInArrow(across, pairs))
    return done.where(F.col("range").isNull()).select(*pairs.names).unionByName(last)
