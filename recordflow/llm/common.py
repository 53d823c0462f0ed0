"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.session import new_output_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor never repeats the work behind them.
    """
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def map_texts(docs: DataFrame, keep: list[str], schema: str, text: str,
              compute: Callable[[list[str]], Iterable[list]], rows: int = 1000) -> DataFrame:
    """Columns computed from whole texts, next to the ``keep`` columns of each row.

    ``compute`` gets up to ``rows`` texts at a time (null as empty text) and returns one
    list of values for each column of ``schema``.  Runs on Arrow batches where the rows
    lie, without a shuffle; memory is bounded by one batch.  A kept column with the name of a
    computed one is replaced.
    """
    added = StructType.fromDDL(schema)
    keep = [c for c in keep if c not in added.names]
    source = docs.select(*keep, *([] if text in keep else [text]))
    at = source.columns.index(text)
    out = StructType(list(source.select(*keep).schema.fields) + list(added.fields))
    types = [f.dataType for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        kinds = [to_arrow_type(t) for t in types]
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                columns = compute([t or "" for t in batch.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(keep))]
                    + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=out.names)

    return source.mapInArrow(run, out)
