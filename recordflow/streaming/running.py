"""Running aggregates over line streams.

Lines arrive as files land.  A copy of a line (same file_name and byte_offset) may
arrive in any later batch, so the stream drops copies with ``dropDuplicates`` on
that key, whose keys live in the checkpointed state store (use the RocksDB
provider for large state).  The aggregate itself is a stateful streaming
aggregation in update mode: every micro-batch emits only the keys it changed.
Those changes are written as one committed folder per batch (an update log), and
the current result is the newest version of each key.  A restart resumes from the
checkpoint; a replayed batch finds its folder committed and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.sinks.batches import claim, compact, read_current, write_batch
from recordflow.sources.tables import LINE_KEY, LINE_SCHEMA
from recordflow.streaming.runner import start


def stream_lines(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Line-table files (file_name, byte_offset, line) under ``folder`` as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In the path, a pattern also matches tables stored as folders of part files.
    return reader.parquet(f"{folder}/{file_glob}" if file_glob else folder)


def unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Drops copies of a line across all batches, keeping the key and ``columns``."""
    keep = list(LINE_KEY) + [c for c in columns if c not in LINE_KEY]
    return lines.select(*keep).dropDuplicates(list(LINE_KEY))


def start_update_log(aggregate: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None, on_batch=None, name: str | None = None
                     ) -> StreamingQuery:
    """Runs a streaming aggregate in update mode, logging each batch's changed rows.

    ``on_batch`` may rewrite the changed rows of a batch before they are written
    (for example to join a dimension).
    """
    claim(aggregate.sparkSession, f"{out}/updates", checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = on_batch(batch) if on_batch else batch
        write_batch(rows, f"{out}/updates", batch_id)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write)
    return start(writer, checkpoint, trigger, name)


def current_result(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key in the update log under ``out``."""
    return read_current(spark, f"{out}/updates", f"{schema}, _batch long", keys).drop("_batch")


def compact_result(spark: SparkSession, out: str, keys: list[str], schema: str) -> str | None:
    """Compacts the update log under ``out`` into one snapshot of the current result."""
    return compact(spark, f"{out}/updates", f"{schema}, _batch long", keys)
