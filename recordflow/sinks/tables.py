"""Appending rows to a table, in batch or from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, checkpoint: str | None = None, fmt: str = "parquet",
                trigger: dict | None = None, **options):
    """Appends rows to the table at ``target``.

    A batch DataFrame is appended directly.  A stream uses the file sink, which
    commits each micro-batch exactly once through its own log, and needs a
    checkpoint; the started query is returned.  Other stores (JDBC, a wide-column
    store's connector) take ``fmt`` and ``options``.
    """
    if not df.isStreaming:
        df.write.format(fmt).options(**options).mode("append").save(target)
        return None
    if checkpoint is None:
        raise ValueError("a streaming write needs a checkpoint folder")
    from recordflow.streaming.runner import start
    writer = df.writeStream.format(fmt).options(**options).option("path", target).outputMode(
        "append")
    return start(writer, checkpoint, trigger)
