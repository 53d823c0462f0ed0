"""Starting and draining streaming queries.

``trigger`` follows ``DataStreamWriter.trigger``: ``{"processingTime": "2 seconds"}``
runs micro-batches on an interval until stopped, ``{"availableNow": True}`` drains
what has arrived and stops.  Every query has a checkpoint, so a restart resumes
from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

MICRO_BATCH_INTERVAL = {"processingTime": "2 seconds"}
DRAIN = {"availableNow": True}


def start(writer, checkpoint: str, trigger: dict | None = None, name: str | None = None
          ) -> StreamingQuery:
    """Starts ``writer`` with its checkpoint and trigger (micro-batches every 2 s by default)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or MICRO_BATCH_INTERVAL))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for draining queries to finish; raises the first query's failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()


def fan_out(stream, sinks: dict, checkpoint: str, trigger: dict | None = None,
            name: str | None = None) -> StreamingQuery:
    """Sends every micro-batch of ``stream`` to several sinks.

    ``sinks`` maps a name to a function ``(batch, batch_id) -> None``.  The batch is
    persisted once and handed to each sink in turn, so all outputs of a batch come
    from the same rows; sinks must be idempotent per batch id (see
    ``recordflow.sinks.batches``) because a failed batch is replayed.
    """
    def write(batch, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return start(stream.writeStream.foreachBatch(write), checkpoint, trigger, name)
