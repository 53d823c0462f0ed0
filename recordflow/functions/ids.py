"""Row ids and ingest times that stay the same when a batch is replayed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A 36-character lower-case hex id in 8-4-4-4-12 form derived from a message position.

    The same message always gets the same id, so a replayed batch rewrites rather
    than duplicates its rows.
    """
    h = F.md5(F.concat_ws(":", topic, partition.cast("string"), offset.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def row_id(mode: str = "position", topic: str = "topic", partition: str = "partition",
           offset: str = "offset") -> Column:
    """Id per message: 'position' (stable on replay) or 'random' (a fresh UUID)."""
    if mode == "random":
        return F.expr("uuid()")
    if mode != "position":
        raise ValueError(f"unknown id mode {mode!r}")
    return position_id(F.col(topic), F.col(partition), F.col(offset))


def ingest_time(now=None) -> Column:
    """One time for a whole (micro-)batch: the batch time of a stream, or ``now`` if given."""
    if now is not None:
        return F.lit(now).cast("timestamp")
    return F.current_timestamp()
