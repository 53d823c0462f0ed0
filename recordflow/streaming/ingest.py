"""Streaming ingestion of person messages into the person table.

Each valid Avro payload of the person topic becomes one row with a position-derived
id, ``active = true`` and ``created = updated`` set to the micro-batch time (the
stream's batch timestamp, which a replayed batch reuses).  Invalid payloads are
quarantined raw with their reason.  Every batch's outputs go through
``recordflow.sinks.batches`` so a replayed batch never adds rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions import avro
from recordflow.functions.ids import ingest_time, row_id
from recordflow.plans import people
from recordflow.sinks.batches import (
    committed_batch_ids,
    compact,
    latest_by_key,
    mark_committed,
    path_exists,
    read_batches,
    read_current,
    claim,
    write_batch,
)
from recordflow.streaming.runner import fan_out, start

PERSON_ROW_SCHEMA = ("id string, active boolean, first string, last string, age int, "
                     "created timestamp, updated timestamp")
QUARANTINE_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                     "timestamp timestamp, timestampType int, reason string")


def person_rows(messages: DataFrame, topic: str = people.PERSON_TOPIC) -> DataFrame:
    """Decoded person messages with the table columns, ``valid`` and ``reason``.

    In a stream, the ingest time is the micro-batch's timestamp.
    """
    d = people.decoded_people(messages, topic)
    t = ingest_time()
    return d.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
        F.col("_avro.ok").alias("valid"),
        avro.datum_error(F.col("value"), F.col("_avro.ok")).alias("reason"),
        row_id("position").alias("id"), F.lit(True).alias("active"),
        *[F.col(f"_avro.{c}").alias(c) for c in people.PERSON_COLUMNS],
        t.alias("created"), t.alias("updated"))


def _table_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("valid")).select(*people.PERSON_ROW_COLUMNS)


def _quarantine_rows(batch: DataFrame) -> DataFrame:
    return batch.where(~F.col("valid")).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "reason")


def start_ingest(messages: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                 log: str | None = None, name: str | None = None) -> StreamingQuery:
    """Streams person messages into ``<target>/rows`` (quarantine in ``<target>/quarantine``).

    With ``log``, each batch also writes one text line per person to that folder:
    both outputs come from the same micro-batch.
    """
    claim(messages.sparkSession, target, checkpoint)
    sinks = {
        "table": lambda batch, i: write_batch(_table_rows(batch), f"{target}/rows", i),
        "quarantine": lambda batch, i: write_batch(
            _quarantine_rows(batch), f"{target}/quarantine", i),
    }
    if log:
        sinks["log"] = lambda batch, i: write_batch(
            people.ingest_log_lines(batch.where(F.col("valid"))).select(
                F.col("log_line").alias("value")), log, i, fmt="text")
    return fan_out(person_rows(messages), sinks, checkpoint, trigger, name)


def person_table(spark: SparkSession, target: str) -> DataFrame:
    """The person table written by ``start_ingest``."""
    return read_current(spark, f"{target}/rows", f"{PERSON_ROW_SCHEMA}, _batch long").drop(
        "_batch")


def compact_person_table(spark: SparkSession, target: str) -> str | None:
    """Compacts the person table's batch folders into one snapshot (nothing deleted)."""
    return compact(spark, f"{target}/rows", f"{PERSON_ROW_SCHEMA}, _batch long")


def ingest_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Undecodable person messages quarantined by ``start_ingest``, raw with their reason."""
    return read_batches(spark, f"{target}/quarantine", f"{QUARANTINE_SCHEMA}, _batch long").drop(
        "_batch")


def ingest_log(spark: SparkSession, log: str) -> DataFrame:
    return read_batches(spark, log, "value string", fmt="text").withColumnRenamed(
        "value", "log_line")


# ----------------------------------------------------------------- keyed upserts

def start_upsert(messages: DataFrame, target: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Streams person rows into a table keyed by id: a row replaces the row of its id.

    The table is ``<target>/base`` (rows it already held, any Parquet) plus an
    update log ``<target>/updates`` of committed batches; readers take the newest
    version of each id.  A batch delivered twice writes the same ids again, so the
    table reads the same.
    """
    claim(messages.sparkSession, f"{target}/updates", checkpoint)
    return start_upsert_into(messages, lambda rows, batch_id: write_batch(
        rows, f"{target}/updates", batch_id), checkpoint, trigger, name)


def start_upsert_into(messages: DataFrame, write: Callable[[DataFrame, int], object],
                      checkpoint: str, trigger: dict | None = None, name: str | None = None
                      ) -> StreamingQuery:
    """Streams person rows into any store that replaces rows by their id.

    ``write`` gets the rows of each micro-batch and the batch's number, and writes them with the
    store's own connector.  After a failure it gets the last batch again, with the same rows
    under the same ids, so a store that upserts ends up the same.
    """
    writer = person_rows(messages).writeStream.foreachBatch(
        lambda batch, batch_id: write(_table_rows(batch), batch_id) and None)
    return start(writer, checkpoint, trigger, name)


def _latest_snapshot(spark: SparkSession, target: str):
    snapshots = committed_batch_ids(spark, f"{target}/snapshots", prefix="upto=")
    return snapshots[-1] if snapshots else None


def keyed_versions(spark: SparkSession, target: str) -> DataFrame:
    """Newest version of every id with ``from_messages``: false for rows that come
    unchanged from the table's base rows, true for rows written by the stream.

    Reads the latest compacted snapshot (or the base rows) and only the update
    batches written after it.
    """
    snapshot = _latest_snapshot(spark, target)
    if snapshot is not None:
        upto, path = snapshot
        older = spark.read.schema(f"{PERSON_ROW_SCHEMA}, from_messages boolean").parquet(
            path).withColumn("_batch", F.lit(upto).cast("long"))
    elif path_exists(spark, f"{target}/base"):
        upto = None
        older = (spark.read.schema(PERSON_ROW_SCHEMA).parquet(f"{target}/base")
                 .withColumn("from_messages", F.lit(False))
                 .withColumn("_batch", F.lit(-1).cast("long")))
    else:
        upto, older = None, None
    updates = read_batches(spark, f"{target}/updates", f"{PERSON_ROW_SCHEMA}, _batch long",
                           after=upto).withColumn("from_messages", F.lit(True))
    if older is not None:
        updates = older.unionByName(updates)
    return latest_by_key(updates, ["id"]).select(*people.PERSON_ROW_COLUMNS, "from_messages")


def keyed_table(spark: SparkSession, target: str) -> DataFrame:
    """Current rows of a keyed person table: the newest version of every id."""
    return keyed_versions(spark, target).select(*people.PERSON_ROW_COLUMNS)


def compact_keyed_table(spark: SparkSession, target: str) -> str | None:
    """Writes the current rows as a snapshot covering every committed update batch.

    Later reads start from the snapshot, so their cost no longer grows with the
    number of batches.  Nothing is deleted: retention of old batches and snapshots
    is left to the table's owner.  Returns the snapshot folder (None when there is
    nothing new to compact).
    """
    batches = committed_batch_ids(spark, f"{target}/updates")
    if not batches:
        return None
    last = batches[-1][0]
    snapshot = _latest_snapshot(spark, target)
    if snapshot is not None and snapshot[0] >= last:
        return snapshot[1]
    current = keyed_versions(spark, target)
    folder = f"{target}/snapshots/upto={last:012d}/attempt={uuid.uuid4().hex}"
    current.write.parquet(folder)
    mark_committed(spark, folder)
    return folder
