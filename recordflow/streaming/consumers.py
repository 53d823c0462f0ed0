"""Checkpointed consumers of message logs.

A named consumer is a streaming query with its own checkpoint folder: a restart
continues after the last processed batch and never returns a message twice.  The
consumed rows go to a Parquet file sink, which is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.plans.messages import partition_offsets
from recordflow.sinks.batches import COMMIT_MARKER, mark_committed, path_exists
from recordflow.streaming.runner import start


def consumer_checkpoint(checkpoint_root: str, consumer: str) -> str:
    return f"{checkpoint_root.rstrip('/')}/{consumer}"


def start_consumer(rows: DataFrame, sink: str, checkpoint_root: str, consumer: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Appends a consumer's rows to a Parquet sink under the consumer's own checkpoint."""
    writer = rows.writeStream.format("parquet").option("path", sink).outputMode("append")
    return start(writer, consumer_checkpoint(checkpoint_root, consumer), trigger, None)


def consumed(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """What a consumer has written so far (read through the sink's commit log)."""
    if not path_exists(spark, f"{sink}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def start_positions(spark: SparkSession, log: DataFrame, checkpoint_root: str, consumer: str,
                    starting: str = "latest") -> DataFrame:
    """Where a consumer starts in each topic partition: saved on its first start.

    'latest' starts after the last message present at the first start; 'earliest'
    at offset 0.  Partitions that appear later start at 0.
    """
    path = f"{consumer_checkpoint(checkpoint_root, consumer)}-start"
    if not path_exists(spark, f"{path}/{COMMIT_MARKER}"):
        ends = partition_offsets(log).select(
            "topic", "partition",
            (F.col("end_offset") if starting == "latest" else F.lit(0).cast("long"))
            .alias("start_offset"))
        # A crash can leave part of the positions; only a marked folder holds all of them.
        ends.write.mode("overwrite").parquet(path)
        mark_committed(spark, path)
    return spark.read.parquet(path)


def from_positions(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after the consumer's start position in their partition.

    The start table has one row per topic partition, a size bounded by the topics'
    partition counts, so it is broadcast.
    """
    joined = messages.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("start_offset", F.lit(0))).drop(
        "start_offset")


def consumer_lag(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Per consumer and partition of its topics: messages present and not yet processed.

    ``positions`` has every saved position: consumer, topic, partition, committed_offset
    (the next offset to process) and committed_at; the newest one counts, and of several at
    one time the highest.  Partitions of a consumer's topics without a position count from
    offset 0.  Offsets may have gaps, so messages are counted rather than subtracted.
    """
    saved = positions.groupBy("consumer", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"]
        .alias("committed_offset"))
    # One row for each consumer and partition, a size that doesn't grow with the log.
    partitions = log.select("topic", "partition").distinct()
    wanted = (saved.select("consumer", "topic").distinct().join(partitions, "topic")
              .join(saved, ["consumer", "topic", "partition"], "left")
              .fillna(0, ["committed_offset"]))
    pending = F.col("offset") >= F.col("committed_offset")
    return (log.select("topic", "partition", "offset").join(wanted, ["topic", "partition"])
            .groupBy("consumer", "topic", "partition", "committed_offset")
            .agg((F.max("offset") + 1).alias("end_offset"), F.count(F.when(pending, 1))
                 .alias("lag")))


def subscribe_topic(spark: SparkSession, folder: str, topics, checkpoint_root: str,
                    consumer: str, starting: str = "latest", file_glob: str | None = None
                    ) -> DataFrame:
    """A landing-folder topic as a stream for a named consumer.

    With no saved position the consumer starts at the end ('latest') or the start
    ('earliest') of each partition; afterwards its checkpoint decides.  For Kafka,
    use ``recordflow.sources.topics.kafka_reader`` with the same checkpoint layout.
    """
    from recordflow.plans.messages import on_topics
    from recordflow.sources.topics import read_log, stream_log
    log = on_topics(read_log(spark, folder if not file_glob else f"{folder}/{file_glob}"), topics)
    starts = start_positions(spark, log, checkpoint_root, consumer, starting)
    return from_positions(on_topics(stream_log(spark, folder, file_glob), topics), starts)


def replay_topic(spark: SparkSession, folder: str, topics, streaming: bool = True,
                 file_glob: str | None = None) -> DataFrame:
    """A topic from its earliest offset: a stream, or a bounded read of what is there."""
    from recordflow.plans.messages import on_topics
    from recordflow.sources.topics import read_log, stream_log
    if streaming:
        return on_topics(stream_log(spark, folder, file_glob), topics)
    return on_topics(read_log(spark, folder if not file_glob else f"{folder}/{file_glob}"),
                     topics)
