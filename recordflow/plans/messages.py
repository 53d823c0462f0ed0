"""Jobs over message logs: consuming string topics, positions, late and repeated messages.

A message log has the broker's envelope columns: key, value (bytes), topic,
partition, offset, timestamp, timestampType.  (topic, partition, offset) is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.formats import consumer_line, receiver_line, sender_line
from recordflow.functions.text import utf8_bytes, utf8_text
from recordflow.operators.sequence import DEFAULT_CHUNK, preceding_row, prior_max, running_sum
from recordflow.sources.tables import distinct_copies

# Topics of the string jobs.
STRING_TOPIC = "TestTopic"
BOOT_TOPIC = "boot.t"
STRING_TOPICS = (STRING_TOPIC, BOOT_TOPIC)
POSITION = ("topic", "partition", "offset")
# A day in microseconds.
DAY = 86_400_000_000


def on_topics(messages: DataFrame, topics) -> DataFrame:
    topics = [topics] if isinstance(topics, str) else list(topics)
    return messages.where(F.col("topic").isin(topics))


def consume_strings(messages: DataFrame, topics=STRING_TOPICS) -> DataFrame:
    """Position, key and value of each message, bytes decoded as UTF-8 without failing."""
    return on_topics(messages, topics).select(
        "topic", "partition", "offset", utf8_text("key").alias("key"),
        utf8_text("value").alias("value"))


def consumer_log_lines(messages: DataFrame, topic: str = STRING_TOPIC) -> DataFrame:
    """'offset = N, key = K, value = V' per message of the string topic."""
    m = consume_strings(messages, [topic])
    return m.select("partition", "offset", consumer_line(
        F.col("offset"), F.col("key"), F.col("value")).alias("log_line"))


def receiver_log_lines(messages: DataFrame, topic: str = BOOT_TOPIC) -> DataFrame:
    """"received payload='V'" per message of the listener's topic."""
    m = consume_strings(messages, [topic])
    return m.select("partition", "offset", receiver_line(F.col("value")).alias("log_line"))


def latest_values(messages: DataFrame, topic: str = BOOT_TOPIC) -> DataFrame:
    """The message with the largest offset of each partition and key, as in a compacted topic.

    Columns: partition, key, value, offset, timestamp.  A null value deletes its key.  Such
    rows are kept, so that an older message that arrives later doesn't bring the key back.
    Over a stream this is a running aggregate.  Messages without a key are left out.
    """
    keyed = on_topics(messages, topic).where(F.col("key").isNotNull())
    newest = F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("_newest")
    return keyed.groupBy("partition", "key").agg(newest).select("partition", "key", "_newest.*")


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic and partition: count, offset range, the 'latest' start, time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic and hour of their timestamp.

    Hours are truncated in the session time zone (UTC by recommendation); a null
    payload counts as a message with zero bytes.
    """
    return messages.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("n_bytes"))


def late_messages(messages: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Messages stamped earlier than some earlier offset of their partition, and by how much."""
    m = messages.select("topic", "partition", "offset", "timestamp")
    m = prior_max(m, ["topic", "partition"], "offset", "timestamp", chunk_size=chunk_size)
    late = m.where(F.col("timestamp") < F.col("prior_max"))
    return late.select("topic", "partition", "offset", "timestamp",
                       (F.unix_micros("prior_max") - F.unix_micros("timestamp"))
                       .alias("lateness_us"))


def repeated_payloads(messages: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Messages equal in key and value (bytes, nulls alike) to the previous offset's."""
    m = messages.select("topic", "partition", "offset", "key", "value")
    m = preceding_row(m, ["topic", "partition"], "offset", ["key", "value"],
                      chunk_size=chunk_size)
    same = (F.col("prev_offset").isNotNull() & F.col("key").eqNullSafe(F.col("prev_key"))
            & F.col("value").eqNullSafe(F.col("prev_value")))
    return m.where(same).select("topic", "partition", "offset", "prev_offset")


def string_messages(lines: DataFrame, topic: str = STRING_TOPIC) -> DataFrame:
    """One keyless message per text line (copies counted once): its UTF-8 bytes."""
    unique = distinct_copies(lines, "line")
    return unique.select(F.lit(None).cast("binary").alias("key"),
                         utf8_bytes("line").alias("value"), F.lit(topic).alias("topic"))


def sender_log_lines(lines: DataFrame, topic: str = STRING_TOPIC) -> DataFrame:
    """"sending payload='P' to topic='T'" per line published."""
    unique = distinct_copies(lines, "line")
    return unique.select(sender_line(F.col("line"), F.lit(topic)).alias("log_line"))


def routed_messages(messages: DataFrame) -> DataFrame:
    """Messages to publish again, each to the topic named in its own row."""
    return messages.select("key", "value", "topic")


def redelivered(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages that a consumer processed more than once, and how often.

    A consumer goes on from each saved position to the next one, in the order in which they
    were saved, so what lies below a position that went back is processed again.  Everything
    below its first position counts as processed once.  Starts and ends of these stretches are
    added up along the offsets, in chunks, so no topic partition is worked through by one task.
    """
    reader = ["consumer", "topic", "partition"]
    # Positions saved at the same time rise from the lowest to the highest.
    saves = positions.groupBy(*reader, F.unix_micros("committed_at").alias("_at")).agg(
        F.min("committed_offset").alias("_low"), F.max("committed_offset").alias("_high"))
    saves = preceding_row(saves, reader, "_at", ["_high"], chunk_size=DAY)
    low, high, before = F.col("_low"), F.col("_high"), F.col("prev__high")
    change = lambda offset, by, when: F.when(when, F.struct(
        offset.alias("offset"), F.lit(by).cast("long").alias("_change")))
    changes = F.array(
        change(before, 1, before < low), change(low, -1, before.isNull() | (before < low)),
        change(low, 1, low < high), change(high, -1, low < high))
    moves = saves.select(*reader, F.explode(F.array_compact(changes)).alias("_m")).select(
        *reader, "_m.offset", "_m._change", F.lit(False).alias("_message"))
    read = log.select(*POSITION).join(positions.select(*reader).distinct(), ["topic", "partition"])
    messages = read.select(*reader, "offset", F.lit(0).cast("long").alias("_change"),
                           F.lit(True).alias("_message"))
    times = running_sum(messages.unionByName(moves), reader, "offset", "_change", "_moved")
    return times.where(F.col("_message") & (F.col("_moved") >= 1)).select(
        *reader, "offset", (F.col("_moved") + 1).alias("times"))
