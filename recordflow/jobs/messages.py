"""Runnable message-log jobs over a folder holding ``message_log`` (and ``text_lines``).

``message_log`` is the broker's log as read: every message of every topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import messages as plan
from recordflow.session import new_output_dir
from recordflow.sinks.files import write_message_log
from recordflow.sources.tables import read_table, table_path
from recordflow.sources.topics import append_messages, read_log

LOG = "message_log"
POSITIONS = "consumer_positions"
TEXT = "text_lines"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, LOG))


def consumer_log_lines(spark: SparkSession, tables_dir: str, log: str | None = None
                       ) -> DataFrame:
    """One 'offset = N, key = K, value = V' line per message of the string topic,
    appended to a message log folder."""
    log = log or new_output_dir(spark, "consumer_log")
    lines = plan.consumer_log_lines(_log(spark, tables_dir))
    write_message_log(lines, log)
    return lines


def receiver_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One "received payload='V'" line per message of the listener's topic."""
    return plan.receiver_log_lines(_log(spark, tables_dir))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, offset range and time range per topic partition."""
    return plan.partition_offsets(_log(spark, tables_dir))


def topic_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and hour."""
    return plan.hourly_volume(_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped before an earlier offset of their partition."""
    return plan.late_messages(_log(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating the previous message of their partition (producer retries)."""
    return plan.repeated_payloads(_log(spark, tables_dir))


def publish_strings(spark: SparkSession, tables_dir: str, root: str | None = None
                    ) -> DataFrame:
    """Each text line appended as a keyless message to the string topic's landing folder."""
    root = root or new_output_dir(spark, "topic_strings")
    lines = read_table(spark, tables_dir, TEXT)
    data = append_messages(spark, plan.string_messages(lines), root)
    return read_log(spark, data).select("key", "value", "topic")


def sender_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sender's log line per published text line."""
    return plan.sender_log_lines(read_table(spark, tables_dir, TEXT))


def route_messages_by_topic(spark: SparkSession, tables_dir: str, root: str | None = None,
                            partitions: int = 4) -> DataFrame:
    """Every logged message appended again to the topic named in its own row."""
    root = root or new_output_dir(spark, "topic_routed")
    data = append_messages(spark, plan.routed_messages(_log(spark, tables_dir)), root,
                           partitions=partitions)
    return read_log(spark, data).select("key", "value", "topic")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a consumer processed again after its saved position went back."""
    return plan.redelivered(_log(spark, tables_dir), read_table(spark, tables_dir, POSITIONS))
