"""Message-log operators, including groups split into many small chunks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from recordflow.plans import messages
from recordflow.sources.tables import table_path
from recordflow.sources.topics import append_messages, read_log
from tests.oracle import duckdb_result, expected_sql, rows


def test_chunked_windows_match_whole_partition_windows(spark, tables_small):
    log = read_log(spark, table_path(tables_small, "message_log"))
    for name, fn in [("late_messages", messages.late_messages),
                     ("repeated_payloads", messages.repeated_payloads)]:
        got = fn(log, chunk_size=7)
        _, want = duckdb_result(tables_small, expected_sql(name))
        assert rows(got.collect()) == want


def test_append_continues_partition_offsets(spark, tables, out_dir):
    lines = spark.createDataFrame([(b"k1", b"v1"), (None, b"v2"), (None, None), (b"k1", b"v3")],
                                  "key binary, value binary")
    append_messages(spark, lines, out_dir, topic="t", partitions=2)
    data = append_messages(spark, lines, out_dir, topic="t", partitions=2)
    log = read_log(spark, data)
    assert log.count() == 8
    per_part = log.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*"))
    for r in per_part.collect():
        assert r[1] == 0 and r[2] == r[3] - 1
    keyed = {r.partition for r in log.where(F.col("key") == b"k1").collect()}
    assert len(keyed) == 1


def test_string_consumers_decode_bytes(spark):
    # made-up messages with invalid UTF-8 and a '%' in the payload
    log = spark.createDataFrame(
        [(None, b"100% \xff ok", "TestTopic", 0, 7), (b"k", b"", "boot.t", 1, 3),
         (None, None, "boot.t", 1, 4), (None, b"x", "audit.misc", 0, 0)],
        "key binary, value binary, topic string, partition int, offset long")
    lines = [r.log_line for r in messages.consumer_log_lines(log).collect()]
    assert lines == ["offset = 7, key = null, value = 100% � ok"]
    received = sorted(r.log_line for r in messages.receiver_log_lines(log).collect())
    assert received == ["received payload=''", "received payload='null'"]


def test_kafka_transport_targets_the_kafka_connector(spark):
    import pytest

    from recordflow.sources.topics import kafka_reader, kafka_writer
    reader = kafka_reader(spark, "broker:9092", ["TestTopic", "boot.t"], "earliest",
                          streaming=False, **{"kafka.group.id": "strings"})
    with pytest.raises(Exception, match="(?i)kafka"):
        reader.load()
    out = spark.createDataFrame([(None, b"x", "TestTopic")],
                                "key binary, value binary, topic string")
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_writer(out, "broker:9092").save()


def test_appends_continue_the_log_without_reading_it(spark, out_dir):
    more = lambda n: spark.createDataFrame([(None, b"x")] * n, "key binary, value binary")
    append_messages(spark, more(3), out_dir, topic="a")
    append_messages(spark, more(2), out_dir, topic="b")
    data = append_messages(spark, more(4), out_dir, topic="a")
    # Files that can't be read stand in for a log that is too large to read again.
    with open(f"{data}/part-unreadable.parquet", "wb") as f:
        f.write(b"not a table")
    append_messages(spark, more(1), out_dir, topic="a")
    os.remove(f"{data}/part-unreadable.parquet")
    rows = sorted((r.topic, r.offset) for r in read_log(spark, data).collect())
    assert rows == [("a", i) for i in range(8)] + [("b", 0), ("b", 1)]
