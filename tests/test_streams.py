"""Streaming jobs: files arriving over several runs, restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from recordflow.jobs import billing, streams, text
from recordflow.sources.tables import read_table
from recordflow.sources.topics import stream_log
from recordflow.streaming.runner import DRAIN, drain


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    src = os.path.join(folder, "staging", name)
    part = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.link(os.path.join(src, part), os.path.join(folder, "landing", f"{name}.parquet"))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_word_count_stream_over_arriving_files(spark, tables, tmp_path):
    folder = str(tmp_path)
    lines = read_table(spark, tables, "text_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    _land(first, folder, "text_lines_1")
    out = os.path.join(folder, "out")
    streams.word_count_stream(spark, os.path.join(folder, "landing"), out)
    # the second file repeats some lines of the first (copies must count once)
    _land(second.unionByName(first.limit(20)), folder, "text_lines_2")
    got = streams.word_count_stream(spark, os.path.join(folder, "landing"), out)
    assert _sorted(got) == _sorted(text.word_count(spark, tables))
    again = streams.word_count_stream(spark, os.path.join(folder, "landing"), out)
    assert _sorted(again) == _sorted(got)


def test_billing_stream_matches_batch(spark, tables, tmp_path):
    got = streams.billing_totals_stream(spark, tables, str(tmp_path / "bills"))
    assert _sorted(got) == _sorted(billing.billing_totals(spark, tables))


def test_ingest_restart_adds_nothing_and_new_messages_once(spark, tables, tmp_path):
    folder = str(tmp_path)
    log = read_table(spark, tables, "message_log")
    early, late = log.where(F.col("offset") < 20), log.where(F.col("offset") >= 20)
    _land(early, folder, "message_log_1")
    landing = os.path.join(folder, "landing")
    out = os.path.join(folder, "people")
    first = streams.ingest_people_stream(spark, landing, out).collect()
    again = streams.ingest_people_stream(spark, landing, out).collect()
    assert sorted(first) == sorted(again)
    _land(late, folder, "message_log_2")
    full = streams.ingest_people_stream(spark, landing, out)
    audit = full.agg(F.count("*"), F.count_distinct("id")).collect()[0]
    valid = streams.ingest.person_rows(log).where("valid").count()
    assert audit[0] == audit[1] == valid
    assert full.where("created != updated or not active").count() == 0


def test_upsert_keeps_other_rows_and_replaces_ids(spark, tables, tmp_path):
    target = str(tmp_path / "keyed")
    produced = streams.ingest.person_rows(read_table(spark, tables, "message_log")).where("valid")
    one = produced.select(*streams.ingest.people.PERSON_ROW_COLUMNS).limit(1).collect()[0]
    # made-up earlier rows: one with an id a message will produce, one with another id
    base = spark.createDataFrame(
        [(one.id, False, "old", "old", 1, None, None), ("other-id", True, "k", "k", 2, None, None)],
        streams.ingest.PERSON_ROW_SCHEMA)
    base.write.parquet(os.path.join(target, "base"))
    got = streams.ingest_people_upsert(spark, tables, target)
    table = streams.ingest.keyed_table(spark, target)
    assert got.count() == produced.count()
    assert table.count() == produced.count() + 1
    assert table.where(F.col("id") == one.id).collect()[0].first == one.first
    streams.ingest_people_upsert(spark, tables, target)
    assert streams.ingest.keyed_table(spark, target).count() == table.count()


def test_consumer_resumes_without_repeats(spark, tables, tmp_path):
    out = str(tmp_path / "consumer")
    first = streams.consume_strings(spark, tables, out).count()
    second = streams.consume_strings(spark, tables, out).count()
    assert first == second > 0
    folder, latest = str(tmp_path / "in"), str(tmp_path / "latest")
    _split(read_table(spark, tables, "message_log"), folder, "message_log.parquet")
    assert streams.subscribe_strings_latest(spark, folder, latest).count() == 0


def test_latest_subscription_consumes_exactly_the_later_messages(spark, tables, tmp_path):
    later = read_table(spark, tables, "message_log_later").where("topic = 'TestTopic'")
    want = sorted((r.partition, r.offset) for r in later.collect())
    out = str(tmp_path / "latest")
    for _ in range(2):
        got = streams.subscribe_strings_latest(spark, tables, out).collect()
        assert sorted((r.partition, r.offset) for r in got) == want and want


def test_sales_stream_drops_ids_whose_net_falls_to_zero(spark, tmp_path):
    from tests.lines import line_table

    def sale(qty, pid, total):
        return f"a\tb\tc\t{qty}\t{pid}\tf\tg\th\t{total}"
    folder = str(tmp_path)
    catalog = line_table(spark, ["1\tBolt\tB-1", "2\tNut\tN-2"], "cat.tsv")
    _land(catalog, folder, "product_lines")
    _land(line_table(spark, [sale(5, 1, 10.0), sale(2, 2, 4.0), "bad line"], "od1.tsv"),
          folder, "order_detail_lines_1")
    landing = os.path.join(folder, "landing")
    out = os.path.join(folder, "out")
    first = {r.product_id: r.total_qty
             for r in streams.product_sales_summary_stream(spark, landing, out).collect()}
    assert first == {1: 5, 2: 2}
    # a later file returns everything sold of product 1 and repeats a line of the first
    later = line_table(spark, [sale(-5, 1, -10.0), sale(1, 3, 1.0)], "od2.tsv").unionByName(
        line_table(spark, [sale(5, 1, 10.0)], "od1.tsv"))
    _land(later, folder, "order_detail_lines_2")
    rows = {r.product_id: (r.total_qty, r.product_name, r.n_products)
            for r in streams.product_sales_summary_stream(spark, landing, out).collect()}
    assert rows == {2: (2, "Nut", 1), 3: (1, None, 0)}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert [r.line for r in quarantined.collect()] == ["bad line"]


def test_replayed_batch_is_written_once(spark, tmp_path):
    from recordflow.sinks.batches import read_batches, write_batch
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert write_batch(df, root, 0)
    assert not write_batch(df, root, 0)
    assert write_batch(df.limit(1), root, 1)
    assert read_batches(spark, root, "k int, v string, _batch long").count() == 3


def test_subscribe_latest_sees_only_later_messages(spark, tmp_path):
    from recordflow.sinks.tables import write_table
    from recordflow.sources.topics import append_messages, read_log
    from recordflow.streaming.consumers import subscribe_topic
    root = str(tmp_path / "topic")
    msgs = spark.createDataFrame([(None, b"early")], "key binary, value binary")
    data = append_messages(spark, msgs, root, topic="TestTopic")
    stream = subscribe_topic(spark, data, ["TestTopic"], str(tmp_path / "ckpt"), "c1")
    sink = str(tmp_path / "sink")
    drain(write_table(stream, sink, str(tmp_path / "ckpt" / "q"), trigger=DRAIN))
    assert spark.read.parquet(sink).count() == 0
    append_messages(spark, spark.createDataFrame([(None, b"late")], "key binary, value binary"),
                    root, topic="TestTopic")
    stream = subscribe_topic(spark, data, ["TestTopic"], str(tmp_path / "ckpt"), "c1")
    drain(write_table(stream, sink, str(tmp_path / "ckpt" / "q"), trigger=DRAIN))
    got = spark.read.parquet(sink).collect()
    assert [bytes(r.value) for r in got] == [b"late"] and got[0].offset == 1
    assert read_log(spark, data).count() == 2


def test_compaction_keeps_the_keyed_table(spark, tables, tmp_path):
    folder = str(tmp_path)
    log = read_table(spark, tables, "message_log")
    _land(log.where(F.col("offset") < 25), folder, "message_log_1")
    landing = os.path.join(folder, "landing")
    target = os.path.join(folder, "keyed")
    # a made-up earlier row whose id no message produces
    spark.createDataFrame([("kept-id", True, "k", "k", 2, None, None)],
                          streams.ingest.PERSON_ROW_SCHEMA).write.parquet(
        os.path.join(target, "base"))
    streams.ingest_people_upsert(spark, landing, target)
    before = _sorted(streams.ingest.keyed_table(spark, target))
    assert streams.ingest.compact_keyed_table(spark, target)
    assert _sorted(streams.ingest.keyed_table(spark, target)) == before
    _land(log.where(F.col("offset") >= 25), folder, "message_log_2")
    streams.ingest_people_upsert(spark, landing, target)
    produced = streams.ingest_people_upsert(spark, landing, target)
    after = streams.ingest.keyed_table(spark, target)
    want = streams.ingest.person_rows(log).where("valid").count()
    assert produced.count() == produced.select("id").distinct().count() == want
    assert after.count() == want + 1 and after.where("id = 'kept-id'").count() == 1


def test_ingest_quarantines_bad_payloads(spark, tables_small, tmp_path):
    target = str(tmp_path / "people")
    streams.ingest_people_stream(spark, tables_small, target)
    bad = streams.ingest.ingest_quarantine(spark, target)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons and set(reasons) <= {"null", "empty", "malformed"}
    assert bad.where("topic != 'TestAvroTopic'").count() == 0


def test_compacted_logs_read_the_same(spark, tables, tmp_path):
    from recordflow.streaming import running
    folder = str(tmp_path)
    lines = read_table(spark, tables, "text_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    _land(first, folder, "text_lines_1")
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "words")
    before = _sorted(streams.word_count_stream(spark, landing, out))
    assert running.compact_result(spark, out, ["word"], "word string, count long")
    assert _sorted(running.current_result(spark, out, ["word"], "word string, count long")) \
        == before
    _land(second, folder, "text_lines_2")
    assert _sorted(streams.word_count_stream(spark, landing, out)) == _sorted(
        text.word_count(spark, tables))

    people = os.path.join(folder, "people")
    table = _sorted(streams.ingest_people_stream(spark, tables, people))
    assert streams.ingest.compact_person_table(spark, people)
    assert _sorted(streams.ingest.person_table(spark, people)) == table


def _split(df, folder, name):
    """A table as a folder of part files."""
    df.repartition(3).write.parquet(os.path.join(folder, name))


def test_streams_read_tables_stored_as_folders(spark, tables, tmp_path):
    folder = str(tmp_path / "in")
    for name in ("text_lines", "message_log", "message_log_later"):
        _split(read_table(spark, tables, name), folder, f"{name}.parquet")
    got = streams.word_count_stream(spark, folder, str(tmp_path / "words"))
    assert _sorted(got) == _sorted(text.word_count(spark, tables))
    got = streams.replay_boot_topic(spark, folder, str(tmp_path / "boot"))
    want = read_table(spark, tables, "message_log").where("topic = 'boot.t'")
    assert got.count() == want.count() > 0


def test_a_batch_written_before_a_crash_is_not_lost_or_counted_twice(spark, tables, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    first, second = read_table(spark, tables, "text_lines").randomSplit([0.5, 0.5], 3)
    _split(first, folder, "text_lines_1.parquet")
    streams.word_count_stream(spark, folder, out)
    # Without its last commit, the query runs its last batch again.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))
    _split(second, folder, "text_lines_2.parquet")
    got = streams.word_count_stream(spark, folder, out)
    assert _sorted(got) == _sorted(text.word_count(spark, tables))


def test_a_second_query_on_a_target_fails(spark, tables, tmp_path):
    log = stream_log(spark, tables, "message_log{,_1}.parquet")
    target = str(tmp_path / "people")
    streams.ingest.start_ingest(log, target, str(tmp_path / "c1"), streams.DRAIN).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        streams.ingest.start_ingest(log, target, str(tmp_path / "c2"), streams.DRAIN)


def test_lag_counts_messages_after_the_newest_position(spark):
    log = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in (0, 1, 3, 7)],
                                "topic string, partition int, offset long")
    saved = spark.createDataFrame([("c", "t", 0, 7, 1), ("c", "t", 0, 2, 2), ("c", "t", 0, 2, 2)],
                                  "consumer string, topic string, partition int, "
                                  "committed_offset long, committed_at long")
    for _ in range(2):  # measuring consumes nothing
        rows = streams.consumers.consumer_lag(log, saved).collect()
        assert sorted((r.partition, r.committed_offset, r.end_offset, r.lag) for r in rows) == [
            (0, 2, 8, 2), (1, 0, 8, 4)]


def test_compacted_topic_follows_offsets_not_arrival(spark, tmp_path):
    from recordflow.sources.tables import ENVELOPE_SCHEMA
    folder, out = str(tmp_path), str(tmp_path / "out")
    landing = os.path.join(folder, "landing")

    def land(name, rows):
        made = [(k, v, topic, p, o, datetime(2024, 1, 1), 0) for topic, p, o, k, v in rows]
        _land(spark.createDataFrame(made, ENVELOPE_SCHEMA), folder, f"message_log_{name}")

    def current():
        got = streams.compacted_boot_topic(spark, landing, out).collect()
        return {(r.partition, bytes(r.key)): (bytes(r.value), r.offset) for r in got}

    boot = "boot.t"
    land(1, [(boot, 0, 5, b"a", b"five"), (boot, 0, 2, b"a", b"two"), (boot, 0, 3, None, b"x"),
             (boot, 1, 1, b"a", b"other"), (boot, 0, 6, b"", b""), (boot, 0, 7, b"b", b"seven"),
             (boot, 0, 8, b"b", None), ("audit.misc", 0, 99, b"a", b"no")])
    first = {(0, b"a"): (b"five", 5), (1, b"a"): (b"other", 1), (0, b""): (b"", 6)}
    assert current() == first
    # Late offsets change nothing, not even for a deleted key; later ones replace and delete.
    land(2, [(boot, 0, 4, b"a", b"four"), (boot, 0, 1, b"b", b"one"), (boot, 1, 2, b"a", None),
             (boot, 0, 7, b"b", b"seven")])
    second = {(0, b"a"): (b"five", 5), (0, b""): (b"", 6)}
    assert current() == second
    land(3, [(boot, 0, 9, b"b", b"back")])
    third = second | {(0, b"b"): (b"back", 9)}
    assert current() == third
    # A crash before the last batch was marked as done: it is delivered again.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))
    assert current() == third


def test_upserts_into_another_store_survive_a_second_delivery(spark, tables, tmp_path):
    """The store fails after it took a batch, so the restarted stream delivers it again."""
    log = read_table(spark, tables, "message_log")
    log.repartition(3).write.parquet(str(tmp_path / "log"))
    store, delivered = {}, []

    def write(rows, batch_id):
        store.update({r.id: r.asDict() for r in rows.collect()})
        delivered.append(batch_id)
        if delivered == [0]:
            raise OSError("made-up failure of the store")

    def run():
        stream = stream_log(spark, str(tmp_path / "log"))
        drain(streams.ingest.start_upsert_into(stream, write, str(tmp_path / "ckpt"), DRAIN))

    with pytest.raises(Exception, match="made-up failure"):
        run()
    run()
    assert delivered[:2] == [0, 0]
    want = streams.ingest.person_rows(log).where("valid").select("id", "first", "age").collect()
    assert {(r["id"], r["first"], r["age"]) for r in store.values()} == {tuple(r) for r in want}
    assert len(store) == len(want)
