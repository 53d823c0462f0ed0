"""Expected delays, repeated deliveries and the word index."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from recordflow.jobs import flights, text
from recordflow.plans import delays
from recordflow.plans.messages import redelivered


@pytest.mark.parametrize("which", ["tables", "tables_small"])
def test_expected_delays_are_close(spark, request, which):
    """Barely worse than the departure delay itself, even with few flights to learn from."""
    folder = request.getfixturevalue(which)
    found = flights.predict_arrival_delay(spark, folder)
    rows = flights.parse_flight_lines(spark, folder).where("day_of_month > 20")
    departed = rows.where("dep_delay IS NOT NULL")
    assert found.count() == departed.count()
    assert found.where("predicted_delay IS NULL OR isnan(predicted_delay)").isEmpty()
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("arr_delay")))
    both = found.join(departed.drop("arr_delay"), ["file_name", "byte_offset"]).agg(
        error("predicted_delay").alias("ours"), error("dep_delay").alias("plain")).first()
    assert both.ours <= 1.1 * both.plain


def test_delays_learn_carriers_and_ignore_unknown_airports(spark, tmp_path):
    schema = "carrier string, origin string, dest string, dep_delay int, arr_delay int"
    known = [("slow", "A", "B", i % 30, i % 30 + 20) for i in range(500)] + [
        ("fast", "A", "B", i % 30, i % 30 - 10) for i in range(500)] + [("fast", "A", "B", 0, None)]
    delays.fit(spark, spark.createDataFrame(known, schema), str(tmp_path))
    new = spark.createDataFrame([("slow", "X", None, 5, None), ("fast", "A", "B", 5, 2 ** 31 - 1),
                                 (None, "X", "Y", 2 ** 31 - 1, 0), ("slow", "A", "B", None, 3)],
                                schema)
    slow, fast, far = (r.predicted_delay for r in delays.predict(
        spark, new, str(tmp_path), ["arr_delay"]).collect())
    assert 20 < slow < 30 and -10 < fast < 0 and far > 2e9


def test_positions_that_go_back_deliver_again(spark):
    at = lambda day, second=0: datetime(2024, 1, day, 0, 0, second)
    saved = [("c", "t", 0, o, at(d)) for o, d in ((10, 1), (4, 2), (12, 5))] + [
        ("ties", "t", 0, 8, at(1)), ("ties", "t", 0, 2, at(2)), ("ties", "t", 0, 6, at(2)),
        ("ties", "t", 0, 3, at(3, 5)), ("ties", "t", 0, 5, at(9)), ("c", "other", 0, 3, at(1))]
    positions = spark.createDataFrame(saved + saved[:2], "consumer string, topic string, "
                                      "partition int, committed_offset long, committed_at timestamp")
    log = spark.createDataFrame([("t", 0, o) for o in range(20) if o != 7],
                                "topic string, partition int, offset long")
    got = {(r.consumer, r.offset): r.times for r in redelivered(log, positions).collect()}
    assert got == {("c", 4): 2, ("c", 5): 2, ("c", 6): 2, ("c", 8): 2, ("c", 9): 2,
                   ("ties", 2): 2, ("ties", 3): 3, ("ties", 4): 3, ("ties", 5): 2}


def test_one_word_is_looked_up_in_the_index(spark, tables, out_dir):
    index = text.word_index(spark, tables, out_dir)
    word = index.orderBy(F.size("line_offsets").desc(), "word").first().word
    found = text.lines_with_word(spark, out_dir, word)
    lines = text._lines(spark, tables).distinct().where(
        F.array_contains(F.split("line", " "), word))
    key = lambda df: sorted((r.file_name, r.byte_offset) for r in df.collect())
    assert key(found) == key(lines)
    assert f"EqualTo(word,{word})" in found._jdf.queryExecution().toString()


def test_best_words_are_picked_before_the_shuffle(spark, tables):
    plan = text.key_words_by_file(spark, tables)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and ", Partial" in plan
