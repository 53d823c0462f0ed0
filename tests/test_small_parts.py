"""Parts of the library that users call directly."""

import pytest
from pyspark.sql import functions as F

from recordflow.functions.numbers import parse_amount, parse_int
from recordflow.operators.relational import sum_by
from recordflow.plans.flights import flight_keys
from recordflow.sources.tables import read_table
from recordflow.streaming.consumers import replay_topic
from tests.lines import line_table


def test_parse_int_and_amount(spark):
    texts = ["12", "-3", " 1", "1.5", "", "2147483648", None, "1e3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_int("t").alias("i"), parse_amount("t").alias("a")).collect()
    assert [r.i for r in rows] == [12, -3, None, None, None, None, None, None, None]
    assert [r.a for r in rows] == [12, -3, None, 1.5, None, 2147483648, None, 1000, 0.5]
    with pytest.raises(Exception, match="not an integer in month"):
        df.select(parse_int("t", "fail", "month")).collect()


def test_sums_are_longs(spark):
    df = spark.createDataFrame([("a", 2 ** 31 - 1), ("a", 1), ("b", 5)], "k string, v int")
    assert sorted(map(tuple, sum_by(df, "k", "v").collect())) == [("a", 2 ** 31), ("b", 5)]


def test_flight_keys_skip_headers_and_broken_lines(spark):
    lines = line_table(spark, ["YEAR,MONTH,DOW,DAY,ARR,DEP,AIRPORTCODE,DEST,CARRIER",
                               "2024,3,5,1,0,0,ABC,DEF,XX", "2024,3"], "f.csv")
    assert [(r.month, r.day_of_week) for r in flight_keys(lines).collect()] == [(3, 5)]


def test_replay_reads_a_topic_from_its_start(spark, tables):
    got = replay_topic(spark, tables, "boot.t", streaming=False, file_glob="message_log.parquet")
    assert got.count() == read_table(spark, tables, "message_log").where(
        F.col("topic") == "boot.t").count()
