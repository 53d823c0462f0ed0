"""Line readers and text writers on small files the tests write."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from recordflow.sinks.files import (
    read_text_indexed,
    sorted_report,
    write_key_value,
    write_message_log,
    write_tuples,
)
from recordflow.sources.lines import read_csv, read_inputs, read_lines, read_tsv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_readers_pick_fields_by_position(spark, tmp_path):
    _write(tmp_path / "sales.tsv", "a\tb\tc\t2\t7\n\nx\ty\n1\t2\t3\t4\t5\t\t\n")
    _write(tmp_path / "flights.csv", "2024,1,7,,\n2024,2\n")
    tsv = read_tsv(spark, str(tmp_path / "sales.tsv"), {"qty": 3, "pid": 4}).collect()
    assert [(r.qty, r.pid) for r in tsv] == [("2", "7"), (None, None), (None, None), ("4", "5")]
    csv = read_csv(spark, str(tmp_path / "flights.csv"), {"month": 1, "dow": 2, "day": 3})
    assert [(r.month, r.dow, r.day) for r in csv.collect()] == [("1", "7", ""), ("2", None, None)]
    lines = read_lines(spark, str(tmp_path / "sales.tsv")).collect()
    assert len(lines) == 4 and lines[1].line == "" and lines[0].file_name.endswith("sales.tsv")
    inputs = read_inputs(spark, {
        "sales": (str(tmp_path / "sales.tsv"), lambda df: df.where(F.col("line") != "")),
        "flights": (str(tmp_path / "flights.csv"), lambda df: df)})
    assert inputs["sales"].count() == 3 and inputs["flights"].count() == 2


def test_writers(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 2), ("", 1), ("tab\there", 3)], "word string, n long")
    write_tuples(df, str(tmp_path / "tuples"), "word", "n")
    write_key_value(df, str(tmp_path / "kv"), "word", "n")
    write_message_log(df.select(F.col("word").alias("log_line")), str(tmp_path / "log"))
    write_message_log(df.select(F.col("word").alias("log_line")), str(tmp_path / "log"))
    tuples = sorted(r.value for r in read_text_indexed(spark, str(tmp_path / "tuples")).collect())
    assert tuples == ["(,1)", "(a,b,2)", "(tab\there,3)"]
    kv = sorted(r.value for r in read_text_indexed(spark, str(tmp_path / "kv")).collect())
    assert kv == ["\t1", "a,b\t2", "tab\there\t3"]
    assert read_text_indexed(spark, str(tmp_path / "log")).count() == 6


def test_sorted_report_over_several_files(spark, tmp_path):
    df = spark.range(0, 500).select(F.format_string("%04d", (F.col("id") * 7919) % 500)
                                    .alias("key"))
    out = str(tmp_path / "report")
    sorted_report(df, out, "key", ["key"], files=3)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert 1 < len(files) <= 3
    lines = []
    for path in files:
        with open(path, encoding="utf-8") as f:
            lines += f.read().split("\n")[:-1]
    assert lines == sorted(lines) and len(lines) == 500
