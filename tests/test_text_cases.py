"""Text jobs on hand-made lines, including empty, blank and astral-plane text."""

from __future__ import annotations

from recordflow.plans import text
from tests.lines import line_table

LINES = ["a b a", "a b a", " a  B ", "", "   ", "é😀"]


def test_counts_and_lengths(spark):
    lines = line_table(spark, LINES, copies=[0, 5])
    freq = {r.line: r["count"] for r in text.line_frequency(lines).collect()}
    assert freq == {"a b a": 2, " a  B ": 1, "": 1, "   ": 1, "é😀": 1}
    words = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert words == {"a": 5, "b": 2, "B": 1, "": 3, "é😀": 1}
    assert text.total_line_length(lines).collect()[0].total_length == 22
    by_file = text.line_length_by_file(lines).collect()
    assert [(r.n_lines, r.total_length) for r in by_file] == [(6, 22)]


def test_total_length_of_nothing_is_zero(spark):
    lines = line_table(spark, [])
    assert text.total_line_length(lines).collect()[0].total_length == 0


def test_repeated_lines_and_sketches(spark):
    a = line_table(spark, ["same", "x", "same"], "a.txt")
    b = line_table(spark, ["same", "y", ""], "b.txt")
    lines = a.unionByName(b)
    rep = [(r.line, r.n_files, r.n_lines) for r in text.repeated_lines_across_files(lines)
           .collect()]
    assert rep == [("same", 2, 3)]
    assert text.approx_distinct_lines(lines).collect()[0].distinct_lines == 4.0
    hot = {r.word: r.est_count for r in text.heavy_hitter_words(lines, support=0.3).collect()}
    assert hot == {"same": 3}
