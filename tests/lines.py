"""Builds small line tables for tests."""

from __future__ import annotations


def line_table(spark, lines, file_name="f.txt", copies=()):
    """A line table of ``lines`` in one file; ``copies`` repeats rows by index."""
    rows, offset = [], 0
    for text in lines:
        rows.append((file_name, offset, text))
        offset += len(text.encode("utf-8")) + 1
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
