"""File outputs: text reports, ordered layouts, and reading written order back.

Writers use Spark's default save mode, so writing to a folder that already exists
fails instead of mixing runs.  Part files are named in partition order, which is
what makes "read the files in name order" a meaningful ordering guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import materialize


def write_lines(df: DataFrame, path: str, line: Column | str) -> None:
    """One text line per row (the value alone), to a new folder."""
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.alias("value")).write.text(path)


def write_key_value(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """'key<TAB>value' lines to a new folder."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    write_lines(df, path, F.concat(k, F.lit("\t"), v.cast("string")))


def write_tuples(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """'(key,value)' lines to a new folder, in no particular order."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    write_lines(df, path, F.concat(F.lit("("), k, F.lit(","), v.cast("string"), F.lit(")")))


def write_sorted_single_file(df: DataFrame, path: str, line: Column | str,
                             order: list[Column | str]) -> None:
    """All lines in one text file, in ``order``.

    Ranges of the order are sorted by many tasks and saved in the work folder.  One task then
    copies them to the file one after the other, so its memory doesn't depend on their size.
    """
    c = F.col(line) if isinstance(line, str) else line
    ranges = materialize(df.sparkSession, df.orderBy(*order).select(c.alias("value")))
    ranges.coalesce(1).write.text(path)


def write_message_log(df: DataFrame, path: str, line: Column | str = "log_line"):
    """Appends one text line per message to a log folder (batch) or starts doing so (stream).

    For a streaming DataFrame this returns the ``DataStreamWriter``; start it with a
    checkpoint (see ``recordflow.streaming.runner.start``).
    """
    c = F.col(line) if isinstance(line, str) else line
    lines = df.select(c.alias("value"))
    if df.isStreaming:
        return lines.writeStream.format("text").option("path", path).outputMode("append")
    lines.write.mode("append").text(path)
    return None


def sorted_report(df: DataFrame, path: str, line: Column | str, keys: list[Column | str],
                  files: int = 1) -> None:
    """Lines in ``keys`` order over ``files`` text files; file names follow the order.

    Each file is one range of the keys, sorted inside, so reading the files in name
    order gives the whole order.  With one file this is ``write_sorted_single_file``.
    """
    if files == 1:
        write_sorted_single_file(df, path, line, keys)
        return
    c = F.col(line) if isinstance(line, str) else line
    (df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)
     .select(c.alias("value")).write.text(path))


def read_text_indexed(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of the files under ``path`` with their place in their file.

    Returns ``out_file`` (file name), ``line_no`` (0-based line number in that file)
    and ``value``.  Lines split on LF only.  The line number is rebuilt without
    funnelling a file through one task: each split knows its first byte, rows of a
    split are numbered in read order, and the split sizes of a file are summed in
    a table with one row per split.
    """
    rows = (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias("out_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_rid"), "value"))
    blocks = rows.groupBy("out_file", "_block").agg(F.min("_rid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("out_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (rows.join(blocks.select("out_file", "_block", "_first", "_before"),
                      ["out_file", "_block"])
            .select("out_file", (F.col("_before") + F.col("_rid") - F.col("_first"))
                    .alias("line_no"), "value"))


def read_parquet_indexed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of written Parquet files with ``out_file`` and 0-based ``line_no`` in it."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("out_file"),
        F.col("_metadata.row_index").alias("line_no"))


def positions_in_name_order(df: DataFrame, file_col: str = "out_file",
                            row_col: str = "line_no", out: str = "position") -> DataFrame:
    """0-based place of each row when the files are read in name order.

    Only the per-file row counts (one row per written file) are ordered centrally;
    that table's size is bounded by the number of files the writer produced, so it
    is broadcast back to the rows.
    """
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (df.join(F.broadcast(counts.select(file_col, "_before")), file_col)
            .withColumn(out, F.col("_before") + F.col(row_col)).drop("_before"))
