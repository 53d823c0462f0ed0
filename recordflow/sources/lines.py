"""Line-oriented inputs: text files and fixed-position delimited records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import new_output_dir


def read_lines(spark: SparkSession, paths, line_sep: str | None = None) -> DataFrame:
    """One row per line of the given files or folders: file_name, line.

    Lines split on LF, CR and CRLF unless ``line_sep`` is given; empty lines are kept.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.text(paths).select(F.col("_metadata.file_path").alias("file_name"),
                                     F.col("value").alias("line"))


def read_line_table(spark: SparkSession, paths) -> DataFrame:
    """Text files as a line table: file_name, byte_offset, line.

    Lines end with LF, CR or CR LF and with nothing else; empty lines are kept, and no line
    follows a file's last terminator.  Files are cut into splits that tasks read side by side.
    Each task notes offsets from the start of its split, which are saved with the lines; the
    sizes of the splits before it then give the offset in the file.  Text between two LFs is
    read by one task, so a file whose lines all end with CR alone isn't cut.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    stretches = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary"))
    # Splits can be cut differently each time files are read, so they are read once.
    saved = new_output_dir(spark, "line_offsets")
    stretches.mapInArrow(_located_lines, "file_name string, file_size long, split long, "
                         "start long, stop long, line binary").write.parquet(saved)
    lines = spark.read.parquet(saved)
    order = Window.partitionBy("file_name").orderBy("split")
    size = F.sum("size").over(Window.partitionBy("file_name"))
    # The reader skips a byte order mark, which is three bytes; a last line may lack its LF.
    mark = F.when((F.col("file_size") - size).isin(2, 3), 3).otherwise(0)
    splits = (lines.groupBy("file_name", "file_size", "split").agg(F.max("stop").alias("size"))
              .select("file_name", "split", mark.alias("mark"),
                      (F.sum("size").over(order) - F.col("size")).alias("before")))
    offset = F.col("before") + F.col("start")
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", F.when(offset > 0, offset + F.col("mark")).otherwise(0).alias("byte_offset"),
        F.col("line").cast("string").alias("line"))


def _located_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the offsets of their first byte and of the line after them in their split.

    Gets the text between LFs, in the order of the files: file, its size, split, text.
    """
    last, position = None, 0
    for batch in batches:
        text = batch.column(3)
        # The CR of a CR LF ends no line of its own.
        crlf = pc.ends_with(text, b"\r")
        parts = pc.split_pattern(pc.if_else(crlf, pc.binary_slice(text, 0, -1), text), b"\r")
        row = pc.list_parent_indices(parts).to_numpy()
        line = parts.flatten()
        ends = np.cumsum(pc.binary_length(line).to_numpy() + 1, dtype=np.int64)
        final = np.append(row[1:] != row[:-1], True)
        ends += np.cumsum(np.where(final, crlf.to_numpy(zero_copy_only=False)[row], False))
        starts = np.append(0, ends[:-1])
        files, splits = batch.column(0).dictionary_encode(), batch.column(2).to_numpy()
        code = files.indices.to_numpy()
        new = np.append(True, (code[1:] != code[:-1]) | (splits[1:] != splits[:-1]))
        first = np.searchsorted(row, np.flatnonzero(new))
        # Offsets count from the first line of their split, which may be in an earlier batch.
        base = starts[first]
        if (batch.column(0)[0].as_py(), splits[0]) == last:
            base[0] -= position
        base = np.repeat(base, np.diff(np.append(first, len(row))))
        last, position = (batch.column(0)[-1].as_py(), splits[-1]), int(ends[-1] - base[-1])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(i).take(pa.array(row)) for i in range(3)],
             pa.array(starts - base), pa.array(ends - base), line],
            names=["file_name", "file_size", "split", "start", "stop", "line"])


def split_fields(line: Column, sep: str, drop_trailing_empty: bool = True) -> Column:
    """Fields of a line split at every ``sep`` (one character), with no quoting.

    With ``drop_trailing_empty`` trailing empty fields are removed, as a line
    ending in separators has no values there.
    """
    if len(sep) != 1:
        raise ValueError("the field separator must be one character")
    if drop_trailing_empty:
        line = F.rtrim(line, F.lit(sep))
    return F.split(line, _quote(sep), -1)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``, null when the line has fewer fields."""
    return F.get(fields, i)


def read_delimited(spark: SparkSession, paths, sep: str, names: dict[str, int],
                   drop_trailing_empty: bool = True) -> DataFrame:
    """Fields picked by position from delimited lines, as strings (file_name kept)."""
    lines = read_lines(spark, paths)
    f = split_fields(F.col("line"), sep, drop_trailing_empty)
    return lines.select("file_name", *[field(f, i).alias(n) for n, i in names.items()])


def read_tsv(spark: SparkSession, paths, fields: dict[str, int]) -> DataFrame:
    """Tab-separated fields by position (no header, no quoting; extra fields ignored)."""
    return read_delimited(spark, paths, "\t", fields)


def read_csv(spark: SparkSession, paths, fields: dict[str, int]) -> DataFrame:
    """Comma-separated fields by position (no header handling, no quoting)."""
    return read_delimited(spark, paths, ",", fields, drop_trailing_empty=False)


def read_inputs(spark: SparkSession, inputs: dict) -> dict[str, DataFrame]:
    """Several inputs of one job, each ``name: (path, parser)`` with its own parser.

    The parser is a ``DataFrame -> DataFrame`` applied to the lines of that path.
    """
    return {name: read_lines(spark, path).transform(parser)
            for name, (path, parser) in inputs.items()}
