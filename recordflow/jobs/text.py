"""Runnable text jobs over a folder holding the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import text as plan
from recordflow.session import materialize, new_output_dir
from recordflow.sinks.files import read_text_indexed, write_lines, write_sorted_single_file
from recordflow.sources.lines import read_line_table
from recordflow.sources.tables import read_table

TEXT = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT)


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct whole line."""
    return plan.line_frequency(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word, case and punctuation kept."""
    return plan.word_count(_lines(spark, tables_dir))


def total_line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of line lengths in UTF-16 code units."""
    return plan.total_line_length(_lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per file."""
    return plan.word_count_by_file(_lines(spark, tables_dir))


def line_length_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and total UTF-16 length per file."""
    return plan.line_length_by_file(_lines(spark, tables_dir))


def repeated_lines_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line values present in two or more files."""
    return plan.repeated_lines_across_files(_lines(spark, tables_dir))


def approx_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct lines (1% standard error)."""
    return plan.approx_distinct_lines(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (1% standard error)."""
    return plan.approx_distinct_words(_lines(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that are at least one in a thousand word occurrences."""
    return plan.heavy_hitter_words(_lines(spark, tables_dir))


def line_frequency_report_text(spark: SparkSession, tables_dir: str, out: str | None = None
                               ) -> DataFrame:
    """Line frequencies as one text file sorted by line bytes, read back with line numbers."""
    out = out or new_output_dir(spark, "line_frequency_report")
    freq = plan.line_frequency(_lines(spark, tables_dir))
    report = freq.select("line", F.concat(F.col("line"), F.lit("\t"),
                                          F.col("count").cast("string")).alias("report_line"))
    write_sorted_single_file(report, out, "report_line", [F.col("line")])
    back = read_text_indexed(spark, out)
    # The count follows the last tab; everything before it is the line, tabs included.
    count_text = F.substring_index("value", "\t", -1)
    line = F.substring("value", F.lit(1), F.length("value") - F.length(count_text) - 1)
    return back.select(line.alias("line"), F.col("value").alias("report_line"),
                       F.col("line_no").alias("position"))


def word_count_tuples_text(spark: SparkSession, tables_dir: str, out: str | None = None
                           ) -> DataFrame:
    """'(word,count)' lines written to a new folder; returns the lines per word."""
    out = out or new_output_dir(spark, "word_count_tuples")
    tuples = materialize(spark, plan.word_tuples(plan.word_count(_lines(spark, tables_dir))))
    write_lines(tuples, out, "report_line")
    return tuples


def load_text_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """A folder of text files as a table of lines with their file and byte offset.

    The table has the form that the other text jobs read.
    """
    out = out or new_output_dir(spark, "text_lines")
    read_line_table(spark, path).write.parquet(out)
    return spark.read.parquet(out)


def key_words_by_file(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The ten words that best tell each text file apart from the others."""
    out = out or new_output_dir(spark, "words_by_file")
    lines = _lines(spark, tables_dir)
    plan.word_count_by_file(lines).write.parquet(out)
    n_files = lines.select("file_name").distinct().agg(F.count(F.lit(1))).scalar()
    return plan.key_words(spark.read.parquet(out), n_files)


def word_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """An index of all text files by word, written in the order of the words.

    Each file of the index holds a range of words and says which, so ``lines_with_word`` reads
    only the part that can hold a word.
    """
    out = out or new_output_dir(spark, "word_index")
    (plan.word_index(_lines(spark, tables_dir)).repartitionByRange("word", "file_name")
     .sortWithinPartitions("word", "file_name").write.parquet(out))
    return spark.read.parquet(out)


def lines_with_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """File and offset of each line that holds a word, looked up in a written index."""
    found = spark.read.parquet(index).where(F.col("word") == word)
    return found.select("file_name", F.explode("line_offsets").alias("byte_offset"))
