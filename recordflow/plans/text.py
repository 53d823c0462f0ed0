"""Line and word statistics over text lines.

Lines compare exactly (no normalization).  Words split at single spaces only, as
``recordflow.functions.text.split_words`` defines.  Copies of a source line count
once; the de-duplicating exchange is keyed on the line's position, which is
uniform, and hot values (empty lines, boilerplate, common words) are reduced by
the map-side partial aggregate before their own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.formats import tuple_line
from recordflow.functions.text import split_words, utf16_length
from recordflow.operators.relational import count_by, grand_total
from recordflow.operators.sketches import approx_distinct, frequent_items
from recordflow.sources.tables import distinct_copies


def unique_lines(lines: DataFrame) -> DataFrame:
    """file_name, byte_offset, line with copies removed."""
    return distinct_copies(lines, "line")


def words(lines: DataFrame, keep=()) -> DataFrame:
    """One row per word occurrence (column ``word``), plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_words("line")).alias("word"))


def line_frequency(lines: DataFrame) -> DataFrame:
    return count_by(unique_lines(lines), "line")


def word_count(lines: DataFrame) -> DataFrame:
    return count_by(words(unique_lines(lines)), "word")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    return count_by(words(unique_lines(lines), keep=["file_name"]), ["file_name", "word"])


def _lengths(lines: DataFrame) -> DataFrame:
    # The length is derived before de-duplication so only three narrow columns shuffle.
    sized = lines.select("file_name", "byte_offset", utf16_length("line").alias("length"))
    return distinct_copies(sized, "length")


def total_line_length(lines: DataFrame) -> DataFrame:
    """Exactly one row: the sum of line lengths in UTF-16 code units (0 for no lines)."""
    return grand_total(_lengths(lines), "length", name="total_length")


def line_length_by_file(lines: DataFrame) -> DataFrame:
    return _lengths(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("length").alias("total_length"))


def repeated_lines_across_files(lines: DataFrame, min_files: int = 2) -> DataFrame:
    """Line values found in at least ``min_files`` files, with their spread.

    Files per line come from a (line, file) pre-aggregate rather than a distinct
    count, keeping every step a plain partial/final hash aggregate.
    """
    per_file = count_by(unique_lines(lines), ["line", "file_name"], name="n")
    spread = per_file.groupBy("line").agg(F.count(F.lit(1)).alias("n_files"),
                                          F.sum("n").alias("n_lines"))
    return spread.where(F.col("n_files") >= min_files)


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct line values; copies do not change a set."""
    return approx_distinct(lines, "line", "distinct_lines", rsd)


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words; copies do not change a set."""
    return approx_distinct(words(lines), "word", "distinct_words", rsd)


def heavy_hitter_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with their counts.

    The counts come from the partial/final word aggregate, so they are exact, which
    is within any error bound; the total is a scalar subquery over the same counts.
    """
    counts = word_count(lines)
    hot = frequent_items(counts, "count", support)
    return hot.select("word", F.col("count").alias("est_count"))


def word_tuples(counts: DataFrame) -> DataFrame:
    return counts.select("word", tuple_line(F.col("word"), F.col("count")).alias("report_line"))


def key_words(counts: DataFrame, n_files: Column, top: int = 10) -> DataFrame:
    """The ``top`` words that best tell each file apart from the others, by rank.

    ``counts`` are the words of each file with their ``count``, as a written table, and
    ``n_files`` is the number of files.  A word scores high where it is frequent in a file and
    found in few others; one found in all files tells nothing.  Equal scores are ranked by the
    word's bytes.  Each task keeps only its own best words of a file before they are shuffled.
    """
    named = counts.where(F.col("word") != "")
    spread = count_by(named, "word", name="_files").where(F.col("_files") < n_files)
    rarity = F.log((n_files + 1) / (F.col("_files") + 1))
    scored = named.join(spread, "word").select(
        "file_name", "word", "count", F.round(F.col("count") * rarity, 6).alias("score"))
    order = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("file_name", "rank", "word", "count", "score"))


def word_index(lines: DataFrame) -> DataFrame:
    """Per word and file, the offsets of the lines that hold the word, in ascending order."""
    held = unique_lines(lines).select(
        "file_name", "byte_offset", F.explode(F.array_distinct(split_words("line"))).alias("word"))
    return held.where(F.col("word") != "").groupBy("word", "file_name").agg(
        F.array_sort(F.collect_list("byte_offset")).alias("line_offsets"))
