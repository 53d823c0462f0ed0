"""Reading the raw line tables and message logs.

A line table has one row per text line: ``file_name``, ``byte_offset`` and ``line``.
The same (file_name, byte_offset) can appear more than once when a file was read
twice; such rows are copies and must count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.sinks.batches import path_exists
from recordflow.sources.lines import read_line_table

LINE_KEY = ("file_name", "byte_offset")

LINE_SCHEMA = "file_name string, byte_offset long, line string"
ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                   "timestamp timestamp, timestampType int")
ROSTER_SCHEMA = "person_no long, first string, last string, age int"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of tables: Parquet named ``<name>.parquet``, or raw lines.

    A line table can also be a folder ``<name>`` of plain text files.
    """
    path = table_path(tables_dir, name)
    if name.endswith("_lines") and not path_exists(spark, path):
        return read_line_table(spark, path.removesuffix(".parquet"))
    return spark.read.parquet(path)


def distinct_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of ``df`` with copies of a source line counted once.

    Copies share file_name and byte_offset and are equal in every derived value,
    so grouping on the key plus the few ``columns`` a job needs is a plain hash
    aggregate.  Deriving small columns before this step keeps the shuffle narrow,
    and the map-side partial aggregate collapses a hot group of copies before it
    is shuffled.
    """
    keep = list(LINE_KEY) + [c for c in columns if c not in LINE_KEY]
    return df.select(*keep).distinct()
