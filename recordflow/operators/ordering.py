"""Ordered outputs: mixed-direction sorts, grouped layouts and fixed-bucket layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_mixed(df: DataFrame, keys: list[Column], tie_breakers: list[str] = ()) -> DataFrame:
    """Total sort on several keys, each ascending or descending.

    ``tie_breakers`` (unique source columns) make the order total and let the range
    partitioner split a hot key value over several tasks instead of one.
    """
    return df.orderBy(*keys, *[F.col(c) for c in tie_breakers])


def secondary_sort(df: DataFrame, group: str, order: list[str],
                   partitions: int | None = None, exchange: bool = True) -> DataFrame:
    """Rows of a group together in one partition, ordered by ``order`` inside it.

    With ``exchange=False`` the input is already partitioned by ``group``.
    """
    parted = df
    if exchange:
        parted = (df.repartition(partitions, group) if partitions
                  else df.repartition(group))
    return parted.sortWithinPartitions(group, *order)


def calendar_slot(month: Column, day_of_week: Column) -> Column:
    """Place of (month, day of week) in calendar order: month ascending, day descending.

    The day is clamped to 1..7, giving 84 slots for months 1..12.  The place is a long, as
    months have no range.
    """
    d = F.least(F.greatest(day_of_week, F.lit(1)), F.lit(7))
    return (month.cast("long") - 1) * 7 + (7 - d)


def slot_bucket(slot: Column, files: int, key_range: int = 84) -> Column:
    """Output file of a slot when ``key_range`` slots are spread evenly over ``files``."""
    b = F.floor(slot * files / key_range)
    return F.least(F.greatest(b, F.lit(0)), F.lit(files - 1)).cast("int")


def bucket_layout(df: DataFrame, bucket: str, files: int, order: list[Column]) -> DataFrame:
    """Partition ``b`` holds exactly bucket ``b``, sorted by ``order``.

    Part files are then named in bucket order.  Hash partitioning would merge and
    reorder buckets, so the bucket is used as the partition id directly.
    """
    return df.repartitionById(files, F.col(bucket)).sortWithinPartitions(*order)
