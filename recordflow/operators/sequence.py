"""Order-dependent analytics over long ordered groups, split so no task holds a whole group.

A topic partition is an ordered log that may hold a large share of all messages.
A window over the whole partition would put it in one task, so these operators cut
each group into chunks of the ordering key, work inside chunks, and carry what a
chunk needs from earlier chunks through a small table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunk(order: str, chunk_size: int):
    return F.floor(F.col(order) / F.lit(chunk_size)).cast("long")


def prior_max(df: DataFrame, group: list[str], order: str, value: str, out: str = "prior_max",
              chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: the largest ``value`` among rows of the group with a smaller ``order``.

    Null for the first row of a group.
    """
    c = "_chunk"
    rows = df.withColumn(c, _chunk(order, chunk_size))
    inside = Window.partitionBy(*group, c).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value).over(inside))
    chunks = rows.groupBy(*group, c).agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(*group).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.max("_cmax").over(earlier)).drop("_cmax")
    return (rows.join(chunks, [*group, c])
            .withColumn(out, F.greatest("_inside", "_before"))
            .drop(c, "_inside", "_before"))


def running_sum(df: DataFrame, group: list[str], order: str, value: str,
                out: str = "running_sum", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the group up to this row's ``order``.

    Rows with an equal ``order`` share one sum.
    """
    c = "_chunk"
    rows = df.withColumn(c, _chunk(order, chunk_size))
    rows = rows.withColumn("_inside", F.sum(value).over(
        Window.partitionBy(*group, c).orderBy(order)))
    earlier = Window.partitionBy(*group).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*group, c).agg(F.sum(value).alias("_csum")).withColumn(
        "_before", F.coalesce(F.sum("_csum").over(earlier), F.lit(0))).drop("_csum")
    return (rows.join(chunks, [*group, c]).withColumn(out, F.col("_before") + F.col("_inside"))
            .drop(c, "_inside", "_before"))


def preceding_row(df: DataFrame, group: list[str], order: str, columns: list[str],
                  prefix: str = "prev_", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``prev_<col>`` for ``order`` and ``columns``: the values of the row with the
    next smaller ``order`` in the group (null for the first row).

    Inside a chunk this is a ``lag``.  The first row of a chunk takes the last row of
    the previous non-empty chunk, found in the same window pass (its ``lead`` is
    null) and carried by a table of one row per chunk.
    """
    c = "_chunk"
    fields = [order, *columns]
    rows = df.withColumn(c, _chunk(order, chunk_size))
    inside = Window.partitionBy(*group, c).orderBy(order)
    for f in fields:
        rows = rows.withColumn(f"_in_{f}", F.lag(f).over(inside))
    rows = rows.withColumn("_next", F.lead(order).over(inside))
    last = rows.where(F.col("_next").isNull()).select(
        *group, c, F.struct(*fields).alias("_last"))
    earlier = Window.partitionBy(*group).orderBy(c)
    last = last.withColumn("_carry", F.lag("_last").over(earlier)).drop("_last")
    first_in_chunk = F.col(f"_in_{order}").isNull()
    out = rows.join(last, [*group, c])
    for f in fields:
        out = out.withColumn(f"{prefix}{f}", F.when(first_in_chunk, F.col("_carry")[f])
                             .otherwise(F.col(f"_in_{f}")))
    return out.drop(c, "_carry", "_next", *[f"_in_{f}" for f in fields])
