"""Aggregation, dimension-join and union helpers.

Aggregations rely on Spark's partial (map-side) aggregate: a hot key is reduced to
one row per task before the shuffle, so a key holding a third of the rows does not
land whole on one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, value: Column | str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key, as long so that 32-bit inputs cannot overflow."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v.cast("long")).alias(name))


def grand_total(df: DataFrame, value: Column | str, name: str = "total") -> DataFrame:
    """Exactly one row holding the sum of ``value`` as long, 0 for no rows."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(F.coalesce(F.sum(v.cast("long")), F.lit(0).cast("long")).alias(name))


def having_positive(df: DataFrame, column: str) -> DataFrame:
    """Groups whose aggregated ``column`` is above zero (a HAVING after the aggregate)."""
    return df.where(F.col(column) > 0)


def collapse_dimension(dim: DataFrame, on: str, fields: list[str],
                       name: str = "entries") -> DataFrame:
    """One row per ``on`` value with all its dimension rows as a sorted array of structs.

    Several dimension rows for one key then join as one row, so a fact join never
    multiplies the facts.  Equal entries from different rows are all kept.
    """
    return dim.groupBy(on).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def attach_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                     hint: str | None = None) -> DataFrame:
    """Equi-join of facts to a dimension; facts without a match survive a left join.

    Aggregate facts before calling this: Catalyst does not push an aggregate below a
    join.  ``hint`` ('broadcast', 'merge', 'shuffle_hash') is only for a dimension
    whose size is known; otherwise AQE picks the strategy from run-time sizes.
    """
    if hint:
        dim = dim.hint(hint)
    return facts.join(dim, on, how)


def tagged_union(parts: dict[int, DataFrame], tag: str = "record_type") -> DataFrame:
    """UNION ALL of unlike records, each tagged; missing columns become null."""
    tagged = [df.withColumn(tag, F.lit(t).cast("int")) for t, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
