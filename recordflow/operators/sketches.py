"""Bounded-error summaries: distinct-value estimates and frequent items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, value: Column | str, name: str, rsd: float = 0.01
                    ) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct values.

    The sketch depends only on the set of values, so repeated rows need no
    de-duplication first; each task builds a small register array and only those
    are merged.  ``rsd`` is the relative standard deviation (1% by default).
    """
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(F.approx_count_distinct(v, rsd).cast("double").alias(name))


def frequent_items(counts: DataFrame, count: str, support: float, total: Column | None = None
                   ) -> DataFrame:
    """Items whose count is at least ``support`` times the total of all counts.

    ``counts`` is the per-item aggregate; the total is a scalar subquery over it, so
    nothing but one number leaves the cluster.
    """
    if total is None:
        total = counts.agg(F.sum(count)).scalar()
    return counts.where(F.col(count) >= F.lit(support) * total)
