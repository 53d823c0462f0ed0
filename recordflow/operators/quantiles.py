"""Exact quantiles per group, without gathering or sorting any group as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, fractions: dict[str, float],
                    width: int = 1024) -> DataFrame:
    """Quantiles of an integer ``value`` per ``group``, one double for each named fraction.

    Of n values in order, the one at place ``fraction * (n - 1)`` counts, interpolated between
    its neighbours.  Equal values are counted first.  Ranges of ``width`` values then say where
    each place lies, and only those ranges are put in order.
    """
    counts = (df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.col(value) / width)))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(group, "_range").agg(F.sum("_n").alias("_rows"))
              .withColumn("_total", F.sum("_rows").over(whole))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    place = lambda f: F.lit(f) * (F.col("_total") - 1)
    places = F.array(*[F.struct(F.lit(f"{name} {side.__name__}").alias("name"),
                                side(place(f)).alias("at"))
                       for name, f in fractions.items() for side in (F.floor, F.ceil)])
    held = lambda start, end: lambda p: (p["at"] >= start) & (p["at"] < end)
    wanted = (ranges.withColumn("_places", F.filter(places, held(
                  F.col("_before"), F.col("_before") + F.col("_rows"))))
              .where(F.size("_places") > 0).drop("_rows"))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_range").orderBy(value))
    found = (counts.join(wanted, [group, "_range"]).withColumn("_end", end)
             .select(group, value, "_total", F.explode(F.filter("_places", held(
                 F.col("_end") - F.col("_n"), F.col("_end")))).alias("_place")))
    at = lambda name, side: F.max(F.when(F.col("_place.name") == f"{name} {side}", F.col(value)))
    ends = found.groupBy(group).agg(F.max("_total").alias("_total"), *[
        at(name, side).alias(f"_{name}_{side}") for name in fractions for side in ("floor", "ceil")])
    between = lambda name, f: F.col(f"_{name}_floor") + (place(f) - F.floor(place(f))) * (
        F.col(f"_{name}_ceil") - F.col(f"_{name}_floor"))
    return ends.select(group, *[between(n, f).cast("double").alias(n)
                                for n, f in fractions.items()])
