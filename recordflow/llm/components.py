"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: node, root.

    ``links`` has two columns of node values.  Alternates two star steps until nothing
    changes: every node points its larger neighbours at the smallest node it knows, then
    does the same with its smaller ones.  Each step only groups and joins links, so a hub
    is never gathered in one place, and each is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(spark, links.where(a != b)
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                  "links")
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = saved(spark, large, "large_star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct())
        edges = saved(spark, small, "small_star")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
