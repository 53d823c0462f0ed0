"""Counting pairs of items that occur in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one group that are paired with one another by one task.
BLOCK = 1000


def count_pairs(items: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """For each pair of different items, how many groups hold both: a, b (a < b), n.

    ``items`` names each item of a group once.  A group of more than ``block`` items is cut
    into blocks by a hash of the item, and each pair of blocks is matched on its own, so a huge
    group is spread over many tasks.  Ordinary groups are a single block.  Counts are combined
    in each task before pairs are shuffled.
    """
    large = (items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > block))
    blocks = F.ceil(F.coalesce("_n", F.lit(1)) / block).cast("int")
    placed = items.join(large, group, "left").select(
        group, item, blocks.alias("_blocks"),
        F.pmod(F.xxhash64(item), blocks).cast("int").alias("_own"))
    each = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = placed.select(group, F.col(item).alias("a"), F.col("_own").alias("_i"),
                         each.alias("_j"))
    right = placed.select(group, F.col(item).alias("b"), each.alias("_i"),
                          F.col("_own").alias("_j"))
    return (left.join(right, [group, "_i", "_j"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
