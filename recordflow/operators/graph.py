"""Reachability in directed graphs held as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_output_dir


def fewest_steps(spark: SparkSession, links: DataFrame, group: str, start: str, end: str,
                 steps: str = "steps") -> DataFrame:
    """For each pair of different nodes of a group, the fewest links from one to the other.

    Each round extends the pairs found last by one link and keeps those not reached before, so
    there are as many rounds as links in the longest of all shortest ways.  Every round is
    written to the work folder, from which the next one reads.  Repeated links and links from a
    node to itself change nothing; pairs without a way have no row.
    """
    folder = new_output_dir(spark, "steps")
    columns = [group, start, end]

    def kept(pairs: DataFrame, name: int) -> DataFrame:
        path = f"{folder}/{name}"
        pairs.withColumn(steps, F.lit(name)).write.parquet(path)
        return spark.read.schema(spark.read.parquet(path).schema).parquet(path)

    last = reached = kept(links.where(F.col(start) != F.col(end)).select(*columns).distinct(), 1)
    onward = last.select(group, F.col(start).alias(end), F.col(end).alias("_next"))
    number = 1
    while not last.isEmpty():
        number += 1
        further = (last.join(onward, [group, end]).where(F.col("_next") != F.col(start))
                   .select(group, start, F.col("_next").alias(end)).distinct())
        last = kept(further.join(reached, columns, "left_anti"), number)
        reached = reached.unionByName(last)
    return reached
