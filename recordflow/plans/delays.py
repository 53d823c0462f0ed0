"""Expected arrival delays, learned from earlier flights.

A flight mostly arrives as late as it left.  What it makes up or loses on the way is explained
by how late it left, its carrier and its airports, one after the other: each value of a factor
gets the mean of what the factors before it leave unexplained, drawn towards zero where it has
few flights.  A value that was never seen adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Departure delays in minutes that begin a new band.
BANDS = (-10, 0, 15, 60, 180)
FACTORS = ("band", "carrier", "origin", "dest")
# Flights' worth of zeros added to each mean; minutes made up or lost that count at most.
PRIOR, LARGEST = 50, 120


def _factors(flights: DataFrame, *columns: str | Column) -> DataFrame:
    band = sum((F.col("dep_delay") >= b).cast("int") for b in BANDS).cast("string")
    return flights.select(*columns, band.alias("band"), *[
        F.coalesce(c, F.lit("")).alias(c) for c in FACTORS[1:]])


def fit(spark: SparkSession, flights: DataFrame, path: str) -> None:
    """Learns from flights with both delays; the model is one small table for each factor."""
    gained = F.col("arr_delay").cast("double") - F.col("dep_delay")
    rest = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), gained)).alias("rest")
    known = _factors(flights.where("arr_delay IS NOT NULL AND dep_delay IS NOT NULL"), rest)
    for factor in FACTORS:
        known.groupBy(factor).agg((F.sum("rest") / (F.count("rest") + PRIOR)).alias("effect")
                                  ).write.parquet(f"{path}/{factor}")
        known = (known.join(spark.read.parquet(f"{path}/{factor}"), factor)
                 .withColumn("rest", F.col("rest") - F.col("effect")).drop("effect"))


def predict(spark: SparkSession, flights: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``predicted_delay`` of each flight that has departed."""
    rows = _factors(flights.where("dep_delay IS NOT NULL"), *[F.col(c).alias(f"_{c}") for c in keep],
                    F.col("dep_delay").cast("double").alias("predicted_delay"))
    for factor in FACTORS:
        rows = (rows.join(spark.read.parquet(f"{path}/{factor}"), factor, "left")
                .withColumn("predicted_delay", F.col("predicted_delay")
                            + F.coalesce("effect", F.lit(0.0))).drop("effect"))
    return rows.select(*[F.col(f"_{c}").alias(c) for c in keep], "predicted_delay")
