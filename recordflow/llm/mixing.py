"""Interleaving documents so that each source keeps its target weight throughout.

Every source is cut into blocks of equal size, and one block is placed in each slot of the
mix.  Block k of a source with weight w may not come before slot k*w^-1, rounded down, and
must be done by slot (k+1)*w^-1, rounded up.  Taking, in each slot, the released block with the
earliest deadline meets all deadlines, so after any slot every source is less than one block
away from its exact weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.core import bind
from recordflow.llm.common import saved

# Rows of a source that are numbered together by one task.
PART_ROWS = 2_000
# A table is cut into about this many blocks, which are scheduled one after the other.
BLOCKS, LEAST_ROWS = 20_000, 20
# Slots whose order is written down together.
STRETCH = 200
# Slots and sources that are sent to the documents at once; more are shuffled.
SENT = 1_000_000


def tempered(rows: Column) -> Column:
    """A target weight that grows with the square root of a source's size."""
    return F.sqrt(rows)


def schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block of ``sources`` (source, weight, blocks): source, block, slot.

    Weights count in proportion to their sum.  Once a source has no blocks left, the others
    follow by their deadlines, which keeps their proportions.  Each slot depends on all before
    it, so slots are worked out in one row; their number is set by ``blocks``.
    """
    one = (sources.where("blocks > 0")
           .agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("all"),
                F.sum("weight").alias("total"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("slots"))
           .where("slots > 0")
           .select("slots", F.col("all.source").alias("names"), F.transform(
               "all", lambda s: F.struct((s["weight"] / F.col("total")).alias("weight"),
                                         s["blocks"].alias("blocks"))).alias("sources")))
    choice = "array<struct<i:int,block:bigint>>"

    def place(state: Column, slot: Column) -> Column:
        def waiting(done: Column, i: Column) -> Column:
            source = F.get("sources", i)
            return F.when(done < source["blocks"], F.struct(
                (done >= source["weight"] * (slot + 1)).alias("early"),
                ((done + 1) / source["weight"]).alias("deadline"), i.alias("i"),
                done.alias("block")))

        return bind(F.array_min(F.transform(state["done"], waiting)), lambda p: F.struct(
            F.transform(state["done"], lambda n, i: n + (i == p["i"]).cast("bigint")).alias("done"),
            F.array_append(state["order"], F.struct(p["i"].alias("i"), p["block"].alias("block")))
            .alias("order")))

    def stretch(state: Column, number: Column) -> Column:
        first = number * STRETCH
        last = F.least(first + STRETCH, F.col("slots")) - 1
        start = F.struct(state["done"].alias("done"), F.array().cast(choice).alias("order"))
        return bind(F.aggregate(F.sequence(first, last), start, place), lambda s: F.struct(
            s["done"].alias("done"), F.array_append(state["orders"], s["order"]).alias("orders")))

    start = F.struct(F.transform("sources", lambda s: F.lit(0).cast("bigint")).alias("done"),
                     F.array().cast(f"array<{choice}>").alias("orders"))
    numbers = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / STRETCH))
    orders = F.aggregate(numbers, start, stretch, lambda s: s["orders"])
    return (one.select("names", F.posexplode(orders).alias("_n", "order"))
            .select("names", "_n", F.posexplode("order").alias("_at", "_pick"))
            .select(F.get("names", F.col("_pick.i")).alias("source"), "_pick.block",
                    (F.col("_n").cast("bigint") * STRETCH + F.col("_at")).alias("slot")))


def mix(docs: DataFrame, source: str = "source", doc_id: str = "doc_id",
        weight: Callable[[Column], Column] = tempered, block_rows: int | None = None,
        into: str = "mix") -> DataFrame:
    """``docs`` with ``into``: the block, slot and place of each row in the mix.

    Reading rows by slot, then place, gives the mix; all rows are kept.  ``weight`` turns a
    source's row count into its target weight (or ignores the count, as in
    ``lambda n: F.when(F.col("source") == "web", 0.7).otherwise(0.1)``).  ``balanced`` is true
    for slots before the first source runs out; weights hold exactly up to there.  Blocks have
    ``block_rows`` rows, by default a 20,000th of the table, at least 20.  Within a source, rows
    come in the order of a hash of their id.  Null sources count as one source with an empty
    name.  Repeated rows all stay, and an empty table stays empty.  An input column named
    ``into`` is replaced.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    counts = saved(spark, docs.groupBy(name.alias("source")).agg(F.count("*").alias("rows")),
                   "source_sizes")
    rows, n_sources = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
    block_rows = block_rows or max(LEAST_ROWS, math.ceil(rows / BLOCKS))
    slots = saved(spark, schedule(counts.select(
        "source", weight(F.col("rows")).cast("double").alias("weight"),
        F.ceil(F.col("rows") / block_rows).alias("blocks"))), "mix_slots")
    near = F.broadcast if rows / block_rows + n_sources <= SENT else lambda df: df
    # The slot in which the first source places its last block.
    end = slots.groupBy("source").agg(F.max("slot").alias("slot")).agg(F.min("slot")).first()[0]
    # Large sources are numbered in parts: a part's rows, after all rows of earlier parts.
    order = F.xxhash64(F.col(doc_id))
    part = F.pmod(order, F.ceil(F.col("__rows") / PART_ROWS))
    sizes = near(counts.select(F.col("source").alias("__source"), F.col("rows").alias("__rows")))
    parted = docs.join(sizes, name == F.col("__source")).withColumn("__part", part)
    before = Window.partitionBy("__source").orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (parted.groupBy("__source", "__part").agg(F.count("*").alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
              .drop("__n"))
    place = Window.partitionBy("__source", "__part").orderBy(order, doc_id)
    numbered = (parted.withColumn("__place", F.row_number().over(place) - 1)
                .join(starts, ["__source", "__part"])
                .withColumn("__place", F.col("__place") + F.col("__before"))
                .withColumn("__block", F.floor(F.col("__place") / block_rows)))
    placed = near(slots.select(F.col("source").alias("__name"), F.col("block").alias("__b"),
                               F.col("slot").alias("__slot")))
    joined = numbered.join(placed, (F.col("__source") == F.col("__name"))
                           & (F.col("__block") == F.col("__b")))
    mixed = F.struct(F.col("__block").alias("block"), F.col("__slot").alias("slot"),
                     F.col("__place").alias("place"), (F.col("__slot") < (end or 0))
                     .alias("balanced"))
    return joined.select(*[F.col(c) for c in docs.columns if c != into], mixed.alias(into))
