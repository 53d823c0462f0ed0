"""Which products are bought in the same order, and how strongly they go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.pairs import BLOCK, count_pairs
from recordflow.plans.sales import valid_sale_rows


def baskets(lines: DataFrame) -> DataFrame:
    """The products of each order, once each: order_id, product_id.

    Returns and lines without an order id are no purchases.  Copies of a line add nothing.
    """
    sales = valid_sale_rows(lines, ["order_id", "product_id", "order_qty"])
    return (sales.where((F.col("order_qty") > 0) & (F.col("order_id") != ""))
            .select("order_id", "product_id").distinct())


def bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share an order, with the measures of an association rule.

    ``share_a`` is the part of the orders with product_a that also hold product_b, and
    ``share_b`` the reverse.  ``lift`` compares the shared orders with those expected if the
    products were bought independently: 1 means no connection.  ``items`` is read several
    times, so it should be a written table.
    """
    orders = items.groupBy("order_id").agg(F.lit(1)).agg(F.count(F.lit(1))).scalar()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_orders"))
    of = lambda side: sold.select(F.col("product_id").alias(f"product_{side}"),
                                  F.col("_orders").alias(f"_{side}"))
    pairs = count_pairs(items, "order_id", "product_id", block).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("n_orders"))
    n = F.col("n_orders")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "n_orders", (n / F.col("_a")).alias("share_a"),
        (n / F.col("_b")).alias("share_b"),
        (n.cast("double") * orders / (F.col("_a") * F.col("_b"))).alias("lift"))
