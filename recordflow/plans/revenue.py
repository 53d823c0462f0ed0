"""Revenue reports over order detail lines: restatements, margins and subtotals.

Line totals are added exactly and rounded to a double once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.core import bind, where_derived
from recordflow.functions.dates import calendar_date
from recordflow.functions.numbers import exact_sum, rounded_amount
from recordflow.plans.sales import parsed_products, total_amount, valid_sales
from recordflow.session import new_output_dir

AMOUNTS = ("line_total", "line_amount")
COST = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def restatements(lines: DataFrame) -> DataFrame:
    """Revenue of each sale date by the day its lines landed, and as known on that day.

    A file lands in a folder named after the day.  Lines are first added up per sale date and
    landing day, so the running totals go over a few rows for each date, however many sales it
    has.  Sales without both dates are left out.
    """
    folder = F.try_element_at(F.split("file_name", "/"), F.lit(-2))
    dated = valid_sales(lines, ("modified", *AMOUNTS)).select(
        calendar_date(F.substring("modified", 1, 10)).alias("sale_date"),
        calendar_date(folder).alias("landed_on"), *AMOUNTS)
    days = (dated.where("sale_date IS NOT NULL AND landed_on IS NOT NULL")
            .groupBy("sale_date", "landed_on")
            .agg(exact_sum(F.col("line_amount")).alias("_sum"), F.sum("line_total").alias("_near"),
                 F.count(F.when(F.col("line_amount").isNull(), 1)).alias("_wide")))
    date = Window.partitionBy("sale_date")
    spans = {"known": date.orderBy("landed_on"), "final": date}
    parts = {"whole": F.col("_sum.whole"), "part": F.col("_sum.part")}
    summed = days.select("sale_date", "landed_on", F.struct(
        F.col("_sum").alias("sum"), F.col("_near").alias("near"), F.col("_wide").alias("wide"))
        .alias("own"), *[F.struct(
            F.struct(*[F.try_sum(c).over(w).alias(p) for p, c in parts.items()]).alias("sum"),
            F.sum("_near").over(w).alias("near"), F.sum("_wide").over(w).alias("wide")).alias(name)
            for name, w in spans.items()])
    # An amount beyond 38 digits has no exact form: its sums are those of doubles.
    total = lambda s: F.coalesce(F.when(F.col(f"{s}.wide") == 0, rounded_amount(F.col(f"{s}.sum"))),
                                 F.col(f"{s}.near"))
    return summed.select("sale_date", "landed_on", total("own").alias("amount"),
                         total("known").alias("known_amount"), total("final").alias("final_amount"))


def last_catalog_value(lines: DataFrame, name: str, usable: Column | None = None) -> DataFrame:
    """A catalog field per product id, from the last valid line by file name and offset.

    With ``usable`` only lines that meet it count, so others correct nothing.
    """
    valid = F.col("_p.reason").isNull()
    rows = where_derived(parsed_products(lines, [name]), "_p",
                         valid if usable is None else valid & usable, ["file_name", "byte_offset"])
    last = F.max(F.struct("file_name", "byte_offset", name))
    return rows.groupBy("product_id").agg(last[name].alias(name))


def margins(sale_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Gross margin per product sold: its revenue less its net quantity at standard cost.

    The last usable cost of a product holds, so a correction file replaces the catalog.
    Products without one have neither cost nor margin.
    """
    sales = valid_sales(sale_lines, ("product_id", "order_qty", *AMOUNTS))
    amount = F.col("line_amount")
    totals = sales.groupBy("product_id").agg(
        F.sum(F.col("order_qty").cast("long")).alias("total_qty"),
        total_amount(amount, F.col("line_total")).alias("total_amount"),
        F.when(F.count(F.when(amount.isNull(), 1)) == 0, exact_sum(amount)).alias("_sum"))
    costs = last_catalog_value(product_lines, "standard_cost", F.coalesce(
        F.col("_p.standard_cost").rlike(COST), F.lit(False)))
    cost = F.col("standard_cost")
    less = lambda c: rounded_amount(F.struct(
        F.try_subtract("_sum.whole", c["whole"]).alias("whole"),
        F.try_subtract("_sum.part", c["part"]).alias("part")))
    near = F.col("total_amount") - F.col("total_qty") * cost.cast("double")
    return totals.join(costs, "product_id", "left").select(
        "product_id", "total_qty", "total_amount", cost.cast("double").alias("unit_cost"),
        F.coalesce(bind(times(F.col("total_qty"), cost), less), near).alias("margin"))


def times(number: Column, text: Column) -> Column:
    """A long times a decimal text, exactly, as a whole and a fractional decimal.

    Null for texts of more than 19 significant digits or 27 decimals.
    """
    digits = F.ltrim(text, F.lit("+-"))
    decimals = F.when(F.contains(digits, F.lit(".")), F.rtrim(F.substring_index(digits, ".", -1),
                                                              F.lit("0"))).otherwise("")
    scale = F.length(decimals)
    whole = F.concat(F.substring_index(digits, ".", 1), decimals).try_cast("decimal(19,0)")
    product = number.cast("decimal(19,0)") * F.when(text.startswith("-"), -whole).otherwise(whole)

    def placed(p: Column) -> Column:
        written = F.abs(p).cast("string")
        written = F.lpad(written, F.greatest(F.length(written), scale + 1), F.lit("0"))
        sign = F.when(p < 0, "-").otherwise("")
        return F.when((scale <= 27) & p.isNotNull(), F.struct(
            F.concat(sign, F.left(written, F.length(written) - scale)).cast("decimal(38,0)")
            .alias("whole"),
            F.concat(sign, F.lit("0."), F.right(written, scale)).cast("decimal(38,28)")
            .alias("part")))

    return bind(product, placed)


def cube(sale_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Revenue, quantity and orders by every subset of month, product color and offer.

    Columns that a subtotal leaves out are null.  An order counts once in each group it occurs
    in, and once in their subtotal.  Each way of grouping tells its orders apart in tasks of its
    own, so none holds an order eight times over.  Quantities and amounts are added up per
    group before their subtotals, without order ids.
    """
    by = ("month", "color", "offer")
    columns = ("order_id", "product_id", "order_qty", "offer", "modified", *AMOUNTS)
    sales = valid_sales(sale_lines, columns)
    dated = sales.where(calendar_date(F.substring("modified", 1, 10)).isNotNull())
    colors = last_catalog_value(product_lines, "color")
    rows = dated.join(colors, "product_id", "left").select(
        F.substring("modified", 1, 7).alias("month"), F.coalesce("color", F.lit("")).alias("color"),
        "offer", F.nullif("order_id", F.lit("")).alias("order_id"), "order_qty", *AMOUNTS)
    # Written once, as each way of grouping would parse all lines again.
    out = new_output_dir(rows.sparkSession, "dated_sales")
    rows.write.parquet(out)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(out)
    groups = rows.groupBy(*by).agg(
        F.sum(F.col("order_qty").cast("long")).alias("_qty"), F.sum("line_total").alias("_near"),
        exact_sum(F.col("line_amount")).alias("_sum"),
        F.count(F.when(F.col("line_amount").isNull(), 1)).alias("_wide"))
    whole, part = F.col("_sum.whole"), F.col("_sum.part")
    inexact = F.count(F.when((F.col("_wide") > 0) | whole.isNull() | part.isNull(), 1))
    exact = bind(F.struct(F.try_sum(whole).alias("whole"), F.try_sum(part).alias("part")),
                 rounded_amount)
    totals = groups.cube(*by).agg(
        F.grouping_id().alias("_left_out"), F.lit(0).cast("long").alias("n_orders"),
        F.sum("_qty").alias("total_qty"),
        F.coalesce(F.when(inexact == 0, exact), F.sum("_near")).alias("total_amount"))
    orders = rows.where(F.col("order_id").isNotNull())
    for left_out in range(2 ** len(by)):
        # As in grouping_id, the last column has the lowest bit.
        kept = [c for i, c in enumerate(reversed(by)) if not left_out >> i & 1]
        found = orders.select("order_id", *kept).distinct().groupBy(*kept).agg(
            F.count(F.lit(1)).alias("n_orders"))
        totals = totals.unionByName(found.select(
            *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in by],
            F.lit(left_out).cast("long").alias("_left_out"), "n_orders"), allowMissingColumns=True)
    # Without any sales, counting the orders of all together still gives a row.
    return totals.groupBy(*by, "_left_out").agg(
        F.sum("n_orders").alias("n_orders"), F.max("total_qty").alias("total_qty"),
        F.max("total_amount").alias("total_amount")).where("total_qty IS NOT NULL").drop("_left_out")
