"""Runnable product sales jobs over a folder of line tables.

Each function takes a session and the folder holding ``order_detail_lines`` and
``product_lines`` and returns the job's result.  Jobs that must leave files behind
write them under a fresh folder of the session's work folder (see
``recordflow.session``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import baskets, revenue
from recordflow.plans import sales as plan
from recordflow.session import materialize, new_output_dir
from recordflow.sinks.files import read_parquet_indexed, write_lines
from recordflow.sources.tables import read_table

ORDER_DETAIL = "order_detail_lines"
PRODUCTS = "product_lines"


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, ORDER_DETAIL), read_table(spark, tables_dir, PRODUCTS)


def parse_order_detail_lines(spark: SparkSession, tables_dir: str, out: str | None = None
                             ) -> DataFrame:
    """Valid order detail lines as typed sales, written as a table and read back."""
    out = out or new_output_dir(spark, "sales")
    plan.parse_sales(read_table(spark, tables_dir, ORDER_DETAIL)).write.parquet(out)
    return spark.read.parquet(out)


def parse_product_lines(spark: SparkSession, tables_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Valid catalog lines as typed products, written as a table and read back."""
    out = out or new_output_dir(spark, "products")
    plan.parse_products(read_table(spark, tables_dir, PRODUCTS)).write.parquet(out)
    return spark.read.parquet(out)


def order_detail_line_errors(spark: SparkSession, tables_dir: str, out: str | None = None
                             ) -> DataFrame:
    """Quarantined order detail lines with the first failed check, written as a table."""
    out = out or new_output_dir(spark, "sales_quarantine")
    plan.sale_errors(read_table(spark, tables_dir, ORDER_DETAIL)).write.parquet(out)
    return spark.read.parquet(out)


def product_line_errors(spark: SparkSession, tables_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Quarantined catalog lines with the first failed check, written as a table."""
    out = out or new_output_dir(spark, "products_quarantine")
    plan.product_errors(read_table(spark, tables_dir, PRODUCTS)).write.parquet(out)
    return spark.read.parquet(out)


def product_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net quantity and exact revenue per product id, before any filter or join."""
    sales = plan.valid_sales(read_table(spark, tables_dir, ORDER_DETAIL))
    return plan.sales_totals(sales).drop("n_lines")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    od, pl = _inputs(spark, tables_dir)
    totals = plan.sales_totals(plan.valid_sales(od))
    return plan.product_sales_summary(totals, plan.catalog_entries(plan.parse_products(pl)))


def _layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(plan.VALIDATED_SALES_SCHEMA).parquet(path)


def product_sales_summary(spark: SparkSession, tables_dir: str, out: str | None = None
                          ) -> DataFrame:
    """The sales summary: quarantines both inputs, writes the summary table, returns it.

    Order detail lines are parsed once into a validated layer; its invalid rows are the
    quarantine and its valid rows feed the aggregate, so the raw lines are scanned a single
    time.
    """
    out = out or new_output_dir(spark, "product_sales_summary")
    od, pl = _inputs(spark, tables_dir)
    layer = f"{out}/{ORDER_DETAIL}"
    plan.validated_sales(od).write.parquet(layer)
    plan.product_errors(pl).write.parquet(f"{out}/quarantine/{PRODUCTS}")
    sales_rows = _layer(spark, layer).where(F.col("valid"))
    totals = plan.sales_totals(sales_rows)
    summary = plan.product_sales_summary(
        totals, plan.catalog_entries(plan.parse_products(pl)))
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def sales_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined order detail lines left by ``product_sales_summary`` in ``out``."""
    return _layer(spark, f"{out}/{ORDER_DETAIL}").where(~F.col("valid")).select(
        "file_name", "byte_offset", "line", "reason")


def product_sales_report_text(spark: SparkSession, tables_dir: str, out: str | None = None
                              ) -> DataFrame:
    """Report lines of the summary, written as a text folder; returns (product_id, line)."""
    out = out or new_output_dir(spark, "product_sales_report")
    od, pl = _inputs(spark, tables_dir)
    totals = plan.sales_totals(plan.valid_sales(od))
    report = plan.sales_report(totals, plan.collapsed_products(plan.parse_products(pl)))
    # Materialized once in the checkpoint folder: the text folder and the returned
    # rows come from the same computation.
    report = materialize(spark, report)
    write_lines(report, out, "report_line")
    return report


def collapsed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product id with all its (name, number) entries in a sorted list."""
    return plan.collapsed_products(plan.parse_products(read_table(spark, tables_dir, PRODUCTS)))


def unmatched_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals of product ids that no valid catalog line names."""
    od, pl = _inputs(spark, tables_dir)
    totals = plan.sales_totals(plan.valid_sales(od))
    out = plan.unmatched_sales(totals, plan.parse_products(pl))
    return out.select("product_id", "n_lines", "total_qty", "total_amount")


def nonpositive_net_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids whose net quantity is zero or below."""
    totals = plan.sales_totals(plan.valid_sales(read_table(spark, tables_dir, ORDER_DETAIL)))
    return plan.nonpositive_products(totals).drop("n_lines")


def tagged_product_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid catalog rows and sales as one tagged table."""
    od, pl = _inputs(spark, tables_dir)
    return plan.tagged_records(plan.parse_products(pl), plan.parse_sales(od))


def secondary_sort_product_records(spark: SparkSession, tables_dir: str,
                                   out: str | None = None, partitions: int | None = None
                                   ) -> DataFrame:
    """Records grouped by product id per output file, catalog rows before sales.

    Written as one Parquet file per partition; ``part_no`` is the partition the file
    holds and ``position`` the row's place in it, as read back.
    """
    out = out or new_output_dir(spark, "product_records_by_id")
    od, pl = _inputs(spark, tables_dir)
    plan.records_by_product(pl, od, partitions).write.parquet(out)
    back = read_parquet_indexed(spark, out)
    return back.select(
        "file_name", "byte_offset", "product_id", "record_type",
        F.regexp_extract("out_file", r"^part-(\d+)", 1).cast("int").alias("part_no"),
        F.col("line_no").alias("position"))


def products_bought_together(spark: SparkSession, tables_dir: str, out: str | None = None
                             ) -> DataFrame:
    """Pairs of products bought in the same order, with their shares and lift."""
    out = out or new_output_dir(spark, "baskets")
    baskets.baskets(read_table(spark, tables_dir, ORDER_DETAIL)).write.parquet(out)
    return baskets.bought_together(spark.read.parquet(out))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the revenue of each sale date was restated as late order lines landed."""
    return revenue.restatements(read_table(spark, tables_dir, ORDER_DETAIL))


def product_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product's sales brought in, less what the goods sold cost."""
    return revenue.margins(*_inputs(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, quantity and orders by month, color and offer, with all subtotals."""
    return revenue.cube(*_inputs(spark, tables_dir))
