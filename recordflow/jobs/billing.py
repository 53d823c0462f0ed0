"""Runnable billing jobs over a folder holding the ``bill_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import billing as plan
from recordflow.session import new_output_dir
from recordflow.sinks.files import read_text_indexed, write_sorted_single_file
from recordflow.sources.tables import read_table

BILLS = "bill_lines"


def _bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.parse_bills(read_table(spark, tables_dir, BILLS))


def parse_bill_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per bill of seven tokens."""
    return _bills(spark, tables_dir)


def bill_line_errors(spark: SparkSession, tables_dir: str, out: str | None = None
                     ) -> DataFrame:
    """Quarantined bill lines with their first malformed charge, written as a table."""
    out = out or new_output_dir(spark, "bills_quarantine")
    plan.bill_line_errors(read_table(spark, tables_dir, BILLS)).write.parquet(out)
    return spark.read.parquet(out)


def billing_totals(spark: SparkSession, tables_dir: str, out: str | None = None
                   ) -> DataFrame:
    """Totals per customer and room.

    The lines are tokenized once into a validated layer under ``out``; its invalid
    part is the quarantine (line and first malformed charge), its valid part feeds
    the totals.
    """
    out = out or new_output_dir(spark, "billing_totals")
    layer = f"{out}/validated"
    plan.validated_bill_lines(read_table(spark, tables_dir, BILLS)).write.parquet(layer)
    valid = spark.read.schema(plan.VALIDATED_BILL_LINES_SCHEMA).parquet(layer).where(
        F.col("valid"))
    return plan.billing_totals(plan.bills_of_tokens(valid))


def billing_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Bill lines with a malformed charge left by ``billing_totals`` in ``out``."""
    layer = spark.read.schema(plan.VALIDATED_BILL_LINES_SCHEMA).parquet(f"{out}/validated")
    return layer.where(~F.col("valid")).select("file_name", "byte_offset", "line", "bad_token")


def billing_totals_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill count and total per bill date token."""
    return plan.totals_by_date(_bills(spark, tables_dir))


def billing_totals_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms, bills and total per customer name."""
    return plan.totals_by_customer(_bills(spark, tables_dir))


def billing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's bills as episodes of care: at most 7 days from one bill to the next."""
    return plan.billing_episodes(_bills(spark, tables_dir))


def outlying_bills(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bills far outside what is usual for their room: candidates for mistyped charges."""
    out = out or new_output_dir(spark, "bill_totals")
    (plan.bill_total(_bills(spark, tables_dir))
     .select("file_name", "byte_offset", "bill_no", "room_no",
             F.col("bill_total").alias("total_bill")).write.parquet(out))
    return plan.outlying_bills(spark.read.parquet(out))


def billing_report_text(spark: SparkSession, tables_dir: str, out: str | None = None
                        ) -> DataFrame:
    """The billing report as one text file sorted by key bytes, read back with line numbers."""
    out = out or new_output_dir(spark, "billing_report")
    lines = plan.billing_report_lines(plan.billing_totals(_bills(spark, tables_dir)))
    write_sorted_single_file(lines, out, "report_line", [F.col("key_text")])
    back = read_text_indexed(spark, out)
    return back.select(F.col("value").alias("report_line"), F.col("line_no").alias("position"))
