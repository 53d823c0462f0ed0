"""Hospital billing jobs over whitespace-separated bill lines.

A line holds zero or more bills of seven tokens: date, customer name, room, then
doctor, medicine, room and other charges.  A short last bill keeps a missing name
or room as one space and a missing charge as 0.  A line holding any malformed
charge token is quarantined whole.  Sums are longs, so charges near 2^31 add up
without overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.core import where_derived
from recordflow.functions.dates import calendar_date
from recordflow.functions.formats import bill_key
from recordflow.functions.numbers import int32_or_null
from recordflow.functions.text import whitespace_tokens
from recordflow.operators.quantiles import exact_quantiles
from recordflow.sources.tables import distinct_copies

BILL_TOKENS = 7
TEXT_FIELDS = ("bill_date", "cust_name", "room_no")
CHARGE_FIELDS = ("doctor_bill", "medicine_bill", "room_bill", "other_allowances")
MISSING_TEXT = " "


def _bill_line_fields(line):
    tokens = whitespace_tokens(line)
    charges = F.filter(tokens, lambda t, i: i % BILL_TOKENS >= len(TEXT_FIELDS))
    bad = F.filter(charges, lambda t: int32_or_null(t).isNull())
    return F.struct(tokens.alias("tokens"), F.get(bad, 0).alias("bad_token"))


def parsed_bill_lines(lines: DataFrame) -> DataFrame:
    """Lines with one struct ``_p``: their tokens and the first malformed charge token."""
    return lines.select("file_name", "byte_offset", "line",
                        _bill_line_fields(F.col("line")).alias("_p"))


def bill_line_errors(lines: DataFrame) -> DataFrame:
    """Lines holding a malformed charge, with the first such token as written."""
    bad = where_derived(parsed_bill_lines(lines), "_p", F.col("_p.bad_token").isNotNull(),
                        ["file_name", "byte_offset", "line"])
    return distinct_copies(bad.drop("tokens"), "line", "bad_token")


def parse_bills(lines: DataFrame) -> DataFrame:
    """One typed row per bill: file_name, byte_offset, bill_no and the seven fields.

    Copies of a line are dropped before tokenizing; the exchange also spreads the
    tokenizing over the cluster.
    """
    return bills_of(parsed_bill_lines(distinct_copies(lines, "line")))


def bills_of(parsed: DataFrame) -> DataFrame:
    """Bills of the lines of ``parsed_bill_lines`` that hold no malformed charge."""
    good = where_derived(parsed, "_p", F.col("_p.bad_token").isNull()
                         & (F.size("_p.tokens") > 0), ["file_name", "byte_offset"])
    n_bills = F.ceil(F.size("tokens") / BILL_TOKENS).cast("int")
    bills = good.select("file_name", "byte_offset", "tokens",
                        F.explode(F.sequence(F.lit(0), n_bills - 1)).alias("bill_no"))
    t = F.col("tokens")
    base = F.col("bill_no") * BILL_TOKENS
    cols = [F.coalesce(F.get(t, base + k), F.lit(MISSING_TEXT)).alias(name)
            for k, name in enumerate(TEXT_FIELDS)]
    cols += [F.coalesce(F.get(t, base + len(TEXT_FIELDS) + k).try_cast("int"), F.lit(0))
             .alias(name) for k, name in enumerate(CHARGE_FIELDS)]
    return bills.select("file_name", "byte_offset", "bill_no", *cols)


# Columns of the validated bill-line layer.
VALIDATED_BILL_LINES_SCHEMA = ("file_name string, byte_offset long, line string, "
                               "bad_token string, tokens array<string>, valid boolean")


def validated_bill_lines(lines: DataFrame) -> DataFrame:
    """Every bill line once, tokenized: tokens when its charges are well formed, the
    line and its first malformed charge when not.

    Written once, it is both the tokenized input of the totals
    and the quarantine, from one pass over the raw lines.
    """
    parsed = parsed_bill_lines(distinct_copies(lines, "line"))
    ok = F.col("_p.bad_token").isNull()
    return parsed.select("file_name", "byte_offset", F.when(~ok, F.col("line")).alias("line"),
                         F.col("_p.bad_token").alias("bad_token"),
                         F.when(ok, F.col("_p.tokens")).alias("tokens"), ok.alias("valid"))


def bills_of_tokens(tokenized: DataFrame) -> DataFrame:
    """Bills of valid lines of ``validated_bill_lines`` (columns file_name, byte_offset, tokens)."""
    return bills_of(tokenized.select(
        "file_name", "byte_offset",
        F.struct(F.col("tokens").alias("tokens"),
                 F.lit(None).cast("string").alias("bad_token")).alias("_p")))


def bill_total(bills: DataFrame) -> DataFrame:
    """Adds ``bill_total``: the four charges added as longs (allowances are added)."""
    total = sum((F.col(c).cast("long") for c in CHARGE_FIELDS), F.lit(0).cast("long"))
    return bills.withColumn("bill_total", total)


def billing_totals(bills: DataFrame) -> DataFrame:
    """Sum of bill totals per (cust_name, room_no) over all dates."""
    return bill_total(bills).groupBy("cust_name", "room_no").agg(
        F.sum("bill_total").alias("total_bill"))


def totals_by_date(bills: DataFrame) -> DataFrame:
    """Bill count and total per bill date token (compared as text)."""
    return bill_total(bills).groupBy("bill_date").agg(
        F.count(F.lit(1)).alias("n_bills"), F.sum("bill_total").alias("total_bill"))


def totals_by_customer(bills: DataFrame) -> DataFrame:
    """Rooms, bills and total per customer name.

    Rooms are counted from a (customer, room) pre-aggregate instead of a distinct
    count, which would duplicate every row through an Expand.
    """
    per_room = bill_total(bills).groupBy("cust_name", "room_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bill_total").alias("t"))
    return per_room.groupBy("cust_name").agg(
        F.count(F.lit(1)).alias("n_rooms"), F.sum("n").alias("n_bills"),
        F.sum("t").alias("total_bill"))


def billing_episodes(bills: DataFrame, gap: int = 7) -> DataFrame:
    """Each customer's bills grouped into episodes of care, with their length and cost.

    A bill dated more than ``gap`` days after the customer's previous one begins a new
    episode.  Bills without a calendar date or a customer name are left out.  Bills are first
    added up per customer and day, so the window over a customer, however frequent, has at
    most one row for each day.
    """
    dated = bill_total(bills).select("cust_name", calendar_date(F.col("bill_date")).alias("day"),
                                     "bill_total")
    days = (dated.where(F.col("day").isNotNull() & (F.col("cust_name") != MISSING_TEXT))
            .groupBy("cust_name", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("bill_total").alias("total")))
    order = Window.partitionBy("cust_name").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > gap, F.lit(True))
    numbered = days.withColumn("_begins", begins.cast("int")).withColumn(
        "_episode", F.sum("_begins").over(order))
    return numbered.groupBy("cust_name", "_episode").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.sum("n").alias("n_bills"), F.sum("total").alias("total_bill")).drop("_episode")


def outlying_bills(totals: DataFrame, reach: float = 1.5) -> DataFrame:
    """Bills far outside what is usual for their room, with the room's exact quartiles.

    A total is unusual where it lies more than ``reach`` times the distance of the quartiles
    beyond them.  ``totals`` are bills with their ``total_bill``, as a written table.
    """
    usual = exact_quantiles(totals, "room_no", "total_bill", {"q1": 0.25, "q3": 0.75})
    margin = reach * (F.col("q3") - F.col("q1"))
    total = F.col("total_bill")
    return (totals.join(usual, "room_no")
            .where((total < F.col("q1") - margin) | (total > F.col("q3") + margin))
            .select("file_name", "byte_offset", "bill_no", "room_no", "total_bill", "q1", "q3"))


def billing_report_lines(totals: DataFrame) -> DataFrame:
    """'name room<TAB>total' per totals row, with the key text used for ordering."""
    key = bill_key(F.col("cust_name"), F.col("room_no"))
    return totals.select(key.alias("key_text"), F.concat(
        key, F.lit("\t"), F.col("total_bill").cast("string")).alias("report_line"))
