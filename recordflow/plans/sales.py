"""Product sales jobs: tab-separated order detail lines joined to catalog lines.

Flow of the summary: parse and validate both line inputs by field position, count
copies of a line once, aggregate sales per product id (partial aggregate first, so
the hot product is pre-reduced in every task), keep ids with a positive net
quantity, and attach the catalog collapsed to one row per id.  The aggregate runs
before the join because Catalyst does not push aggregates below joins; both join
sides are then already hash-partitioned on product_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.core import where_derived
from recordflow.functions.formats import sales_report_line
from recordflow.functions.numbers import (
    EXACT_AMOUNT, exact_amount, exact_total, int32_or_null, is_decimal_text)
from recordflow.operators.relational import (
    attach_dimension,
    collapse_dimension,
    having_positive,
    tagged_union,
)
from recordflow.sources.lines import field, split_fields
from recordflow.sources.tables import distinct_copies

# Zero-based positions in an order detail line, and the number of fields it needs.
SALE_QTY, SALE_PRODUCT, SALE_TOTAL, SALE_MIN_FIELDS = 3, 4, 8, 9
# Positions of fields that only some jobs need; they are kept as written.
SALE_TEXTS = {"order_id": 0, "offer": 5, "modified": 10}
# Zero-based positions in a catalog line, and the number of fields it needs.
PRODUCT_ID, PRODUCT_NAME, PRODUCT_NUMBER, PRODUCT_MIN_FIELDS = 0, 1, 2, 3
PRODUCT_TEXTS = {"color": 3, "standard_cost": 4}

PRODUCT_RECORD, SALE_RECORD = 0, 1


def _sale_fields(f, texts=()):
    qty = int32_or_null(field(f, SALE_QTY))
    pid = int32_or_null(field(f, SALE_PRODUCT))
    total = field(f, SALE_TOTAL)
    reason = (F.when(F.size(f) < SALE_MIN_FIELDS, "too_few_fields")
              .when(qty.isNull(), "bad_quantity")
              .when(pid.isNull(), "bad_product_id")
              .when(~is_decimal_text(total), "bad_line_total"))
    return F.struct(qty.alias("order_qty"), pid.alias("product_id"),
                    total.alias("_total_text"), reason.alias("reason"),
                    *[field(f, SALE_TEXTS[t]).alias(t) for t in texts])


def parsed_sales(lines: DataFrame, texts=()) -> DataFrame:
    """Order detail lines with one struct ``_p``: parsed fields and the first failed
    check (null when the line is valid).  The split line is shared by all fields
    through common-subexpression elimination.  ``texts`` names fields of SALE_TEXTS to add."""
    return lines.select("file_name", "byte_offset", "line",
                        _sale_fields(split_fields(F.col("line"), "\t"), texts).alias("_p"))


TOTALLED = ("order_qty", "product_id", "line_total", "line_amount")


def valid_sale_rows(lines: DataFrame, columns=TOTALLED) -> DataFrame:
    """Valid sales with copies not yet removed: the line's key and ``columns``.

    Columns are order_qty, product_id, the line total as the nearest double
    (``line_total``) and as an exact amount (``line_amount``), and those of SALE_TEXTS.
    """
    good = where_derived(parsed_sales(lines, [c for c in columns if c in SALE_TEXTS]), "_p",
                         F.col("_p.reason").isNull(), ["file_name", "byte_offset"])
    made = {"line_total": F.col("_total_text").cast("double"),
            "line_amount": exact_amount(F.col("_total_text"))}
    return good.select("file_name", "byte_offset",
                       *[made.get(c, F.col(c)).alias(c) for c in columns])


def valid_sales(lines: DataFrame, columns=TOTALLED) -> DataFrame:
    """Valid sales, copies counted once (see ``valid_sale_rows``)."""
    return distinct_copies(valid_sale_rows(lines, columns), *columns)


# Columns of the validated order detail layer.
VALIDATED_SALES_SCHEMA = (
    "file_name string, byte_offset long, line string, reason string, order_qty int, "
    f"product_id int, line_total double, line_amount {EXACT_AMOUNT}, valid boolean")


def validated_sales(lines: DataFrame) -> DataFrame:
    """Every order detail line once, typed where valid and with its reason where not.

    Columns: file_name, byte_offset, valid, line (kept only for invalid lines),
    reason, order_qty, product_id, line_total, line_amount.  Written once, it is both the typed sales table and the quarantine.
    """
    p = F.col("_p")
    ok = p["reason"].isNull()
    typed = parsed_sales(lines).select(
        "file_name", "byte_offset", ok.alias("valid"),
        F.when(~ok, F.col("line")).alias("line"), p["reason"].alias("reason"),
        p["order_qty"].alias("order_qty"), p["product_id"].alias("product_id"),
        F.when(ok, p["_total_text"].cast("double")).alias("line_total"),
        F.when(ok, exact_amount(p["_total_text"])).alias("line_amount"))
    return distinct_copies(typed, "valid", "line", "reason", "order_qty", "product_id",
                           "line_total", "line_amount")


def parse_sales(lines: DataFrame) -> DataFrame:
    """Typed sales: file_name, byte_offset, order_qty, product_id, line_total."""
    return valid_sales(lines, ("order_qty", "product_id", "line_total"))


def sale_errors(lines: DataFrame) -> DataFrame:
    """Quarantine of order detail lines: the line as written and the first failed check."""
    bad = where_derived(parsed_sales(lines), "_p", F.col("_p.reason").isNotNull(),
                        ["file_name", "byte_offset", "line"])
    return distinct_copies(bad, "line", "reason")


def _product_fields(f, texts=()):
    pid = int32_or_null(field(f, PRODUCT_ID))
    reason = (F.when(F.size(f) < PRODUCT_MIN_FIELDS, "too_few_fields")
              .when(pid.isNull(), "bad_product_id"))
    return F.struct(pid.alias("product_id"), field(f, PRODUCT_NAME).alias("product_name"),
                    field(f, PRODUCT_NUMBER).alias("product_number"), reason.alias("reason"),
                    *[field(f, PRODUCT_TEXTS[t]).alias(t) for t in texts])


def parsed_products(lines: DataFrame, texts=()) -> DataFrame:
    """Catalog lines with one struct ``_p``: parsed fields and the first failed check."""
    return lines.select("file_name", "byte_offset", "line",
                        _product_fields(split_fields(F.col("line"), "\t"), texts).alias("_p"))


def valid_product_rows(lines: DataFrame) -> DataFrame:
    """Valid catalog rows with copies not yet removed."""
    good = where_derived(parsed_products(lines), "_p", F.col("_p.reason").isNull(),
                         ["file_name", "byte_offset"])
    return good.select("file_name", "byte_offset", "product_id", "product_name",
                       "product_number")


def parse_products(lines: DataFrame) -> DataFrame:
    """Typed catalog rows: file_name, byte_offset, product_id, product_name, product_number."""
    return distinct_copies(valid_product_rows(lines), "product_id", "product_name",
                           "product_number")


def product_errors(lines: DataFrame) -> DataFrame:
    """Quarantine of catalog lines: the line as written and the first failed check."""
    bad = where_derived(parsed_products(lines), "_p", F.col("_p.reason").isNotNull(),
                        ["file_name", "byte_offset", "line"])
    return distinct_copies(bad, "line", "reason")


def sales_totals(sales: DataFrame) -> DataFrame:
    """Per product id: net quantity (long), exact revenue rounded to a double, line count.

    Returns (negative quantities) count in both sums.
    """
    return sales.groupBy("product_id").agg(
        F.sum(F.col("order_qty").cast("long")).alias("total_qty"),
        total_amount(F.col("line_amount"), F.col("line_total")).alias("total_amount"),
        F.count(F.lit(1)).alias("n_lines"))


def total_amount(amount: Column, total: Column) -> Column:
    """Exact decimal sum of line amounts, rounded once to a double.

    Totals with an amount beyond 38 digits are added as doubles.
    """
    exact = F.when(F.count(F.when(amount.isNull(), 1)) == 0, exact_total(amount))
    return F.coalesce(exact, F.sum(total))


def collapsed_products(products: DataFrame) -> DataFrame:
    """One row per product id with every (name, number) entry, sorted by name then number."""
    return collapse_dimension(products, "product_id", ["product_name", "product_number"],
                              name="products")


def catalog_entries(products: DataFrame) -> DataFrame:
    """Per product id: the smallest (name, number) entry and the number of catalog lines.

    Lines are first counted per (id, name, number) with a hash aggregate, so the
    smallest entry is chosen among distinct entries only and no id's lines are
    gathered into one list.
    """
    per_entry = products.groupBy("product_id", "product_name", "product_number").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_entry.groupBy("product_id").agg(
        F.min(F.struct("product_name", "product_number")).alias("_first"),
        F.sum("_n").cast("int").alias("n_products"))


def product_sales_summary(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids with a positive net quantity, with the smallest catalog entry attached.

    ``catalog`` is ``catalog_entries`` of the valid products.  Sales of unknown ids
    keep their row with null name and number and n_products 0.
    """
    joined = attach_dimension(having_positive(totals, "total_qty"), catalog, "product_id")
    return joined.select(
        "product_id",
        F.col("_first")["product_name"].alias("product_name"),
        F.col("_first")["product_number"].alias("product_number"),
        F.coalesce("n_products", F.lit(0)).cast("int").alias("n_products"),
        "total_qty", "total_amount")


def unmatched_sales(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Totals of ids that have sales but no valid catalog line.

    Catalog ids are de-duplicated (partial aggregate first) before the anti join, so
    an id with many catalog lines ships one row per task.
    """
    return totals.join(products.select("product_id").distinct(), "product_id", "left_anti")


def nonpositive_products(totals: DataFrame) -> DataFrame:
    """Ids whose net quantity is zero or negative: the groups the summary drops."""
    return totals.where(F.col("total_qty") <= 0)


def sales_report(totals: DataFrame, collapsed: DataFrame) -> DataFrame:
    """The report line per summary row: 'id, name, number, ' per catalog entry, then
    'qty, total' with the total printed as the shortest round-tripping decimal.

    ``collapsed`` is ``collapsed_products``: the report prints every entry of an id.
    """
    rows = attach_dimension(having_positive(totals, "total_qty"), collapsed, "product_id")
    entries = F.transform(F.col("products"), lambda p: F.struct(
        F.col("product_id").alias("product_id"), p["product_name"].alias("product_name"),
        p["product_number"].alias("product_number")))
    return rows.select("product_id", sales_report_line(
        entries, F.col("total_qty"), F.col("total_amount")).alias("report_line"))


def records_by_product(product_lines: DataFrame, sale_lines: DataFrame,
                       partitions: int | None = None) -> DataFrame:
    """Catalog and sale records laid out by product id, catalog records first.

    Every record of an id lands in one partition, contiguous and ordered by record
    type.  Copies share their product id, so they are removed after the product-id
    exchange without another shuffle.
    """
    from recordflow.operators.ordering import secondary_sort
    rows = tagged_union({
        PRODUCT_RECORD: valid_product_rows(product_lines).select(
            "file_name", "byte_offset", "product_id"),
        SALE_RECORD: valid_sale_rows(sale_lines, ["product_id"])})
    parted = (rows.repartition(partitions, "product_id") if partitions
              else rows.repartition("product_id"))
    return secondary_sort(parted.distinct(), "product_id", ["record_type"], partitions=None,
                          exchange=False)


def tagged_records(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalog rows (record_type 0) and sales (record_type 1) in one table."""
    out = tagged_union({PRODUCT_RECORD: products, SALE_RECORD: sales})
    return out.select("file_name", "byte_offset", "record_type", "product_id",
                      "product_name", "product_number", "order_qty", "line_total")
