"""Product sales jobs on hand-made catalog and order detail lines."""

from __future__ import annotations

from recordflow.plans import sales
from tests.lines import line_table


def sale(qty, pid, total):
    return f"a\tb\tc\t{qty}\t{pid}\tf\tg\th\t{total}"


CATALOG = ["1\tBolt\tB-1", "2\tNut\tN-2", "3\tGear\tG-3", "3\tCog\tC-3", "4\tPin\tP-4",
           '5\t"Big" rig\tR-5\textra', "6\tCap\tC-6",
           # invalid catalog lines
           "", "ProductID\tName\tProductNumber", "7\tBolt\t", "8\tTwo", " 9\tSpace\tS-9"]
ORDERS = [sale(2, 1, 10.5), sale(3, 1, 24.5), sale(4, 3, 8.0), sale(1, 4, 5.0),
          sale(-1, 4, -5.0), sale(1, 5, 10000000), sale(-2, 6, 7.0), sale(7, 9, 1.25),
          # invalid order detail lines
          "", "SalesOrderID\tDetail\tTrack\tOrderQty\tProductID\tX\tY\tZ\tLineTotal",
          "a\tb\tc\t1\t1\tf\tg\th", sale(" 1", 1, 1.0), sale("1.5", 1, 1.0), sale("", 1, 1.0),
          sale(2147483648, 1, 1.0), sale(1, "n/a", 1.0), sale(1, 1, ""), sale(1, 1, "12,50"),
          sale(1, 1, 2.0) + "\t\t \t", sale(1, 1, 3.0) + "\textra free text"]


def _inputs(spark):
    # the first sale line is read twice: its copy must count once
    return (line_table(spark, ORDERS, "od.tsv", copies=[0]),
            line_table(spark, CATALOG, "cat.tsv", copies=[0]))


def test_summary_and_report_lines(spark):
    od, pl = _inputs(spark)
    totals = sales.sales_totals(sales.valid_sales(od))
    products = sales.parse_products(pl)
    summary = sales.product_sales_summary(totals, sales.catalog_entries(products))
    report = {r.product_id: r.report_line
              for r in sales.sales_report(totals, sales.collapsed_products(products)).collect()}
    assert report == {
        1: "1, Bolt, B-1, 7, 40.0",
        3: "3, Cog, C-3, 3, Gear, G-3, 4, 8.0",
        5: '5, "Big" rig, R-5, 1, 1.0E7',
        9: "7, 1.25",
    }
    rows = {r.product_id: r for r in summary.collect()}
    assert rows[9].product_name is None and rows[9].n_products == 0
    assert (rows[3].product_name, rows[3].product_number, rows[3].n_products) == ("Cog", "C-3", 2)
    assert rows[1].total_qty == 2 + 3 + 1 + 1 and rows[1].total_amount == 40.0


def test_quarantine_reasons(spark):
    od, pl = _inputs(spark)
    reasons = sorted((r.line, r.reason) for r in sales.sale_errors(od).collect())
    assert [r for _, r in reasons].count("too_few_fields") == 3
    # the header has nine fields, so it fails on its quantity
    assert [r for _, r in reasons].count("bad_quantity") == 5
    assert [r for _, r in reasons].count("bad_product_id") == 1
    assert [r for _, r in reasons].count("bad_line_total") == 1
    bad_products = {r.line: r.reason for r in sales.product_errors(pl).collect()}
    assert bad_products == {"": "too_few_fields", "7\tBolt\t": "too_few_fields",
                            "8\tTwo": "too_few_fields", " 9\tSpace\tS-9": "bad_product_id",
                            "ProductID\tName\tProductNumber": "bad_product_id"}
    n_valid = sales.parse_sales(od).count()
    assert n_valid + len(reasons) == len(ORDERS)


def test_side_reports(spark):
    od, pl = _inputs(spark)
    totals = sales.sales_totals(sales.valid_sales(od))
    products = sales.parse_products(pl)
    assert {r.product_id for r in sales.nonpositive_products(totals).collect()} == {4, 6}
    assert [(r.product_id, r.n_lines) for r in sales.unmatched_sales(totals, products)
            .collect()] == [(9, 1)]
    tagged = sales.tagged_records(products, sales.parse_sales(od))
    assert tagged.where("record_type = 0").count() == 7
    assert tagged.where("record_type = 1 and product_name is null").count() == 10


def test_huge_valid_totals_are_not_dropped(spark):
    od = line_table(spark, [sale(1, 1, "1e30"), sale(1, 1, "2.5")])
    row = sales.sales_totals(sales.valid_sales(od)).collect()[0]
    assert row.total_amount == 1e30 + 2.5


def test_summary_job_quarantine_matches_line_errors(spark, tables, out_dir):
    from recordflow.jobs import sales as jobs
    summary = jobs.product_sales_summary(spark, tables, out_dir)
    assert summary.count() == jobs._summary(spark, tables).count()
    quarantine = sorted(map(tuple, jobs.sales_quarantine(spark, out_dir).collect()))
    errors = sorted(map(tuple, jobs.order_detail_line_errors(spark, tables).collect()))
    assert quarantine == errors and quarantine
