"""Restated revenue, margins and subtotals on lines with odd dates, costs and corrections."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from recordflow.functions.numbers import rounded_amount
from recordflow.plans.revenue import cube, margins, restatements, times
from tests.lines import line_table


def sale(order="A", qty=1, product=1, total="1.000000", offer="o", day="2024-01-02"):
    return f"{order}\td\tt\t{qty}\t{product}\t{offer}\tp\tq\t{total}\tg\t{day} 00:00:00.000"


def landed(spark, day, lines, copies=()):
    return line_table(spark, lines, f"in/{day}/a.tsv", copies)


def test_late_lines_restate_a_date(spark):
    lines = (landed(spark, "2024-01-02", [sale(total="0.1"), sale(total="0.2"), sale(day="n/a")],
                    copies=[0])
             .union(landed(spark, "2024-02-30", [sale()]))
             .union(landed(spark, "2024-01-05", [sale(total="-0.300000"), sale(total="1e30")])))
    got = [tuple(r) for r in restatements(lines).orderBy("landed_on").collect()]
    sold, first, late = date(2024, 1, 2), date(2024, 1, 2), date(2024, 1, 5)
    assert got == [(sold, first, 0.3, 0.3, 1e30), (sold, late, 1e30, 1e30, 1e30)]


@pytest.mark.parametrize("text", ["0", "-0.5", "+12.50", "007.0001", "9999999999999.999999", "3"])
@pytest.mark.parametrize("number", [0, 1, -7, 2 ** 62])
def test_times_is_exact(spark, text, number):
    row = spark.range(1).select(times(F.lit(number), F.lit(text)).alias("p")).select(
        "p", rounded_amount(F.col("p")).alias("near")).first()
    want = Fraction(text) * number
    assert Fraction(row.p.whole) + Fraction(row.p.part) == want
    assert row.near == float(want)


def test_margins_use_the_last_usable_cost(spark):
    sales = line_table(spark, [sale(qty=3, total="10.1"), sale(qty=-1, total="-0.1"),
                               sale(product=2, total="5"), sale(product=3)])
    catalog = line_table(spark, ["1\tn\tx\tred\t1.5", "1\tn\tx\tred\t9", "2\tn\tx\tred\t.5",
                                 "3\tn\tx\tred\t0.00000000000000000000000000001"], "a")
    fixes = line_table(spark, ["1\tn\tx\tred\t2.05", "1\tn\tx\tred\tn/a", "x\tn\tx\tred\t7"], "b")
    got = {r.product_id: tuple(r)[1:] for r in margins(sales, catalog.union(fixes)).collect()}
    assert got == {1: (2, 10.0, 2.05, 5.9), 2: (1, 5.0, None, None), 3: (1, 1.0, 1e-29, 1.0)}


def test_orders_count_once_in_each_subtotal(spark):
    sales = line_table(spark, [
        sale("A", product=1), sale("A", product=2), sale("A", product=2, offer="p"),
        sale("B", product=2, day="2024-02-01"), sale("", product=9, qty=-4)], copies=[1])
    catalog = line_table(spark, ["1\tn\tx\tred", "2\tn\tx\tred", "2\tn\tx\tblue"])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube(sales, catalog).collect()}
    assert got[None, None, None] == (2, 0, 5.0)
    assert got["2024-01", None, None] == (1, -1, 4.0)
    assert got[None, "blue", None] == (2, 3, 3.0)
    assert got["2024-01", "", "o"] == (0, -4, 1.0)
    assert len(got) == 24


def test_subtotals_of_no_sales_and_of_very_large_amounts(spark):
    catalog = line_table(spark, ["1\tn\tx\tred"])
    assert cube(line_table(spark, [sale(day="n/a")]), catalog).count() == 0
    sales = line_table(spark, [sale(total="0.1"), sale(total="0.2"), sale("", total="-0.3"),
                               sale("B", offer="p", total="1e40")])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube(sales, catalog).collect()}
    assert got[None, None, "o"] == (1, 3, 0.0)
    assert got[None, None, None] == (2, 4, 1e40)


def test_orders_are_not_repeated_for_each_subtotal(spark):
    plan = cube(line_table(spark, [sale()]), line_table(spark, ["1\tn\tx\tred"]))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in text.split("\n") if "Expand" in line]
    assert expanded and not any("order_id" in line for line in expanded)
