"""Billing jobs on hand-made bill lines."""

from __future__ import annotations

from recordflow.plans import billing
from tests.lines import line_table

BILLS = ["d1 ann 101 10 20 30 40", "d2 ann 101 1 2 3 4 d2 bob 7 5 5 5 5", "d3\tann  102 9",
         "d4 bob 7 -5 +1", "d5 cy", "d6", "", "   ", "d7 ann 101 1.5", "d8 big 1 2147483647 1"]


def test_totals_defaults_and_overflow(spark):
    lines = line_table(spark, BILLS, copies=[1])
    totals = {(r.cust_name, r.room_no): r.total_bill
              for r in billing.billing_totals(billing.parse_bills(lines)).collect()}
    assert totals == {("ann", "101"): 110, ("bob", "7"): 16, ("ann", "102"): 9,
                      ("cy", " "): 0, (" ", " "): 0, ("big", "1"): 2147483648}
    errors = [(r.line, r.bad_token) for r in billing.bill_line_errors(lines).collect()]
    assert errors == [("d7 ann 101 1.5", "1.5")]


def test_bill_rows_and_report_lines(spark):
    lines = line_table(spark, BILLS)
    bills = billing.parse_bills(lines)
    second = bills.where("byte_offset > 0 and bill_no = 1").collect()
    assert [(b.cust_name, b.doctor_bill) for b in second] == [("bob", 5)]
    report = sorted(r.report_line for r in billing.billing_report_lines(
        billing.billing_totals(bills)).collect())
    assert "   \t0" in report and "ann 101\t110" in report
    by_customer = {r.cust_name: (r.n_rooms, r.n_bills, r.total_bill)
                   for r in billing.totals_by_customer(bills).collect()}
    assert by_customer["ann"] == (2, 3, 119)


def test_episodes_end_after_a_gap_of_more_than_seven_days(spark):
    days = ["2023-12-28 ann 1 1 1 1 1", "2024-01-04 ann 2 1 0 0 0 2024-01-12 ann 1 9 0 0 0",
            "2024-01-12 ann 1 9 0 0 0", "2024-02-30 ann 1 9 0 0 0", "2024-1-13 ann 1 9 0 0 0",
            "2024-01-01 Ann 1 2147483647 2147483647 0 0", "2024-01-01"]
    got = billing.billing_episodes(billing.parse_bills(line_table(spark, days, copies=[0, 1])))
    rows = sorted((r.cust_name, str(r.first_date), str(r.last_date), r.n_bills, r.total_bill)
                  for r in got.collect())
    assert rows == [("Ann", "2024-01-01", "2024-01-01", 1, 2 * 2147483647),
                    ("ann", "2023-12-28", "2024-01-04", 2, 5),
                    ("ann", "2024-01-12", "2024-01-12", 2, 18)]


def test_episodes_of_one_frequent_customer(spark):
    from datetime import date, timedelta
    days = [date(2024, 1, 1) + timedelta(days=i * i % 700) for i in range(300)]
    lines = line_table(spark, [f"{d} bob 1 1 0 0 0" for d in days])
    want, last = [], None
    for d in sorted(days):
        if last is None or (d - last).days > 7:
            want.append([d, d, 0])
        want[-1][1:] = [d, want[-1][2] + 1]
        last = d
    got = billing.billing_episodes(billing.parse_bills(lines)).orderBy("first_date").collect()
    assert [[r.first_date, r.last_date, r.n_bills] for r in got] == want
