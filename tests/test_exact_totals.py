"""Sums of money are exact, and extreme months have a place in the calendar."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordflow.functions.numbers import exact_amount, exact_total
from recordflow.plans.flights import with_calendar_bucket


@pytest.mark.parametrize("amounts", [
    ["1e-13", "2e-13"], ["6e25", "6e25"], ["10.10", "-3.35", "0.000001"], ["-0.5", "0.25"],
    ["1", "-0.75"], ["-2", "0.75", "0.75"], ["12345678901.123456", "0.1"], ["0"], ["-1e-20"],
    ["99999999999999999999999999999999999999", "-1"], ["0.1"] * 30])
def test_totals_are_rounded_once(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = df.select(exact_amount(F.col("a")).alias("a")).agg(exact_total(F.col("a"))).first()[0]
    assert got == float(sum(map(Decimal, amounts)))


def test_extreme_months_fall_into_the_outer_buckets(spark):
    rows = [(2 ** 31 - 1, 1), (-2 ** 31, 7), (12, 1), (1, 7)]
    df = with_calendar_bucket(spark.createDataFrame(rows, "month int, day_of_week int"), 4)
    got = {r.month: (r.slot, r.bucket) for r in df.collect()}
    assert got == {2 ** 31 - 1: (2 ** 31 - 1, 3), -2 ** 31: (-2 ** 31, 0), 12: (83, 3), 1: (0, 0)}
