"""Products bought together: a huge order, a very frequent product and odd lines."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from recordflow.operators.pairs import count_pairs
from recordflow.plans.baskets import baskets, bought_together
from tests.lines import line_table


def sale(order, qty, product, total="1.0"):
    return f"{order}\td\tt\t{qty}\t{product}\to\tp\tq\t{total}"


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_pairs_equal_brute_force_with_a_huge_group_and_a_frequent_item(spark, block):
    groups = {"huge": set(range(60)), **{f"g{i}": {0, i % 9, i % 5 + 3} for i in range(40)},
              "single": {5}, "": {1, 2}}
    items = spark.createDataFrame([(g, i) for g, held in groups.items() for i in held],
                                  "g string, i int").repartition(5)
    want = Counter(p for held in groups.values() for p in combinations(sorted(held), 2))
    got = count_pairs(items, "g", "i", block).collect()
    assert len(got) == len(want)
    assert {(r.a, r.b): r.n for r in got} == want


def test_shares_and_lift(spark):
    lines = line_table(spark, [
        sale("A", 1, 1), sale("A", 2, 2), sale("A", 5, 2), sale("B", 1, 1), sale("B", 1, 2),
        sale("C", 1, 1), sale("D", 1, 3), sale("C", -1, 2), sale("", 1, 1), sale("", 1, 3),
        sale("C", 1, "x"), sale("D", 0, 1), "", "E\tcut"], copies=[0, 1])
    row, = bought_together(baskets(lines)).collect()
    assert tuple(row) == (1, 2, 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))


def test_no_sales_give_no_pairs(spark):
    assert bought_together(baskets(line_table(spark, [""]))).collect() == []
