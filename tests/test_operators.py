"""Quantiles, running sums and reachability against plain versions, with one huge group."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from recordflow.operators.graph import fewest_steps
from recordflow.operators.quantiles import exact_quantiles
from recordflow.operators.sequence import running_sum


@pytest.mark.parametrize("width", [1, 50, 10 ** 9])
def test_quantiles(spark, width):
    r = random.Random(1)
    groups = {"huge": [r.randrange(-500, 500) for _ in range(2000)], "one": [7],
              "two": [-(2 ** 33), 2 ** 33], "equal": [3] * 9, "": [1, 2, 2, 10]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs],
                                 "g string, v long").repartition(4)
    wanted = {"low": 0.25, "middle": 0.5, "high": 0.75, "most": 1.0}
    got = {x.g: tuple(x)[1:] for x in exact_quantiles(rows, "g", "v", wanted, width).collect()}
    assert got == {g: tuple(np.quantile(vs, list(wanted.values()))) for g, vs in groups.items()}


@pytest.mark.parametrize("chunk", [1, 10, 1 << 20])
def test_running_sums(spark, chunk):
    r = random.Random(2)
    rows = [(g, r.randrange(-40, 100), r.randrange(-5, 5)) for g in "aaab" for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, at long, n long")
    got = sorted(map(tuple, running_sum(df, ["g"], "at", "n", chunk_size=chunk).collect()))
    want = [(g, at, n, sum(m for h, t, m in rows if h == g and t <= at)) for g, at, n in rows]
    assert got == sorted(want)


def test_fewest_steps(spark):
    r = random.Random(3)
    chain = [("chain", f"n{i}", f"n{i + 1}") for i in range(7)]
    links = chain + [("net", str(r.randrange(25)), str(r.randrange(25))) for _ in range(45)] + [
        ("loop", "a", "a")] + [("hub", "h", f"s{i}") for i in range(30)] + [
        ("hub", f"s{i}", "h") for i in range(30)]
    onward = defaultdict(set)
    for g, a, b in links:
        onward[g, a].add(b)
    want = {}
    for g, a in list(onward):
        known, queue = {a: 0}, deque([a])
        while queue:
            at = queue.popleft()
            for b in onward.get((g, at), ()):
                if b not in known:
                    known[b] = known[at] + 1
                    queue.append(b)
        want |= {(g, a, b): n for b, n in known.items() if n}
    df = spark.createDataFrame(links + links[:9], "g string, a string, b string")
    got = fewest_steps(spark, df, "g", "a", "b").collect()
    assert len(got) == len(want)
    assert {(x.g, x.a, x.b): x.steps for x in got} == want


def test_no_links_reach_nothing(spark):
    none = spark.createDataFrame([], "g string, a string, b string")
    assert fewest_steps(spark, none, "g", "a", "b").collect() == []
