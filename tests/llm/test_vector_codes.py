"""Vector codes equal those of a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from recordflow.llm import vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, code string"


def plain(rows, parts, entries, rounds):
    kept = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, part: min((gap(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[near(p, c[p])[1] for c in cut] for p in range(parts)]
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [c[p] for c, at in zip(cut, chosen[p]) if at == i]
                if mine:
                    books[p][i] = [sum(x) // len(mine) for x in zip(*mine)]
    best = [[near(p, c[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in b) for b in best]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode())
    by_label = {}
    for (_, label, _), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    return sorted((i, "".join(f"{at:02x}" for _, at in b), e, by_label[label], digest.hexdigest())
                  for (i, label, _), b, e in zip(kept, best, errors))


@pytest.mark.parametrize("count,spread", [(300, 0.02), (300, 1.0), (5, 1.0)])
def test_codes_equal_a_plain_version(spark, count, spread):
    draw = random.Random(7)
    vector = lambda: [round(draw.gauss(0, spread), 3) for _ in range(8)]
    rows = [(i, draw.choice([1, 2, None]), vector(), "x") for i in range(count)]
    rows += [(count + 1, 1, rows[0][2], None), (count + 2, 1, None, None),
             (count + 3, 1, [None] + [0.0] * 7, None), (count + 4, 1, [math.nan] * 8, None),
             (count + 5, 1, [math.inf] + [0.5] * 7, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    stored = [tuple(r) for r in df.select("vec_id", "label", "embedding", "code").collect()]
    got = vector_codes.compress(spark, df, parts=4, entries=16, rounds=2)
    assert sorted(map(tuple, got.collect())) == plain(stored, 4, 16, 2)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(spark, empty).collect() == []
    # Another length, no components at all, and components beyond the range.
    rows = [(1, None, [1e30] * 20, None), (2, None, [-1e30] * 20, None), (3, 1, [1.0], None),
            (4, 1, [], None), (1, None, [1e30] * 20, None)]
    got = vector_codes.compress(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = {r.vec_id: (r.code, r.error) for r in got}
    assert len(got) == 5 and by_id[3] == by_id[4] == (None, None)
    assert by_id[1][1] == by_id[2][1] == 0
