from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.llm import mixing
from tests.llm.cases import empty_documents, odd_documents


def _docs(spark, sizes):
    rows = [(i * 100_000 + k, s) for i, (s, n) in enumerate(sizes.items()) for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string")


def _check_weights(slots, weights):
    """After each slot, every source is less than one block away from its share of the slots."""
    done, total = Counter(), sum(weights.values())
    for slot, source in enumerate(slots):
        done[source] += 1
        assert all(abs(done[s] - w / total * (slot + 1)) < 1 for s, w in weights.items())


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.25, "c": 0.15, "d": 0.07, "e": 0.03},
    {f"s{i:02}": (i + 1) ** 0.5 for i in range(20)} | {"hot": 29.37},
    {f"t{i:03}": 0.001 * (i % 7 + 1) for i in range(150)} | {"x": 1.0, "y": 1 / 3}])
def test_long_schedules_never_drift(spark, weights):
    total, slots = sum(weights.values()), 5000
    rows = [(s, w, int(w / total * slots) + 1) for s, w in weights.items()]
    sources = spark.createDataFrame(rows, "source string, weight double, blocks long")
    found = mixing.schedule(sources).orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(sum(r[2] for r in rows)))
    blocks = Counter()
    for r in found:
        assert r.block == blocks[r.source]
        blocks[r.source] += 1
    assert blocks == {s: n for s, _, n in rows}
    last = {r.source: r.slot for r in found}
    _check_weights([r.source for r in found[:min(last.values())]], weights)


def test_every_row_has_its_place(spark):
    weights = {"a": 0.5, "b": 0.25, "c": 0.15, "d": 0.07, "e": 0.03}
    target = F.create_map(*[F.lit(x) for p in weights.items() for x in p])
    docs = _docs(spark, {"a": 700, "b": 300, "c": 90, "d": 50, "e": 25})
    rows = mixing.mix(docs, weight=lambda n: target[F.col("source")], block_rows=5).collect()
    assert len(rows) == docs.count() == len({r.doc_id for r in rows})
    blocks = {}
    for r in rows:
        blocks.setdefault(r.mix.slot, []).append(r)
    balanced = [s for s in sorted(blocks) if blocks[s][0].mix.balanced]
    assert balanced == list(range(len(balanced))) and len(balanced) > 80
    assert all(len(blocks[s]) == 5 and len({r.source for r in blocks[s]}) == 1 for s in balanced)
    _check_weights([blocks[s][0].source for s in balanced], weights)


def test_large_sources_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 40)
    rows = mixing.mix(_docs(spark, {"hot": 1000, "x": 30}), block_rows=10).collect()
    for source, n in (("hot", 1000), ("x", 30)):
        assert sorted(r.mix.place for r in rows if r.source == source) == list(range(n))


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    mixed = mixing.mix(odd)
    assert sorted(mixed.columns) == sorted(odd.columns) and mixed.count() == odd.count()
    assert mixing.mix(empty_documents(spark)).count() == 0
