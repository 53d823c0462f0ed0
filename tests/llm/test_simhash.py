import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from recordflow.llm import simhash
from recordflow.llm.components import connected_components
from tests.llm.cases import documents, empty_documents, odd_documents, prose


def _groups(keys, max_bits):
    """The smallest linked position of every key, by comparing all pairs."""
    root = list(range(len(keys)))
    for _ in keys:
        for i, a in enumerate(keys):
            for j, b in enumerate(keys):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprint_matches_bit_counts():
    for text in ("", "one", "One two three", prose(1, 90), "A b C d a b c D"):
        words = text.encode().lower().split()
        parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        want = sum(1 << b for b in range(64)
                   if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.fingerprint(text) == want


def test_links_join_exactly_the_keys_in_reach(spark):
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(12)]
    keys = {c ^ sum(1 << r.randrange(64) for _ in range(r.randrange(6)))
            & (1 << 64) - 1 for c in centres for _ in range(8)}
    keys = sorted(keys)
    signed = np.array(keys, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(k,) for k in signed], "k long"), 4)
    found = {x.node: x.root for x in connected_components(spark, links).collect()}
    roots = _groups(keys, 4)
    for i in range(len(keys)):
        for j in range(i):
            together = found.get(signed[i], signed[i]) == found.get(signed[j], signed[j])
            assert together == (roots[i] == roots[j])


def test_deep_trie_walk_equals_comparing_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_PAIRS", 1)
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    r = random.Random(8)
    keys = np.unique(np.array([r.getrandbits(10) | r.getrandbits(3) << 40 for _ in range(300)],
                              dtype=np.uint64))
    at, to = simhash.trie_links(keys, 2, 2)
    root = list(range(len(keys)))
    for a, b in zip(at.tolist(), to.tolist()):
        root[a] = b
    assert root == _groups([int(k) for k in keys], 2)


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 300)
    docs = documents(spark, [(5, base, "a"), (3, base, "b"), (9, base + " extra", "a"),
                             (1, prose(2, 300), "a")])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 1: 1}
    kept = simhash.deduplicate(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert sorted(r.doc_id for r in simhash.deduplicate(spark, named).collect()) == ["d1", "d3"]


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    groups = simhash.near_duplicates(spark, odd).collect()
    assert len(groups) == odd.count()
    assert {r.component_id for r in groups if r.doc_id in (1, 2, 4)} == {1}
    kept = [(r.doc_id, r.text) for r in simhash.deduplicate(spark, odd).collect()]
    # Different texts under one id or without an id all stay; repeated rows do once.
    assert len(kept) == odd.select("doc_id", "text").distinct().count() - 2
    empty = empty_documents(spark)
    assert simhash.near_duplicates(spark, empty).count() == 0
    assert simhash.deduplicate(spark, empty).count() == 0
