"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one majority bit for each bit position of the hashes of a text's word
shingles; similar texts differ in few bits.  Fingerprints within a few bits of each other
are found with a binary trie that is joined with itself: pairs of nodes are walked down
together, the bits in which their prefixes differ add up, and a pair is given up once they
exceed the allowed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import map_texts, saved
from recordflow.llm.components import connected_components

BITS = 64
# Node pairs of the trie with at most this many pairs of fingerprints are compared directly.
LEAF_PAIRS = 64
# Node pairs, or fingerprint pairs, held in memory at a time.
FRONTIER = 500_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text: XXH64 (seed 42) of its shingles, majority bits.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(line[a:b - 1], 42) for a, b in zip(starts, ends[shingle - 1:])]
                      or [hash64(line, 42)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        chunk = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 4
                 ) -> DataFrame:
    """The ``keep`` columns and ``simhash``, the fingerprint as a signed 64-bit integer."""
    def compute(texts: list[str]) -> list[list]:
        return [np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
                .view(np.int64)]

    return map_texts(docs, keep, "simhash bigint", text, compute)


def trie_links(keys: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all keys within ``max_bits`` of each other and equal in ``depth`` bits.

    ``keys`` are sorted distinct unsigned 64-bit integers.  Returns positions and, for each,
    a smaller position in the same connected group: one link for each key that has a smaller
    partner, not one for each pair.
    """
    root = np.arange(len(keys))
    heads = np.flatnonzero(np.r_[True, (keys[1:] ^ keys[:-1]) >> np.uint64(BITS - depth) != 0])
    tails = np.r_[heads[1:], len(keys)]
    many = tails - heads > 1
    heads, tails = heads[many], tails[many]
    # A node is a range of keys; a row is two nodes of one depth and their differing bits.
    stack = [(depth, np.stack([heads, tails, heads, tails, np.zeros_like(heads)], axis=1))]
    while stack:
        level, pairs = stack.pop()
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        leaf = (sizes <= LEAF_PAIRS) | (level == BITS)
        _join_leaves(keys, pairs[leaf], sizes[leaf], max_bits, root)
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        shift = np.uint64(BITS - 1 - level)
        middle = lambda start: np.searchsorted(
            keys, ((keys[start] >> shift) | np.uint64(1)) << shift)
        a0, a1, b0, b1, d = pairs.T
        am, bm = np.clip(middle(a0), a0, a1), np.clip(middle(b0), b0, b1)
        same = a0 == b0
        below = np.concatenate([np.stack(x, axis=1) for x in (
            (a0, am, b0, bm, d), (am, a1, bm, b1, d), (a0, am, bm, b1, d + 1),
            (am[~same], a1[~same], b0[~same], bm[~same], d[~same] + 1))])
        full = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
        stack.append((level + 1, below[full & (below[:, 4] <= max_bits)]))
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return linked, root[linked]


def _join_leaves(keys: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, max_bits: int,
                 root: np.ndarray) -> None:
    """Compares all fingerprints of small node pairs and merges the groups of those in reach."""
    start = 0
    ends = np.cumsum(sizes)
    while start < len(pairs):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + FRONTIER, "right")))
        part, n = pairs[start:stop], sizes[start:stop]
        row = np.repeat(np.arange(len(part)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        width = (part[:, 3] - part[:, 2])[row]
        i, j = part[row, 0] + offset // width, part[row, 2] + offset % width
        near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
        _merge(root, i[near], j[near])
        start = stop


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the groups of linked positions; ``root`` then names each group's smallest."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        if not len(i):
            return
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _rotated(column: Column, by: int) -> Column:
    """A 64-bit integer with its first ``by`` bits moved behind the others."""
    return column if by == 0 else F.shiftleft(column, by).bitwiseOR(
        F.shiftrightunsigned(column, BITS - by))


def near_links(hashes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links a, b that connect all fingerprints within ``max_bits`` bits of each other.

    ``hashes`` has one column of distinct 64-bit fingerprints.  Cut into ``max_bits + 1``
    runs of bits, two such fingerprints agree in a whole run.  So each is sent once for each
    run, turned so that the run leads, to the task that holds the trie below those leading
    bits, and no pair in reach is lost.  Returns at most one link for each fingerprint and
    run, however many pairs a group of near copies has.
    """
    name = hashes.columns[0]
    cuts = [round(k * BITS / (max_bits + 1)) for k in range(max_bits + 2)]
    turned = F.array(*[
        F.struct(F.lit(k).alias("run"), _rotated(F.col(name), cuts[k]).alias("key"))
        for k in range(max_bits + 1)])
    width = F.element_at(F.array(*[F.lit(b - a) for a, b in zip(cuts, cuts[1:])]),
                         F.col("run") + 1)
    spread = (hashes.select(F.explode(turned).alias("t")).select("t.*")
              .withColumn("node", F.call_function("shiftrightunsigned", F.col("key"),
                                                  (F.lit(BITS) - width).cast("int"))))
    placed = spread.repartition("run", "node").sortWithinPartitions("run", "node", "key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, keys in _whole_nodes(batches, cuts):
            keys = np.unique(keys)
            a, b = trie_links(keys, cuts[run + 1] - cuts[run], max_bits)
            by = np.uint64(cuts[run])
            back = lambda x: (x if not by else (x >> by) | (x << (np.uint64(BITS) - by)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(back(keys[x]).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return placed.select("run", "key").mapInArrow(join, "a bigint, b bigint")


def _whole_nodes(batches: Iterator[pa.RecordBatch], cuts: list[int], rows: int = 1_000_000
                 ) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of one run at a time, about ``rows`` together, never splitting a leading node."""
    run, held, size = 0, [], 0
    for batch in batches:
        runs = batch.column(0).to_numpy(zero_copy_only=False)
        keys = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        for r in np.unique(runs):
            part = keys[runs == r]
            if held and r != run:
                yield run, np.concatenate(held)
                held, size = [], 0
            run = int(r)
            held.append(part)
            size += len(part)
            if size >= rows:
                together = np.concatenate(held)
                lead = together >> np.uint64(BITS - cuts[run + 1] + cuts[run])
                cut = int(np.searchsorted(lead, lead[-1]))
                if cut:
                    yield run, together[:cut]
                held, size = [together[cut:]], len(together) - cut
    if held:
        yield run, np.concatenate(held)


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id",
                    text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked: id, simhash, component_id.

    ``component_id`` is the smallest id reachable over links of ``max_bits`` or fewer
    differing bits, the document's own included.  One row per input row: equal texts share
    a fingerprint and are compared once; null and empty texts have fingerprint 0 and link
    like any other.  Null ids stay null and never name a group that has another id.
    """
    prints = saved(spark, fingerprints(docs, [doc_id], text, shingle), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min(doc_id).alias("least"))
    roots = connected_components(spark, near_links(distinct.select("simhash"), max_bits))
    grouped = distinct.join(roots, distinct.simhash == roots.node, "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("root"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    members = grouped.join(names, "root").select("simhash", "component_id")
    return prints.join(members, "simhash").select(doc_id, "simhash", "component_id")


def deduplicate(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id",
                text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    All columns are returned.  Rows with equal id and text are one document; different texts
    under one id are told apart, and null ids come after all others.
    """
    blank = F.lit("0").try_cast(docs.schema[doc_id].dataType)
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.coalesce(F.col(doc_id), blank)
                   .alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = near_duplicates(spark, keyed.select("__key", text), "__key", text, shingle, max_bits)
    first = groups.where("__key = component_id").select("__key").distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
