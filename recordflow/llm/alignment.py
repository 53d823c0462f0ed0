"""Token ids of one tokenizer matched with those of another, over a whole corpus.

Both tokenizers cut the same bytes.  Two tokens are linked where their byte ranges overlap, and
places where tokens of both end cut a text into groups.  How many documents hold a pair of
linked ids tells good matches from chance ones.  A first pass over the documents finds the
pairs.  A perfect hash numbers them, so that counts are plain vectors, which are added up in a
tree.  A second pass aligns the documents again and looks up the counts of their links.

Neither tokenizer joins what lies on both sides of a single space between two words, so the
pieces between such places are aligned once for each block of documents.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.blocks import spans, text_blocks
from recordflow.llm.bpe import SPLIT, read_definition
from recordflow.llm.common import saved
from recordflow.llm.merging import encoding
from recordflow.llm.ordered import record_batch
from recordflow.llm.perfect_hash import PerfectHash, mixed

# Pairs numbered together by one hash; vectors added up side by side; pairs whose counts are sent
# to the tasks at once (about 100 MB).
SLICE, BRANCHES, SENT = 250_000, 64, 8_000_000
# Pairs that a task holds before it passes them on.
HELD = 4_000_000
# Bytes of text whose distinct pieces are aligned together.
BLOCK = 8 << 20
SPACE = "▁"
BLANK = (r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
         r"\x{205f}\x{3000}]")
# White space beside a space, or at either end of a text.
ODD = f"^{BLANK}|{BLANK}$|{BLANK} | {BLANK}"


class Tokenizers:
    """A byte-level BPE tokenizer (left) and a sentencepiece one (right)."""

    def __init__(self, left: str, right: bytes):
        import sentencepiece
        self.encoding, spelled = encoding(left)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=right)
        size = max(spelled) + 1
        self.left = [spelled.get(i, b"") for i in range(size)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names):
            raise ValueError("pieces that reach over a space are not supported")
        self.right = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i)
                      else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.lengths = [np.array([len(b) for b in t]) for t in (self.left, self.right)]
        # A token's text in a listing, with each of the three marks that can follow it.
        self.listed = [f"{i}{mark}" for side in (self.left, self.right)
                       for i in range(len(side)) for mark in ",|;"]

    def left_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and the ids of all.

        Pieces that don't end in white space are encoded as one text, where tokens end with
        them too; a call for each would take several times as long.
        """
        apart = pc.match_substring_regex(pieces, BLANK + "$").to_numpy(zero_copy_only=False)
        closed = pieces.filter(pa.array(~apart))
        text = "".join([" " + p for p in closed.to_pylist()])
        ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        borders = np.cumsum(pc.binary_length(closed).to_numpy() + 1)
        upto = np.searchsorted(np.cumsum(self.lengths[0][ids]), borders, "right")
        if not apart.any():
            return np.diff(upto, prepend=0), ids
        found: list = [None] * len(pieces)
        for i, part in zip(np.flatnonzero(~apart), np.split(ids, upto[:-1])):
            found[i] = part
        for i in np.flatnonzero(apart):
            found[i] = np.array(self.encoding.encode_ordinary(" " + pieces[i].as_py()), np.int64)
        return np.array([len(f) for f in found]), np.concatenate(found)

    def right_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for the other tokenizer, which puts a space before each piece by itself."""
        found = self.pieces.encode(pieces.to_pylist(), num_threads=1)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return counts, np.fromiter(chain.from_iterable(found), dtype=np.int64,
                                   count=int(counts.sum()))

    def exact(self, pieces: pa.Array, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether the right tokens of each piece spell its bytes; left ones always do."""
        texts = pieces.to_pylist()
        ends = np.append(0, np.cumsum(self.lengths[1][ids]))[np.append(0, np.cumsum(counts))]
        spelled = b"".join(map(self.right.__getitem__, ids.tolist()))
        if (spelled == "".join([" " + p for p in texts]).encode()
                and (np.diff(ends) == pc.binary_length(pieces).to_numpy() + 1).all()):
            return np.ones(len(texts), dtype=bool)
        return np.array([spelled[a:b] == b" " + p.encode()
                         for a, b, p in zip(ends.tolist(), ends[1:].tolist(), texts)])


_TOKENIZERS: dict[tuple[str, bytes], Tokenizers] = {}


def tokenizers(left: str, right: bytes) -> Tokenizers:
    """The worker's tokenizers, kept for its next tasks."""
    if (left, right) not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[left, right] = Tokenizers(left, right)
    return _TOKENIZERS[left, right]


@dataclass
class Aligned:
    """The distinct pieces of some texts, aligned, and which pieces each text has.

    ``pieces`` lists the pieces of all texts, ``lengths`` their number in each text (0 for
    texts without tokens).  ``links`` are pairs of linked ids as single numbers, and
    ``linked`` is their number in each distinct piece.  ``sizes`` has the tokens of either
    side and the groups of each distinct piece.
    """

    pieces: np.ndarray
    lengths: np.ndarray
    links: np.ndarray
    linked: np.ndarray
    sizes: np.ndarray
    listings: list[str]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value of its pieces."""
        sums = np.append(0, np.cumsum(values[self.pieces]))
        ends = np.cumsum(self.lengths)
        return sums[ends] - sums[ends - self.lengths]


    def digests(self) -> list[str]:
        """For each text, the SHA-256 of its groups, listed one text at a time."""
        cuts = np.append(0, np.cumsum(self.lengths)).tolist()
        found = []
        for a, b in zip(cuts, cuts[1:]):
            listed = "".join(map(self.listings.__getitem__, self.pieces[a:b].tolist()))[:-1]
            found.append(hashlib.sha256(listed.encode()).hexdigest() if listed else "")
        return found


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of pieces of each text, the places of all among the distinct ones, and those,
    without the space that each starts with.  Empty texts have none."""
    texts = texts.cast(pa.large_string())
    odd = np.flatnonzero(pc.match_substring_regex(texts, ODD).to_numpy(zero_copy_only=False))
    split = pc.split_pattern(texts, " ")
    lengths = pc.list_value_length(split).to_numpy().astype(np.int64)
    lengths[pc.binary_length(texts).to_numpy() == 0] = 0
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    flat = split.flatten()
    if len(odd):  # other texts can be cut at every space
        cut = {i: [p[1:] for p in SPLIT.split(" " + texts[i].as_py())] for i in odd.tolist()}
        parts, last = [], 0
        for i, found in cut.items():
            parts += [flat[last:ends[i - 1] if i else 0], pa.array(found, pa.large_string())]
            last, lengths[i] = ends[i], len(found)
        flat = pa.chunked_array([*parts, flat[last:]]).combine_chunks()
        ends = np.cumsum(np.where(lengths > 0, lengths, 1))
    coded = flat.dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64)
    if (lengths == 0).any():  # an empty text was split into one empty piece
        places = np.delete(places, ends[lengths == 0] - 1)
    return lengths, places, coded.dictionary


def align(known: Tokenizers, texts: pa.Array, listings: bool = False) -> Aligned:
    """Aligns whole texts, each after a space; ``listings`` also writes out their groups.

    Texts whose tokens don't spell exactly their bytes have no tokens, like empty ones.
    """
    lengths, places, distinct = _pieces(texts)
    counts, ids = zip(known.left_ids(distinct), known.right_ids(distinct))
    exact = known.exact(distinct, counts[1], ids[1])
    if not exact.all():
        ids = [i[np.repeat(exact, n)] for i, n in zip(ids, counts)]
        counts = [n * exact for n in counts]
    wrong = np.add.reduceat(np.append(~exact[places], False).astype(np.int64), np.minimum(
        np.cumsum(lengths) - lengths, len(places))) if len(texts) else lengths
    dropped = (wrong > 0) & (lengths > 0)
    places, lengths = places[~np.repeat(dropped, lengths)], np.where(dropped, 0, lengths)

    ends = [np.cumsum(size[i]) for size, i in zip(known.lengths, ids)]
    # Each stretch between neighbouring ends lies in one token of either side: a link.
    marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, dtype=np.int8)
    marks[ends[0]] |= 1
    marks[ends[1]] |= 2
    stops = np.flatnonzero(marks)
    ended = marks[stops]
    at = [np.cumsum(ended & bit > 0) - (ended & bit > 0) for bit in (1, 2)]
    links = ids[0][at[0]] * len(known.right) + ids[1][at[1]]
    closed = np.append(0, np.cumsum(counts[0]))
    borders = np.append(0, ends[0])[closed]  # where each piece starts and ends
    upto = lambda found: np.diff(np.searchsorted(found, borders, "right"))
    groups = stops[ended == 3]
    sizes = np.array([*counts, upto(groups)])
    listed = _listings(known, ids, ends, groups, counts) if listings else []
    return Aligned(places, lengths, links, upto(stops), sizes, listed)


def _listings(known: Tokenizers, ids: list, ends: list, groups: np.ndarray, counts: list
              ) -> list[str]:
    """The groups of each distinct piece as text: 'a1,a2|b1;a3|b2;'."""
    part = np.concatenate([2 * np.searchsorted(groups, e) + side for side, e in enumerate(ends)])
    order = np.argsort(part, kind="stable")
    part = part[order]
    after = np.append(part[1:], -1)
    mark = np.where(after == part, 0, np.where(part % 2 == 0, 1, 2))
    names = np.concatenate([ids[0], ids[1] + len(known.left)])[order]
    words = list(map(known.listed.__getitem__, (3 * names + mark).tolist()))
    cuts = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
    return ["".join(words[a:b]) for a, b in zip(cuts, cuts[1:])]


def _document_pairs(aligned: Aligned, cells: int = 1 << 26) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of some texts and the number of texts that hold each.

    Texts and pairs span a table of marks, worked on in parts of about ``cells`` marks.
    """
    pairs, codes = np.unique(aligned.links, return_inverse=True)
    codes, counts = codes.reshape(-1), np.zeros(len(pairs), dtype=np.int64)
    starts = np.cumsum(aligned.linked) - aligned.linked
    ends = np.append(0, np.cumsum(aligned.lengths))
    step = max(1, cells // max(len(pairs), 1))
    for first in range(0, len(aligned.lengths), step):
        lengths = aligned.lengths[first:first + step]
        piece = aligned.pieces[ends[first]:ends[first + len(lengths)]]
        linked = aligned.linked[piece]
        text = np.repeat(np.repeat(np.arange(len(lengths)), lengths), linked)
        marks = np.zeros((len(lengths), len(pairs)), dtype=bool)
        marks[text, codes[spans(starts[piece], linked)]] = True
        counts += marks.sum(axis=0)
    return pairs[counts > 0], counts[counts > 0]


def _pair_counts(docs: DataFrame, left: str, right: bytes) -> DataFrame:
    """Pairs of linked ids and in how many documents each task, or part of it, found them."""
    def combined(held: list) -> tuple[np.ndarray, np.ndarray]:
        pairs, which = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pairs, np.bincount(which.reshape(-1), np.concatenate([n for _, n in held]),
                                  len(pairs)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = tokenizers(left, right), []
        for block in text_blocks(batches, 0, BLOCK):
            held.append(_document_pairs(align(known, block.column(0).combine_chunks())))
            if sum(len(p) for p, _ in held) > HELD:
                held = [combined(held)]
                if len(held[0][0]) > HELD // 2:
                    yield from batches_of(*held.pop())
        if held:
            yield from batches_of(*combined(held))

    def batches_of(pairs: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pairs), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[i:i + 100_000]), pa.array(n[i:i + 100_000])], names=["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair bigint, n bigint")


def _in_slice(pairs: np.ndarray, slices: int) -> np.ndarray:
    return (mixed(pairs) % np.uint64(slices)).astype(np.int64)


def _numbered(pairs: DataFrame, slices: int) -> DataFrame:
    """A perfect hash for each slice of the distinct pairs: slice, hash, keys.

    ``keys`` has the pair of each number, so that a lookup can verify what it found.
    """
    placed = "slice int, pair bigint"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _in_slice(batch.column(0).to_numpy(), slices).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(0)],
                                             names=["slice", "pair"])

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        found = rows["pair"].to_numpy()
        numbers = PerfectHash.of(found)
        keys = np.empty(len(found), dtype="<i8")
        keys[numbers.number(found)] = found
        return pd.DataFrame({"slice": rows["slice"][:1], "hash": [numbers.to_bytes()],
                             "keys": [keys.tobytes()]})

    return (pairs.mapInArrow(place, placed).groupBy("slice")
            .applyInPandas(number, "slice int, hash binary, keys binary"))


def _counted(spark: SparkSession, partial: DataFrame, numbered: DataFrame, slices: int
             ) -> DataFrame:
    """For each slice, the vector of its pairs' counts: slice, counts.

    Each of some branches adds up its share of the partial counts in one vector for each slice.
    The vectors are added in groups of eight, then all together.
    """
    hashes = spark.sparkContext.broadcast(
        {r.slice: r.hash for r in numbered.select("slice", "hash").collect()})
    schema = StructType.fromDDL("slice int, branch int, counts binary")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {s: PerfectHash.from_bytes(h) for s, h in hashes.value.items()}
        sums = {s: np.zeros(int(k.marks.sum()), dtype="<i8") for s, k in known.items()}
        for batch in batches:
            pairs, n = (c.to_numpy() for c in batch.columns)
            at = _in_slice(pairs, slices)
            order = np.argsort(at, kind="stable")
            cuts = np.searchsorted(at[order], np.arange(slices + 1))
            for s in np.flatnonzero(np.diff(cuts)).tolist():
                mine = order[cuts[s]:cuts[s + 1]]
                np.add.at(sums[s], known[s].number(pairs[mine]), n[mine])
        branch = TaskContext.get().partitionId()
        for s, vector in sums.items():
            if vector.any():
                yield record_batch([[s], [branch], [vector.tobytes()]], schema)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["counts"].iloc[0], "<i8").copy()
        for data in rows["counts"].iloc[1:]:
            total += np.frombuffer(data, "<i8")
        return rows[:1].assign(counts=[total.tobytes()])

    branches = partial.select("pair", "n").coalesce(BRANCHES).mapInArrow(gather, schema)
    eighth = F.floor(F.col("branch") / 8).cast("int").alias("branch")
    return (branches.select("slice", eighth, "counts").groupBy("slice", "branch")
            .applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema)
            .select("slice", "counts"))


def _best(table: DataFrame, right_size: int) -> DataFrame:
    """The highest count of any pair of each left id: id, best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(keys, "<i8") // right_size
                best = np.zeros(int(ids.max()) + 1, dtype=np.int64)
                np.maximum.at(best, ids, np.frombuffer(counts, "<i8"))
                seen = np.flatnonzero(best)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(best[seen])],
                                                 names=["id", "best"])

    return (table.select("keys", "counts").mapInArrow(run, "id bigint, best bigint")
            .groupBy("id").agg(F.max("best").alias("best")))


MEASURES = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
            "count_sum bigint, groups_sha256 string")


def align_documents(spark: SparkSession, docs: DataFrame, left: str, right: str,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in each whole text: doc_id and MEASURES.

    ``left`` is the path of a byte-level BPE tokenizers JSON file, ``right`` that of a
    sentencepiece model.  A pair of ids counts the documents that hold it linked.
    ``count_sum`` adds the counts of a text's links; ``n_best`` is the number of links whose
    count is the highest of their left id.  Null and empty texts, and those that a tokenizer
    doesn't keep byte for byte, have no tokens: zeros and an empty digest.  Each row is a
    document of its own, also where ids are null or repeated.
    """
    definition, model = read_definition(left), Path(right).read_bytes()
    size = len(Tokenizers(definition, model).right)
    light = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    partial = saved(spark, _pair_counts(light, definition, model), "linked_pairs")
    pairs = saved(spark, partial.select("pair").distinct(), "distinct_pairs")
    slices = max(1, math.ceil(pairs.count() / SLICE))
    numbered = saved(spark, _numbered(pairs, slices), "pair_numbers")
    counts = _counted(spark, partial, numbered, slices)
    table = saved(spark, numbered.join(counts, "slice"), "pair_counts")
    best = np.zeros(len(Tokenizers(definition, model).left), dtype=np.int64)
    for r in _best(table, size).collect():  # at most one row for each entry of the vocabulary
        best[r.id] = r.best

    # Counts go to the tasks in parts of a bounded size.  Usually that is one part; with more,
    # the documents are gone through once for each, and what was found so far is carried along.
    found = light.withColumn("found", F.expr("named_struct('best', 0L, 'sum', 0L)"))
    step = max(1, SENT // SLICE)
    for first in range(0, slices, step):
        rows = table.where(F.col("slice").between(first, first + step - 1)).collect()
        part = spark.sparkContext.broadcast((best, {
            r.slice: (bytes(r.hash), bytes(r["keys"]), bytes(r.counts)) for r in rows}))
        last = first + step >= slices
        found = _look_up(found, definition, model, part, slices, last)
        if not last:
            found = saved(spark, found, "looked_up")
    return found


def _look_up(docs: DataFrame, left: str, right: bytes, sent, slices: int, last: bool
             ) -> DataFrame:
    """Adds what the counts in ``sent`` say about each text; the last part gives MEASURES."""
    schema = (StructType([docs.schema["doc_id"], *StructType.fromDDL(MEASURES)]) if last
              else docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(left, right)
        best, table = sent.value
        table = {s: (PerfectHash.from_bytes(h), np.frombuffer(k, "<i8"), np.frombuffer(c, "<i8"))
                 for s, (h, k, c) in table.items()}
        for block in text_blocks(batches, 1, BLOCK):
            texts, before = block.column(1).combine_chunks(), block.column(2).to_pylist()
            aligned = align(known, texts, listings=last)
            pairs, which = np.unique(aligned.links, return_inverse=True)
            counts = np.zeros(len(pairs), dtype=np.int64)
            at = _in_slice(pairs, slices)
            for s, (numbers, keys, values) in table.items():
                mine = np.flatnonzero(at == s)
                number = numbers.number(pairs[mine])
                real = (number >= 0) & (keys[number] == pairs[mine])
                counts[mine[real]] = values[number[real]]
            is_best = (counts > 0) & (counts == best[pairs // len(known.right)])
            ends = np.cumsum(aligned.linked)
            per_piece = lambda x: np.diff(np.append(0, np.append(0, np.cumsum(x))[ends]))
            sums = [aligned.totals(per_piece(x[which.reshape(-1)])) for x in (is_best, counts)]
            sums = [s + [b[k] for b in before] for s, k in zip(sums, ("best", "sum"))]
            ids = block.column(0).to_pylist()
            if not last:
                carried = [{"best": b, "sum": s} for b, s in zip(*(s.tolist() for s in sums))]
                yield record_batch([ids, texts.to_pylist(), carried], schema)
                continue
            yield record_batch([ids, *(aligned.totals(x) for x in aligned.sizes),
                                aligned.totals(aligned.linked), *sums, aligned.digests()], schema)

    return docs.mapInArrow(run, schema)
