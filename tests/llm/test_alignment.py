"""Alignment of two tokenizers against a plain version, and the perfect hash behind it."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from recordflow.llm import alignment
from recordflow.llm.perfect_hash import PerfectHash

TEXTS = ["", None, "The quick brown fox isn't quick, 12345 times!", " leading  and double  spaces ",
         "tab\tand\nline \n next", "▁ in a text", "naïve café 中文 \U0001F600",
         "<|endoftext|> and <s> are text", "x" * 3000, "quick quick fox", "quick quick fox", " ",
         "\n", "é combined ﬁ ligature   spaces　", "a \u0000 b"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, paths):
    """The measures of each text, from the libraries' ids and byte ranges of all tokens."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    from recordflow.llm.bpe import ChunkEncoder, read_definition
    spelled = ChunkEncoder(read_definition(paths[0])).bytes_of
    piece = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode())
    links, groups = [], []
    for text in texts:
        sides = [[], []]
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spans = [[(i, s) for i, s in zip(ids[0], map(spelled.get, ids[0]))],
                     [(i, piece(i)) for i in ids[1]]]
            if all(b"".join(s for _, s in side) == (" " + text).encode() for side in spans):
                sides = spans
        ranges = []
        for side in sides:
            end, found = 0, []
            for i, s in side:
                found.append((i, end, end + len(s)))
                end += len(s)
            ranges.append(found)
        links.append([(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1]
                      if s < f and t < e])
        ends = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups.append([[[str(i) for i, _, e in side if start < e <= end] for side in ranges]
                       for start, end in zip([0, *ends], ends)])
    counts = {}
    for found in links:
        for pair in set(found):
            counts[pair] = counts.get(pair, 0) + 1
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    rows = []
    for found, cut in zip(links, groups):
        listed = ";".join("|".join(",".join(side) for side in g) for g in cut)
        rows.append((sum(len(g[0]) for g in cut), sum(len(g[1]) for g in cut), len(cut), len(found),
                     sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found),
                     hashlib.sha256(listed.encode()).hexdigest() if listed else ""))
    return rows


@pytest.mark.parametrize("slice_size,sent", [(250_000, 8_000_000), (20, 60)])
def test_measures_equal_a_plain_version(spark, paths, monkeypatch, slice_size, sent):
    monkeypatch.setattr(alignment, "SLICE", slice_size)
    monkeypatch.setattr(alignment, "SENT", sent)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a string").repartition(3)
    got = sorted(map(tuple, alignment.align_documents(spark, docs, *paths).collect()))
    assert got == [(i, *r) for i, r in enumerate(plain(TEXTS, paths))]


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_documents(spark, docs, *paths).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal(count):
    keys = np.unique(np.random.default_rng(3).integers(0, 2 ** 40, count))
    numbers = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes()).number(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
