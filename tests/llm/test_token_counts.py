"""Token counts equal those of the tokenizer on whole texts."""

from __future__ import annotations

import os

import pytest

from recordflow.llm import token_counts

TEXTS = ["", None, "It's a test, isn't it?", "  two  spaces\tand\nlines \r\n", "x y z\x1cq",
         "<|endoftext|> in text<|startoftext|>", "<|ENDOFTEXT|>", "é ́a İΣ",
         "word " * 5000, "a" * 20000, "\U0001F600中文", " ", "same", "same"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("owned", [3, 500_000])
def test_counts_equal_the_library(spark, path, monkeypatch, owned):
    monkeypatch.setattr(token_counts, "OWNED", owned)
    rows = [(i // 2 if i < 4 else None if i == 5 else i, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int").repartition(3)
    got = token_counts.count_tokens(spark, docs, path).collect()
    library = token_counts.load(token_counts.read_definition(path))
    want = [(i, len((t or "").encode()),
             len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table_and_unfit_tokenizer(spark, path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert token_counts.count_tokens(spark, docs, path).collect() == []
    other = os.path.join(os.path.dirname(path), "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark, docs, other)
