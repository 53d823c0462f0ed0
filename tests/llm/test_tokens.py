import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordflow.llm import bpe, merging, repair
from recordflow.session import new_output_dir
from tests.llm.cases import empty_documents, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_chunked_encoding_equals_encoding_whole_texts(library):
    r = random.Random(2)
    pieces = ["ab", " ", "  ", "\n", "\t", "'s", "é", "日本", "🙂", "12", "<|endoftext|>", " "]
    texts = ["".join(r.choice(pieces) for _ in range(r.choice([3, 40, 900]))) for _ in range(150)]
    texts += ["x" * 3000, " " * 2000, prose(1, 4000), prose(1, 4000)[77:]]
    known = bpe.ChunkEncoder(bpe.read_definition(FILE))
    for text, ids in zip(texts, known.encode(texts)):
        assert ids.tolist() == _ids(library, text)
        assert known.decode(ids.tolist()) == library.decode(ids.tolist(), skip_special_tokens=False)
    part = _ids(library, "🙂")[:1]  # half a character
    assert known.decode(part) == library.decode(part, skip_special_tokens=False)


def test_vocabularies_out_of_merge_order_need_the_slow_library(library):
    texts = [prose(8, 900), "a  b\n c<|endoftext|> d", ""]
    definition = json.loads(bpe.read_definition(FILE))
    known = bpe.ChunkEncoder(json.dumps(definition))
    known.tokenizer = None  # several times as slow, so it must not be asked
    assert known.words and [i.tolist() for i in known.encode(texts)] == [_ids(library, t) for t in texts]
    vocab = definition["model"]["vocab"]
    early, late = "".join(definition["model"]["merges"][0]), "".join(definition["model"]["merges"][-1])
    vocab[early], vocab[late] = vocab[late], vocab[early]
    swapped = Tokenizer.from_str(json.dumps(definition))
    other = bpe.ChunkEncoder(json.dumps(definition))
    assert other.words is None
    for text, ids in zip(texts, other.encode(texts)):
        assert ids.tolist() == _ids(swapped, text) and other.decode(ids) == text


def test_words_are_encoded_once_and_like_whole_texts(library, monkeypatch):
    r = random.Random(5)
    pieces = ["ab", " ", " ", "  ", "\n", "\t", "\x1c", "\u3000", "'s", "é", "日本", "12", "<|endoftext|>"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randrange(15))) for _ in range(3000)]
    known = merging.WordEncoder(bpe.read_definition(FILE))
    monkeypatch.setattr(known, "WORDS", 50)
    for start in range(0, 3000, 500):
        part = texts[start:start + 500]
        assert [i.tolist() for i in known.encode(pa.array(part))] == [_ids(library, t) for t in part]
    encoded = []
    plain = known._ids
    monkeypatch.setattr(known, "_ids", lambda text: encoded.append(text) or plain(text))
    text = prose(6, 2000)
    for _ in range(3):
        known.encode(pa.array([text] * 10))
    assert sum(map(len, encoded)) < 2 * len(text)


def test_a_common_first_word_is_encoded_once_for_all_texts(monkeypatch):
    known = merging.WordEncoder(bpe.read_definition(FILE))
    encoded = []
    plain = known._ids
    monkeypatch.setattr(known, "_ids", lambda text: encoded.append(text) or plain(text))
    texts = ["The " + prose(i, 5) for i in range(50)]
    assert [i.tolist() for i in known.encode(pa.array(texts))] == [plain(t).tolist() for t in texts]
    assert encoded.count("The") == 1


def test_shared_passages_are_cut_alike():
    passage = prose(3, 2000)
    alone, moved = bpe.chunks(passage), bpe.chunks(prose(4, 100) + passage)
    assert "".join(alone) == passage
    assert len(set(alone) & set(moved)) >= len(alone) - 3


def test_odd_and_empty_tables_encode_and_decode(spark, library):
    odd = odd_documents(spark)
    encoded = bpe.encode(odd, FILE, odd.columns)
    for r in bpe.decode(encoded, FILE, ["text", "ids"]).collect():
        assert r.ids == _ids(library, r.text) and r.decoded == (r.text or "")
    none = bpe.encode(empty_documents(spark), FILE, ["doc_id"])
    assert bpe.decode(none, FILE, ["doc_id"]).count() == 0


def test_grammar_gives_back_any_part_of_a_document():
    r = random.Random(4)
    for least in (1, 2, 5):
        documents = [np.array([r.choice([0, 1, 2, 50_000]) for _ in range(n)], dtype=np.int32)
                     for n in (0, 1, 2, 700, 0, 50)]
        shard = repair.compress(documents, least=least)
        assert len(shard.left) and len(shard.symbols) < 753
        for i, ids in enumerate(documents):
            assert shard.ids(i).tolist() == ids.tolist()
            for a in range(0, len(ids), 13):
                assert shard.ids(i, a, a + 7).tolist() == ids[a:a + 7].tolist()


def test_files_hold_all_documents_in_order(spark, library):
    odd = odd_documents(spark)
    path = new_output_dir(spark, "shards")
    repair.write_shards(odd, FILE, path, shard_ids=300)
    rows = sorted(repair.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(
        [r.doc_id for r in odd.collect()], key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids[-1] == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        start += r.n_tokens
    assert sorted(r.ids for r in rows) == sorted(_ids(library, r.text) + [0] for r in odd.collect())
    path = new_output_dir(spark, "shards")
    repair.write_shards(empty_documents(spark), FILE, path)
    assert repair.read_documents(spark, path).count() == 0
