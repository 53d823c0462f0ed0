"""Similar texts by their signatures, against a comparison of all pairs."""

import itertools
import random
from pathlib import Path

import pytest

from recordflow.llm import common, queries, spots
from tests.llm.cases import documents, empty_documents, odd_documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    """The text with some words replaced."""
    r = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def all_groups(texts: list, least: float) -> dict:
    """The smallest fingerprint reachable from each one that has a similar other one."""
    sets = {spots.digest(s): s for s in (spots.signatures(t or "") for t in texts) if len(s)}
    group = {f: f for f in sets}
    pairs = [p for p in itertools.combinations(sets, 2)
             if spots.likeness(sets[p[0]], sets[p[1]], least)]
    for _ in sets:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {f: group[f] for p in pairs for f in p}


def found_groups(found) -> dict:
    rows = found.collect()
    assert len({r.fingerprint for r in rows}) == len(rows)
    return {r.fingerprint: r.group for r in rows}


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_groups_equal_those_of_all_comparisons(spark, least):
    passage = prose(99, 120)
    texts = [edited(prose(i, 60 + 20 * i), changes, 10 * i + changes)
             for i in range(8) for changes in range(7)]
    texts += [passage + " " + prose(200 + i, 10 * i + 3) for i in range(25)]
    texts += [" ".join(f"w{k}" for k in range(n)) for n in range(1, 30)]
    texts += [texts[3]] * 400  # a large group of copies
    found = found_groups(spots.similar_texts(
        spark, documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), least=least))
    assert len(set(found.values())) > 5 and found == all_groups(texts, least)


def test_odd_texts_and_empty_tables(spark):
    odd = odd_documents(spark)
    found = found_groups(spots.similar_texts(spark, odd))
    assert found == all_groups([r.text for r in odd.collect()], 0.8)
    assert spots.similar_texts(spark, empty_documents(spark)).count() == 0
    with pytest.raises(ValueError, match="least"):
        spots.similar_texts(spark, odd, least=1.0)


def test_query_groups_similar_documents(spark, tmp_path):
    text = prose(1, 300)
    texts = [text, text, edited(text, 2, 1), edited(text, 3, 2), prose(2, 300), None, "", "one"]
    rows = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    assert {got[i].group for i in range(4)} == {min(got[i].fingerprint for i in range(4))}
    assert all(got[i].group == got[i].fingerprint for i in range(4, 8))
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint
    assert [got[i].n_chars for i in range(8)] == [len(t or "") for t in texts]


def test_order_of_signatures_and_few_comparisons_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(spots, "PART", 1)
    passage = prose(5, 80)
    texts = [edited(passage, i % 9, i) for i in range(150)] + [prose(300 + i, 80) for i in range(40)]
    found = found_groups(spots.similar_texts(
        spark, documents(spark, [(i, t, "s") for i, t in enumerate(texts)])))
    assert 20 < len(found) < 150 and found == all_groups(texts, 0.8)


def test_signatures_of_texts_without_similar_ones_are_not_stored(spark, monkeypatch):
    stored = []

    def saved(spark, df, name):
        stored.append(common.saved(spark, df, name))
        return stored[-1]

    monkeypatch.setattr(spots, "saved", saved)
    r = random.Random(7)
    texts = [" ".join(f"{r.randrange(10**6)} the" for _ in range(300)) for _ in range(200)]
    assert not found_groups(spots.similar_texts(
        spark, documents(spark, [(i, t, "s") for i, t in enumerate(texts)])))
    files = [Path(f.removeprefix("file:")) for df in stored for f in df.inputFiles()]
    assert files and sum(f.stat().st_size for f in files) < 4 * sum(
        len(spots.signatures(t)) for t in texts)
