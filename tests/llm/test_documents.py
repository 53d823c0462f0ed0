"""Quality rules, fingerprints, neighbours and the language model."""

import base64
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import markov, ordered, quality, spots
from tests.llm.cases import documents, empty_documents, odd_documents, prose


def test_repeated_words_match_a_plain_count():
    r = random.Random(1)
    for _ in range(200):
        words = [r.choice([b"a", b"b"]) for _ in range(r.randrange(40))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_keeps_writing_and_rejects_extremes(spark):
    noise = base64.b64encode(random.Random(1).randbytes(9000)).decode()
    noise = " ".join(noise[i:i + 30] for i in range(0, len(noise), 30))
    rows = [(1, prose(1, 400), "s"), (2, "buy now cheap\n" * 300, "s"), (3, noise, "s"),
            (4, "too short", "s"), (5, "a b\n\n\na b\nc #$|", "s")]
    got = {r.doc_id: r for r in quality.assess(documents(spark, rows), ["doc_id"]).collect()}
    assert {i for i, r in got.items() if r.kept} == {1}
    assert got[2].repetitive and got[3].incompressible and got[4].base_failed
    assert (got[5].n_words, got[5].word_chars, got[5].n_symbols, got[5].n_dup_lines) == (6, 8, 3, 1)
    odd = odd_documents(spark).withColumn("n_words", F.lit("x")).withColumn("kept", F.lit(1))
    assert quality.assess(odd, odd.columns).where("n_words >= 0").count() == odd.count()
    assert not quality.assess(odd.where("doc_id in (1, 2, 4)"), ["doc_id"]).where("kept").count()
    assert quality.assess(empty_documents(spark), ["doc_id"]).count() == 0


def test_quality_rejects_partly_encoded_and_partly_repetitive_texts(spark):
    # Encoded and repeated parts are made up for the test.
    def encoded(size, width=76):
        data = base64.b64encode(random.Random(size).randbytes(size)).decode()[:size]
        return "\n".join(data[i:i + width] for i in range(0, size, width))

    words = prose(1, 8000)
    mixed = {1: words[:8000] + encoded(24_000), 2: words[:26_000] + encoded(6200) + words[26_000:]}
    short = {10 + i: encoded(n, w) for i, (n, w) in enumerate(
        [(240, 10), (500, 20), (1000, 40), (2000, 76), (3000, 76), (4000, 76)])}
    again = {20: words[:26_000] + "buy now cheap\n" * 450 + words[26_000:]}
    plain = {30 + i: prose(i, n) for i, n in enumerate((25, 40, 80, 160, 400, 600, 8000))}
    rows = [(i, t, "s") for i, t in (mixed | short | again | plain).items()]
    got = {r.doc_id: r for r in quality.assess(documents(spark, rows), ["doc_id"]).collect()}
    assert all(got[i].incompressible for i in mixed | short)
    assert all(got[i].repetitive for i in again)
    assert {i for i, r in got.items() if r.kept} == set(plain)


def test_fingerprints_survive_edits_and_tell_texts_apart(spark):
    text = prose(1, 600)
    own = spots.signatures(text)
    near = spots.likeness(own, spots.signatures(text[:2000] + " added words here " + text[2000:]))
    assert near > 0.9 and spots.likeness(own, spots.signatures(prose(2, 600))) < 0.1
    assert spots.likeness(own, own) == 1 and spots.likeness(own, own[:10], least=0.5) == 0
    none = spots.signatures("")
    assert spots.likeness(none, none) == 1 and spots.likeness(none, own) == 0
    assert len(spots.signatures("word")) == 1
    odd = odd_documents(spark)
    assert spots.fingerprints(odd, odd.columns).count() == odd.count()


def test_each_text_meets_the_next_one(spark):
    def both(pairs):
        return [[a for a, _ in pairs], [b for _, b in pairs]]

    for ids in ([], [3], [5, 1, 9], random.Random(2).sample(range(1000), 90)):
        docs = documents(spark, [(i, f"t{i}", "s") for i in ids]).repartition(3)
        rows = ordered.with_next(spark, docs, "doc_id", "text", "a string, b string", both)
        after = dict(zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1]))
        assert sorted(tuple(r) for r in rows.collect()) == sorted(
            (i, f"t{i}", f"t{after[i]}") for i in ids)
    odd = odd_documents(spark)
    assert ordered.with_next(spark, odd, "doc_id", "text", "a string, b string",
                             both).count() == odd.count()


def test_likelihood_sums_over_all_state_sequences():
    r = np.random.default_rng(1)
    model = markov.StateModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]),
                              r.dirichlet(np.ones(markov.CLASSES), 2).T)
    texts = [np.array(x) for x in ([3, 5, 7], [1], [2, 2, 9, 4])]
    moves = np.zeros((2, 2))
    for text, found in zip(texts, model.log_likelihood(texts)):
        total = 0
        for walk in itertools.product(range(2), repeat=len(text)):
            p = model.first[walk[0]] * math.prod(model.emits[c, s] for c, s in zip(text, walk))
            total += p * math.prod(model.moves[a, b] for a, b in zip(walk, walk[1:]))
        assert math.isclose(math.log(total), found)
        for walk in itertools.product(range(2), repeat=len(text)):
            p = model.first[walk[0]] * math.prod(model.emits[c, s] for c, s in zip(text, walk))
            p *= math.prod(model.moves[a, b] for a, b in zip(walk, walk[1:]))
            for a, b in zip(walk, walk[1:]):
                moves[a, b] += p / total
    assert np.allclose(model.expected(texts)[1], moves)


def test_states_predict_unseen_texts_better_than_counts(spark):
    r = random.Random(6)
    kinds = [[a + b for a in "bcdfgh" for b in ends] for ends in (["ano", "ita", "os"],
                                                                  ["heit", "ung", "en"])]
    rows = [(i, " ".join(r.choice(kinds[i % 2]) for _ in range(60)), "s") for i in range(400)]
    scored = markov.score(spark, documents(spark, rows), F.col("doc_id") < 300).collect()
    unseen = [x for x in scored if not x.train]
    assert len(unseen) == 100 and all(x.train_tokens == 300 * 61 for x in scored)
    assert sum(x.score for x in unseen) > 0.85 * sum(x.base_score for x in unseen)


def test_language_model_on_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    scored = markov.score(spark, odd, F.col("doc_id") > 2).collect()
    assert len(scored) == odd.count() and all(math.isfinite(r.score) for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (1, 2, 4)} == {1}
    nothing = markov.score(spark, odd, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in nothing} == {(0, 0)}
    assert markov.score(spark, empty_documents(spark), F.lit(True)).count() == 0
