from pyspark.sql import functions as F

from recordflow.llm import toxicity
from tests.llm.cases import documents, empty_documents, odd_documents, prose


def _labelled(spark, n=300):
    """Made-up texts; 'blorgface' stands for an insult."""
    rows, labels = [], []
    for i in range(n):
        toxic = i % 5 == 0
        text = prose(i, 60) + (" You are a blorgface." if toxic else " You are a baker.")
        rows.append((i, text + " " + prose(i + n, 20), "s"))
        labels.append((i, int(toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_finds_toxic_documents_it_has_not_seen_and_the_sentence(spark):
    docs, labels = _labelled(spark)
    model = toxicity.fit(docs, labels.where("doc_id < 200"))
    rows = (toxicity.score(docs, model, ["doc_id", "text"]).join(labels, "doc_id")
            .where("doc_id >= 200").collect())
    assert all((r.toxicity.score >= 0.5) == bool(r.toxic) for r in rows)
    for r in rows:
        found = [r.text.encode()[s.start:s.end].decode() for s in r.toxicity.sentences]
        assert [("blorgface" in f) for f in found] == [True] * r.toxic


def test_odd_and_empty_tables(spark):
    docs, labels = _labelled(spark)
    model = toxicity.fit(docs, labels)
    odd = odd_documents(spark)
    scored = toxicity.score(odd, model, odd.columns)
    assert scored.columns == [*odd.columns, "toxicity"]
    rows = scored.collect()
    assert len(rows) == odd.count() and all(0 <= r.toxicity.score < 0.5 for r in rows)
    assert toxicity.score(empty_documents(spark), model, ["doc_id"]).count() == 0


def test_without_both_labels_nothing_is_toxic(spark):
    docs, labels = _labelled(spark, 20)
    none = labels.withColumn("toxic", F.lit(None).cast("int"))
    for known in (labels.where("toxic = 0"), none, labels.limit(0)):
        model = toxicity.fit(docs, known)
        assert toxicity.score(docs, model, ["doc_id"]).where("toxicity.score >= 0.5").count() == 0


def test_very_long_clean_texts_stay_clean(spark):
    docs, labels = _labelled(spark)
    clean = docs.join(labels, "doc_id").where("toxic = 0").select("text").collect()
    long = " ".join(r.text for r in clean) * 60
    texts = documents(spark, [(1, long, "s"), (2, long + " You are a blorgface.", "s")])
    for known, want in ((labels, {1: False, 2: True}), (labels.limit(0), {1: False, 2: False})):
        model = toxicity.fit(docs, known)
        rows = toxicity.score(texts, model, ["doc_id"]).collect()
        assert {r.doc_id: r.toxicity.score >= 0.5 for r in rows} == want


def test_noisy_or_of_sentences():
    model = toxicity.ToxicityModel(-4.0, {"bad": 4.5, "rude": 3.5, "odd": 1.0})
    p = lambda z: 1 / (1 + 2.718281828459045 ** -z)
    for text, sentences in (("Bad. A rude one! odd", [0.5, -0.5]), ("odd\nodd. x", [-3.0]),
                            ("", [-4.0]), ("odd odd. Odd", [-2.0])):
        clean = 1.0
        for z in sentences:
            clean *= 1 - p(z)
        assert abs(model.score(text, model.word_weights())[0] - (1 - clean)) < 1e-12
