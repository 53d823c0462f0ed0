import pytest

import corpus_pipeline
from recordflow.llm import mixing
from recordflow.llm.common import saved
from tests.llm.cases import documents, empty_documents, odd_documents, prose


def test_stages_take_effect(spark, tables):
    token = "made-up-value-123"  # not a real credential
    twin = prose(1, 200)
    docs = documents(spark, [(1, twin, "a"), (2, twin, "b"),
                             (3, f"{prose(2, 90)} password={token} {prose(3, 90)}", "b")])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, tables)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, tables).collect()}
    assert token not in clean[3].text and clean[3].n_chars == len(clean[3].text)
    assert clean[1].text == twin


@pytest.mark.parametrize("make", [odd_documents, empty_documents])
def test_stages_keep_the_columns_of_any_table(spark, tables, make):
    docs = make(spark)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        if name != "tokens":
            assert found.columns == docs.columns
        assert found.count() <= docs.count()


def test_whole_pipeline(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert rows and all(r.exact for r in rows)


def test_the_last_table_tells_the_order_of_the_mix(spark, tables):
    docs = documents(spark, [(i, f"text {i} " * (i % 9), "abc"[i % 7 % 3]) for i in range(900)])
    order = [r.doc_id for r in mixing.mix(docs).orderBy("mix.slot", "mix.place").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = saved(spark, corpus_pipeline.mix_sources(spark, docs, tables), "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1
    found = corpus_pipeline.tokenize(spark, mixed, tables).orderBy("part", "row")
    assert [r.doc_id for r in found.collect()] == order
