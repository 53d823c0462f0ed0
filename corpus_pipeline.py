"""Prepares documents for training a language model, in stages that build on each other.

Toxic documents go, one document of each group of near duplicates stays, secrets are blacked
out, sources are interleaved to their target weights, and the texts become token ids.  Each
stage is written to the shared work folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import bpe, mixing, secret_scan, simhash, toxicity
from recordflow.llm.common import fold, saved
from recordflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, scores below 0.5.

    Each row is scored by its own text, so repeated rows share their fate.  Null and empty texts
    stay, and without both kinds of labels all do.
    """
    labels = read_table(spark, sf_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model, docs.columns, into="__toxicity")
    return scored.where(F.col("__toxicity.score") < 0.5).drop("__toxicity")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by four-word SimHashes up to 4 bits apart."""
    return simhash.deduplicate(spark, docs, shingle=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and lengths updated."""
    found = secret_scan.find_secrets(docs, into="__secrets")
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("__secrets")))
    length = F.when(F.size("__secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, written in the order of the mix.

    The order of the part files, then of the rows in them, is that of the mix.  Null sources are
    one source; null, empty and repeated rows take their places like all others.
    """
    mixed = mixing.mix(docs, into="__mix")
    return mixed.orderBy("__mix.slot", "__mix.place").drop("__mix")


def place_in_files(docs: DataFrame) -> list[Column]:
    """The number of the part file that holds a row, and the row's place in it.

    Null for rows that don't come from Parquet files.
    """
    file = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).try_cast("int")
    places = [file.alias("part"), F.col("_metadata.row_index").alias("row")]
    try:
        docs.select(*places)
    except AnalysisException:
        return [F.lit(None).cast("int").alias("part"), F.lit(None).cast("long").alias("row")]
    return places


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text.

    ``part`` and ``row`` say where the documents table holds a row, so sorting by both gives the
    order in which it was written.  Null and empty texts have no ids; repeated rows all stay.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    located = docs.select("doc_id", "source", "text", *place_in_files(docs))
    both = bpe.encode(located, tokenizer, located.columns, decoded="decoded")
    return both.select("part", "row", "doc_id", "source", "ids",
                       F.size("ids").cast("long").alias("n_tokens"),
                       (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("exact"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
