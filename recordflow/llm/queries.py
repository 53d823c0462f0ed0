"""The text operators applied to the tables of a folder, with production settings.

Each function takes a session and a folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    alignment, bpe, markov, mixing, ordered, quality, repair, secret_scan, simhash, spots,
    token_counts, toxicity, vector_codes, warc)
from recordflow.llm.common import fold
from recordflow.session import new_output_dir
from recordflow.sources.tables import read_table


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without a held-out fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.sentences")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints differ in at most four bits."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(spark, docs, shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                        "component_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs).select("doc_id", "source", "mix.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    shaped = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(shaped), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and compression measures of every document, and whether it is kept."""
    return quality.assess(read_table(spark, tables_dir, "documents"), ["doc_id"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, repeated pages as revisits."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(warc.records(read_table(spark, tables_dir, "pages")), path)
    read = warc.read_archives(spark, path)
    return read.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes",
                       "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"), "url", "start")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, tables_dir, "documents")
    both = bpe.encode(docs, _tokenizer(), ["doc_id"], decoded="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in token files written and read back."""
    path = new_output_dir(spark, "token_shards")
    repair.write_shards(read_table(spark, tables_dir, "documents"), _tokenizer(), path)
    return repair.read_documents(spark, path, with_ids=False)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next.

    Shows how well fingerprints survive an edit (``near_edited``) and tell texts apart
    (``near_next``).  Similar documents of the table share a ``group``, which is the smallest
    fingerprint among them; a document without similar ones has its own fingerprint there.
    """
    docs = read_table(spark, tables_dir, "documents")
    similar = spots.similar_texts(spark, docs)

    def compute(pairs: list[tuple[str, str]]) -> list[list]:
        rows = []
        before = following = None
        for text, after in pairs:
            cut = len(text) // 4
            edited = text[:len(text) - cut] + after[:cut]
            own = following if text is before else spots.signatures(text)
            other, following = spots.signatures(edited), spots.signatures(after)
            before = after
            rows.append((len(text), hashlib.sha256(edited.encode()).hexdigest(),
                         spots.digest(own), spots.digest(other), spots.likeness(own, other),
                         spots.likeness(own, following), len(own)))
        return [list(c) for c in zip(*rows)]

    edits = ordered.with_next(
        spark, docs, "doc_id", "text",
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_signatures bigint", compute)
    return edits.join(similar, "fingerprint", "left").select(
        *edits.columns, F.coalesce("group", "fingerprint").alias("group"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model of six in seven."""
    docs = read_table(spark, tables_dir, "documents")
    scored = markov.score(spark, docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment.align_documents(spark, docs, _tokenizer(), _tokenizer("piece_bpe_32k.model"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and what the codes lose."""
    return vector_codes.compress(spark, read_table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(spark, docs, _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
