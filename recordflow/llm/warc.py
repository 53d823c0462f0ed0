"""Web pages as WARC archives: writing them, and reading them back record by record.

An archive is read in pieces that start wherever the version line of a record appears, so
that many tasks can share one large file.  Such a line can also appear inside a page.  Every
piece therefore names its candidate successor, the offset where its record says it ends.  By
jumping along these offsets from the start of the file, only real records are reached; the
other pieces are put back into the record that holds them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import saved

VERSION, BLANK = "WARC/1.1\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            least_bytes: int = 0, broadcast_rows: int = 500_000) -> DataFrame:
    """One WARC record per page, as text: page_id, record.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is
    a response and the others revisit it, without their payload.  Rows that repeat that id
    are responses too.  A null page has an empty payload; a null id or URL has no header.
    Control characters and spaces in a URL are percent-encoded.  Up to ``broadcast_rows``
    payloads that occur more than once are sent to the pages, so that those stay in place;
    beyond that, both sides are shuffled.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    hashed = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                          payload.alias("payload"), sha1_base32(payload.cast("binary"))
                          .alias("digest"), F.octet_length(payload).alias("size"))
    repeated = (hashed.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    repeated = saved(pages.sparkSession, repeated, "repeated_payloads")
    if repeated.count() <= broadcast_rows:
        repeated = F.broadcast(repeated)
    linked = hashed.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    clean = F.regexp_replace(F.regexp_replace("url", "[\\x00-\\x1F]", "%0A"), " ", "%20")
    header = lambda key, value: F.when(value.isNotNull(), F.concat(
        F.lit(f"{key}: "), value, F.lit("\r\n"))).otherwise("")
    head = F.concat(
        F.lit(VERSION), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("page_id"))), header("WARC-Target-URI", clean),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return linked.select("page_id", F.concat(head, block, F.lit("\r\n\r\n")).alias("record"))


def write_archives(found: DataFrame, path: str) -> None:
    """Writes records to WARC files in a new folder, one file for each task."""
    # The writer ends each row with the record's last line feed.
    found.select(F.expr("left(record, length(record) - 1)")).write.text(path, lineSep="\n")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each version line, wherever it appears, in the order of ``split, n``."""
    return spark.read.text(path, lineSep=VERSION).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("n"), "value")


def _parsed(value: Column) -> dict[str, Column]:
    """What a record says about itself, and its payload as far as ``value`` holds it."""
    head = F.substring_index(value, BLANK, 1)
    field = lambda key, text, pattern="([^\\r]*)": F.nullif(F.regexp_extract(
        F.concat(F.lit("\n"), text), f"\\n{key}: {pattern}", 1), F.lit(""))
    length = field("Content-Length", head, "([0-9]{1,18})").cast("long")
    data = value.cast("binary")
    begin = F.octet_length(head) + len(BLANK)
    http = F.substring_index(F.substring(data, begin + 1, F.least(length, F.lit(65536)).cast("int"))
                             .cast("string"), BLANK, 1)
    skip = F.octet_length(http) + len(BLANK)
    payload = F.substring(data, begin + skip + 1, (length - skip).cast("int"))
    return {"record_type": field("WARC-Type", head), "url": field("WARC-Target-URI", head),
            "page_id": field("WARC-Record-ID", head, "<urn:page:([^>]*)>"),
            "refers_to": field("WARC-Refers-To", head, "<urn:page:([^>]*)>"),
            "declared_digest": field("WARC-Payload-Digest", head, "sha1:([A-Z2-7]*)"),
            "declared_bytes": field("Content-Length", http, "([0-9]{1,18})").cast("long"),
            # From the version line to the next record.
            "extent": len(VERSION) + begin + length + len(BLANK),
            "payload": payload}


def _reachable(pieces: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one file with the record they belong to: start and number of pieces."""
    pieces = pieces.sort_values(["split", "n"], ignore_index=True)
    size = pieces["size"].to_numpy()
    start = np.cumsum(size) - size + np.maximum(np.arange(len(size)) - 1, 0) * len(VERSION)
    end = start + pieces["extent"].fillna(-1).to_numpy().astype(np.int64)
    after = np.searchsorted(start[1:], end) + 1
    # Offsets that aren't a piece's start lead to the end, like that of the last record.
    off = (after >= len(start)) | (start[np.minimum(after, len(start) - 1)] != end)
    jump = np.append(np.where(off | (end <= start), len(start), after), len(start))
    real = np.zeros(len(start) + 1, dtype=bool)
    real[min(1, len(start))] = True
    for _ in range(len(start).bit_length()):
        real[jump[np.flatnonzero(real)]] = True
        jump = jump[jump]
    real = real[:-1]
    owner = np.maximum.accumulate(np.where(real, np.arange(len(start)), 0))
    parts = np.bincount(owner, minlength=len(start))[owner]
    return pieces[["file", "split", "n"]].assign(
        start=start[owner], real=real, parts=parts)[owner > 0]


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all WARC files in a folder.

    Returns file, start (byte offset), record_type, page_id, url, refers_to, payload_digest
    and payload_bytes, both measured on the payload that was read; a revisit has those of the
    payload it refers to, as its headers state them.  With ``payloads`` also payload (empty
    for revisits).  Version lines inside a page start no record.
    """
    value = F.col("value")
    parsed = _parsed(value)
    names = [k for k in parsed if k != "payload"]
    whole = F.octet_length(value) + len(VERSION) == parsed["extent"]
    # Files can be cut differently each time they are read, so pieces are numbered and saved once.
    pieces = saved(spark, _pieces(spark, path).select(
        "file", "split", "n", "value", F.octet_length(value).alias("size"),
        *[parsed[k].alias(k) for k in names],
        F.when(whole, sha1_base32(parsed["payload"])).alias("payload_digest"),
        F.when(whole, F.octet_length(parsed["payload"])).cast("long").alias("payload_bytes")),
        "warc_pieces")
    key = ["file", "split", "n"]
    chain = saved(spark, pieces.select(*key, "size", "extent").groupBy("file").applyInPandas(
        _reachable, "file string, split long, n long, start long, real boolean, parts long"),
        "warc_index")
    # Pages that hold a version line are put together again from their pieces.
    broken = chain if payloads else chain.where("parts > 1")
    joined = (broken.select(*key, "start").join(pieces.select(*key, "value"), key)
              .groupBy("file", "start")
              .agg(F.array_sort(F.collect_list(F.struct("split", "n", "value"))).alias("all"))
              .select("file", "start", F.array_join("all.value", VERSION).alias("value")))
    payload = _parsed(value)["payload"]
    mended = joined.select("file", "start", payload.alias("payload"),
                           sha1_base32(payload).alias("mended_digest"),
                           F.octet_length(payload).cast("long").alias("mended_bytes"))
    revisit = F.col("record_type") == "revisit"
    first = lambda a, b, c: F.when(revisit, F.col(a)).otherwise(F.coalesce(b, c))
    records = chain.where("real").join(pieces.drop("value", "size", "extent"), key)
    return (records.join(mended, ["file", "start"], "left").select(
        "file", "start", "record_type", "page_id", "url", "refers_to",
        first("declared_digest", "mended_digest", "payload_digest").alias("payload_digest"),
        first("declared_bytes", "mended_bytes", "payload_bytes").alias("payload_bytes"),
        *(["payload"] if payloads else [])))
