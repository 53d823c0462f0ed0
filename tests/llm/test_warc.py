import base64
import hashlib

import pytest

from recordflow.llm import warc
from recordflow.session import new_output_dir

# Made-up pages; some hold text that looks like the start of a record.
INNER = "aWARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nx"
PAGES = [(1, "http://a/1", INNER), (2, "http://a/b c\n", "WARC/1.1\r\n"), (3, None, None),
         (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 3), (6, "u", "WARC/1.1\r\n"),
         (None, "u", "no id"), (8, "u", "<p>long</p>" * 20_000), (9, "u", INNER), (9, "u", INNER)]


@pytest.mark.parametrize("split", ["128m", "3k"])
def test_pages_survive_the_archive(spark, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        path = new_output_dir(spark, "warc")
        pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(2)
        warc.write_archives(warc.records(pages), path)
        rows = warc.read_archives(spark, path, payloads=True).collect()
        light = warc.read_archives(spark, path).drop("file").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(light) == len(PAGES)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in [*rows, *light]:
        whole = html[None if r.page_id is None else int(r.page_id)]
        assert r.payload_bytes == len(whole)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
    for r in rows:
        if r.record_type == "response":
            assert bytes(r.payload) == html[None if r.page_id is None else int(r.page_id)]
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [
        ("4", "3"), ("6", "2"), ("9", "1"), ("9", "1")]


def test_short_payloads_need_not_be_revisits_and_no_pages_give_no_records(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    records = warc.records(pages, least_bytes=11).where("record like '%revisit%'")
    assert sorted(r.page_id for r in records.collect()) == [9, 9]
    path = new_output_dir(spark, "warc")
    warc.write_archives(warc.records(pages.limit(0)), path)
    assert warc.read_archives(spark, path).count() == 0


def test_digests_survive_another_number_of_cores(spark):
    """Files are then cut differently between the first read and the result."""
    pages = spark.createDataFrame(PAGES * 30, "page_id long, url string, html string").coalesce(1)
    path = new_output_dir(spark, "warc")
    warc.write_archives(warc.records(pages.where("page_id <> 8")), path)
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        read = warc.read_archives(spark, path)
        spark.conf.set("spark.sql.files.minPartitionNum", "23")
        rows = read.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == 30 * (len(PAGES) - 2)
    assert all(r.payload_digest and r.payload_bytes is not None for r in rows)
