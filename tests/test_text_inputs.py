"""Jobs run on folders of plain text files as they do on prepared tables."""

import os
import random
import re

import pytest
from recordflow.jobs import billing, sales, text
from recordflow.sources.lines import read_line_table
from recordflow.sources.tables import distinct_copies, read_table


@pytest.fixture(scope="module")
def text_folder(spark, tables, tmp_path_factory):
    """The line tables written as text, without lines read twice."""
    folder = tmp_path_factory.mktemp("text")
    for name in ("text_lines", "bill_lines", "order_detail_lines", "product_lines"):
        lines = distinct_copies(read_table(spark, tables, name), "line").select("line")
        lines.repartition(2).write.text(str(folder / name))
    return str(folder)


@pytest.mark.parametrize("job", [text.word_count, billing.billing_totals,
                                 sales.product_sales_summary])
def test_same_result_as_from_tables(spark, tables, text_folder, job):
    rows = lambda folder: sorted(map(tuple, job(spark, folder).collect()), key=repr)
    assert rows(text_folder) == rows(tables)


ENDS = [b"\n", b"\r", b"\r\n"]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("size", ["64", "128m"])
def test_lines_and_offsets_are_those_of_the_files(spark, tmp_path, seed, size):
    """All terminators, wherever a split cuts the file, and the text that looks like one."""
    r = random.Random(seed)
    parts = [b"", b"a", "é🙂".encode(), b"x" * 150, "a\x0c\u0085\u2028b".encode(), b" \t"]
    starts = [b"", "\ufeff".encode()]
    files = {f"{i}.txt": starts[i % 2] * (i > 1) + b"".join(
        r.choice(parts) + r.choice(ENDS[:3 if i else 1]) for _ in range(60))
        + r.choice([b"", b"last"]) for i in range(6)}
    files |= {"empty.txt": b"", "one.txt": b"\n", "carriage.txt": b"a\r\r\nb\r"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    want = {(name, m.start()): m.group(1).decode() for name, data in files.items()
            for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|$)", data) if m.group()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        rows = read_line_table(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(want)
    got = {(os.path.basename(r.file_name), r.byte_offset): r.line for r in rows}
    assert got == {k: v.removeprefix("\ufeff") for k, v in want.items()}
