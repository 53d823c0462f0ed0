"""Written outputs read back in file-name order keep the order each job promises."""

from __future__ import annotations

import glob
import os

from recordflow.jobs import billing, flights, sales, text


def _check_calendar(rows):
    keys = [(r.month, -r.day_of_week) for r in sorted(rows, key=lambda r: r.position)]
    assert keys == sorted(keys)
    assert sorted(r.position for r in rows) == list(range(len(rows)))


def test_flights_by_calendar(spark, tables, out_dir):
    rows = flights.flights_by_calendar(spark, tables, out_dir).collect()
    assert rows
    _check_calendar(rows)
    assert len(rows) == flights.parse_flight_lines(spark, tables).count()


def test_flight_origins_text_follows_calendar_order(spark, tables, out_dir):
    rows = flights.flight_origins_by_calendar(spark, tables, out_dir).collect()
    origins = [r.origin or "" for r in sorted(rows, key=lambda r: r.position)]
    written = []
    for path in sorted(glob.glob(os.path.join(out_dir, "origins", "part-*"))):
        with open(path, encoding="utf-8") as f:
            written += f.read().split("\n")[:-1]
    assert written == origins


def test_calendar_layout_files(spark, tables, out_dir):
    rows = flights.flight_calendar_layout(spark, tables, files=4, out=out_dir).collect()
    parts = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out_dir, "part-*")))
    assert len(parts) <= 4
    ordered = []
    for r in rows:
        assert r.bucket == min(max(r.slot * 4 // 84, 0), 3)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.bucket, []).append(r)
    for b in sorted(by_file):
        ordered += sorted(by_file[b], key=lambda r: r.position)
    keys = [(r.month, -r.day_of_week) for r in ordered]
    assert keys == sorted(keys)


def test_billing_report_is_one_sorted_file(spark, tables, out_dir):
    rows = billing.billing_report_text(spark, tables, out_dir).collect()
    files = glob.glob(os.path.join(out_dir, "part-*"))
    assert len(files) == 1
    lines = [r.report_line for r in sorted(rows, key=lambda r: r.position)]
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert len(lines) == billing.billing_totals(spark, tables).count()


def test_line_frequency_report(spark, tables, out_dir):
    rows = line_rows = text.line_frequency_report_text(spark, tables, out_dir).collect()
    assert len(glob.glob(os.path.join(out_dir, "part-*"))) == 1
    ordered = [r.line.encode("utf-8") for r in sorted(line_rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered)
    freq = {r.line: r["count"] for r in text.line_frequency(spark, tables).collect()}
    assert {r.line: int(r.report_line.rsplit("\t", 1)[1]) for r in rows} == freq


def test_existing_output_folder_fails(spark, tables, out_dir):
    billing.billing_report_text(spark, tables, out_dir)
    try:
        billing.billing_report_text(spark, tables, out_dir)
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)
    else:
        raise AssertionError("writing into an existing folder must fail")


def test_secondary_sort_layout(spark, tables, out_dir):
    rows = sales.secondary_sort_product_records(spark, tables, out_dir, partitions=3).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.part_no, []).append(r)
    seen_ids = {}
    for part, rs in by_part.items():
        rs.sort(key=lambda r: r.position)
        assert [r.position for r in rs] == list(range(len(rs)))
        prev = None
        for r in rs:
            assert seen_ids.setdefault(r.product_id, part) == part
            if prev is not None and prev.product_id == r.product_id:
                assert prev.record_type <= r.record_type
            elif prev is not None:
                assert all(x.product_id != prev.product_id for x in rs[rs.index(r):])
            prev = r


def test_line_numbers_survive_split_files(spark, tmp_path):
    from recordflow.sinks.files import read_text_indexed
    folder = tmp_path / "texts"
    folder.mkdir()
    # made-up lines of varied length, with an empty line and non-ASCII text
    lines = [("é" * (i % 7)) + f"line {i}" + (" x" * (i % 13)) for i in range(3000)] + [""]
    for name in ("a.txt", "b.txt"):
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        back = read_text_indexed(spark, str(folder))
        assert back.rdd.getNumPartitions() > 10
        got = {(r.out_file, r.line_no): r.value for r in back.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {(name, i): v for name in ("a.txt", "b.txt") for i, v in enumerate(lines)}
    assert got == want


def test_layers_hold_the_quarantines(spark, tables, tmp_path):
    from recordflow.plans import billing as billing_plan

    def rows_of(df):
        return sorted(map(tuple, df.collect()))
    bills_out, flights_out = str(tmp_path / "bills"), str(tmp_path / "flights")
    totals = billing.billing_totals(spark, tables, bills_out)
    assert rows_of(totals) == rows_of(
        billing_plan.billing_totals(billing.parse_bill_lines(spark, tables)))
    assert rows_of(billing.billing_quarantine(spark, bills_out)) == rows_of(
        billing.bill_line_errors(spark, tables))
    flights.flights_by_calendar(spark, tables, flights_out)
    assert rows_of(flights.flight_quarantine(spark, flights_out)) == rows_of(
        flights.flight_line_errors(spark, tables))


def test_layout_counts_each_line_once(spark, tables_odd, out_dir):
    rows = flights.flight_calendar_layout(spark, tables_odd, out=out_dir)
    assert rows.count() == rows.select("file_name", "byte_offset").distinct().count() \
        == flights.parse_flight_lines(spark, tables_odd).count()


def test_task_of_a_calendar_file_only_sorts(spark):
    from recordflow.plans import flights as plan
    from tests.lines import line_table
    lines = line_table(spark, ["2024,2,4,8,5,-3,AAA,BBB,7L", "2024,1,4,8,5,-3,AAA,BBB,7L"], copies=[0])
    laid = plan.calendar_layout(plan.parse_flights(lines), 4)
    assert [(r.month, r.bucket) for r in laid.collect()] == [(1, 0), (2, 0)]
    steps = laid._jdf.queryExecution().optimizedPlan().toString().split("\n")
    at = [next(i for i, s in enumerate(steps) if name in s)
          for name in ("Sort", "Repartition", "Aggregate")]
    assert at == sorted(at)


def test_one_file_is_copied_from_ranges_sorted_by_many_tasks(spark, tmp_path):
    from pyspark.sql import functions as F
    from recordflow.sinks.files import write_sorted_single_file
    out = str(tmp_path / "report")
    rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted_single_file(rows, out, F.concat_ws(" ", "n", F.spark_partition_id()), ["n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        written = [tuple(map(int, line.split())) for line in f]
    assert [n for n, _ in written] == list(range(20_000))
    assert len({task for _, task in written}) > 1
