"""Jobs without expected SQL, checked against exact or brute-force results."""

from __future__ import annotations

import os

import duckdb

from recordflow.jobs import messages, streams, text


def test_distinct_estimates_within_five_percent(spark, tables_small):
    lines = text.approx_distinct_lines(spark, tables_small).collect()[0].distinct_lines
    words = text.approx_distinct_words(spark, tables_small).collect()[0].distinct_words
    exact_lines = text.line_frequency(spark, tables_small).count()
    exact_words = text.word_count(spark, tables_small).count()
    assert abs(lines - exact_lines) <= 0.05 * exact_lines
    assert abs(words - exact_words) <= 0.05 * exact_words


def test_heavy_hitters_meet_their_bounds(spark, tables_small):
    exact = {r.word: r["count"] for r in text.word_count(spark, tables_small).collect()}
    total = sum(exact.values())
    hot = {r.word: r.est_count for r in text.heavy_hitter_words(spark, tables_small).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(hot)
    assert all(exact[w] >= 0.0005 * total for w in hot)
    assert all(abs(hot[w] - exact[w]) <= 0.0005 * total for w in hot)


def _log_rows(tables_dir, topics):
    quoted = ", ".join(f"'{t}'" for t in topics)
    return duckdb.sql(
        'SELECT topic, "partition", "offset", key, value FROM '
        f"read_parquet('{tables_dir}/message_log.parquet') WHERE topic IN ({quoted})"
    ).fetchall()


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_string_consumers_match_brute_force(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    rows = _log_rows(tables_dir, ["TestTopic", "boot.t"])
    want = {(t, p, o): (_text(k), _text(v)) for t, p, o, k, v in rows}
    got = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in streams.consume_strings(spark, tables_dir).collect()}
    assert got == want
    consumer = {(r.partition, r.offset): r.log_line
                for r in messages.consumer_log_lines(spark, tables_dir).collect()}
    assert consumer == {
        (p, o): f"offset = {o}, key = {k if k is not None else 'null'}, "
                f"value = {v if v is not None else 'null'}"
        for (t, p, o), (k, v) in want.items() if t == "TestTopic"}
    receiver = {(r.partition, r.offset): r.log_line
                for r in messages.receiver_log_lines(spark, tables_dir).collect()}
    assert receiver == {(p, o): f"received payload='{v if v is not None else 'null'}'"
                        for (t, p, o), (k, v) in want.items() if t == "boot.t"}


def test_collapsed_products_match_brute_force(spark, tables_small):
    from recordflow.jobs import sales
    rows = sales.parse_product_lines(spark, tables_small).collect()
    want = {}
    for r in rows:
        want.setdefault(r.product_id, []).append((r.product_name, r.product_number))
    got = {r.product_id: [tuple(e) for e in r.products]
           for r in sales.collapsed_products(spark, tables_small).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_report_lines_list_every_catalog_entry(spark, tables_small):
    from recordflow.jobs import sales
    collapsed = {r.product_id: r.products
                 for r in sales.collapsed_products(spark, tables_small).collect()}
    summary = {r.product_id: r for r in sales._summary(spark, tables_small).collect()}
    report = {r.product_id: r.report_line
              for r in sales.product_sales_report_text(spark, tables_small).collect()}
    assert set(report) == set(summary)
    for pid, line in report.items():
        prefix = "".join(f"{pid}, {name}, {number}, "
                         for name, number in collapsed.get(pid, []))
        assert line.startswith(prefix + f"{summary[pid].total_qty}, ")
        assert float(line.rsplit(", ", 1)[1]) == summary[pid].total_amount
