"""Physical plans: no Python in the hot path, aggregation before the join, pruned scans."""

from __future__ import annotations

from recordflow.jobs import billing, messages, sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_aggregate_runs_before_join(spark, tables):
    from recordflow.plans import sales as plan
    from recordflow.sources.tables import read_table
    od = read_table(spark, tables, "order_detail_lines")
    pl = read_table(spark, tables, "product_lines")
    df = plan.product_sales_summary(plan.sales_totals(plan.valid_sales(od)),
                                    plan.catalog_entries(plan.parse_products(pl)))
    text_plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text_plan.index("Join LeftOuter")
    assert "Aggregate [product_id" in text_plan[join_at:]


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(messages.topic_partition_offsets(spark, tables))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" \
        in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, tables):
    for job, partial in [(sales.product_sales_totals, "partial_sum"),
                         (text.word_count, "partial_count"),
                         (billing.billing_totals, "partial_sum")]:
        plan = _plan(job(spark, tables))
        assert partial in plan, job.__name__


def test_partition_windows_are_split_into_chunks(spark, tables):
    import re
    plan = _plan(messages.late_messages(spark, tables))
    assert re.search(r"hashpartitioning\(topic#\d+, partition#\d+, _chunk#\d+L", plan)
