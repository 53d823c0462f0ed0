"""Runnable streaming jobs over a folder of tables treated as landing files.

Each job streams one table's files from the folder (``<table>.parquet`` and any
``<table>_<number>.parquet`` landing later, each a file or a folder of part files), runs with the given trigger and returns
the job's current result.  By default the trigger drains what has arrived and
stops; with an interval trigger (``recordflow.streaming.runner.MICRO_BATCH_INTERVAL``)
the call runs until the query is stopped.  Calling a job again with the same ``out``
folder resumes from its checkpoints: nothing already counted is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.core import where_derived
from recordflow.functions.numbers import exact_amount
from recordflow.functions.text import split_words
from recordflow.plans import billing, messages, sales
from recordflow.session import new_output_dir
from recordflow.sources.tables import LINE_KEY, read_table
from recordflow.sources.topics import read_log, stream_log
from recordflow.streaming import consumers, ingest, running
from recordflow.streaming.runner import DRAIN, drain

TEXT = "text_lines"
BILLS = "bill_lines"
ORDER_DETAIL = "order_detail_lines"
PRODUCTS = "product_lines"
LOG = "message_log"


def _files(tables_dir: str, name: str) -> str:
    """All files of one table in a landing folder, for a bounded read."""
    return f"{tables_dir.rstrip('/')}/{_file(name)}"


def _file(name: str) -> str:
    """The pattern of a table's files and folders: no other table's name may match it."""
    return f"{{{name},{name}_[0-9]*}}.parquet"


def word_count_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Word counts kept up to date as text files arrive."""
    out = out or new_output_dir(spark, "word_count_stream")
    lines = running.unique_lines(
        running.stream_lines(spark, tables_dir, _file(TEXT)), "line")
    counts = lines.select(F.explode(split_words("line")).alias("word")).groupBy("word").count()
    q = running.start_update_log(counts, out, f"{out}/checkpoint", trigger or DRAIN)
    drain(q)
    return running.current_result(spark, out, ["word"], "word string, count long")


def line_frequency_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Whole-line frequencies kept up to date as text files arrive."""
    out = out or new_output_dir(spark, "line_frequency_stream")
    lines = running.unique_lines(
        running.stream_lines(spark, tables_dir, _file(TEXT)), "line")
    counts = lines.groupBy("line").count()
    q = running.start_update_log(counts, out, f"{out}/checkpoint", trigger or DRAIN)
    drain(q)
    return running.current_result(spark, out, ["line"], "line string, count long")


def billing_totals_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Bill totals per customer and room kept up to date; malformed lines quarantined."""
    out = out or new_output_dir(spark, "billing_totals_stream")
    lines = running.stream_lines(spark, tables_dir, _file(BILLS))
    # Copies are dropped after the invalid lines are picked, so only those are remembered.
    quarantine = where_derived(
        billing.parsed_bill_lines(lines), "_p", F.col("_p.bad_token").isNotNull(),
        ["file_name", "byte_offset", "line"]).drop("tokens").dropDuplicates(list(LINE_KEY))
    q1 = consumers.start_consumer(quarantine, f"{out}/quarantine", f"{out}/checkpoint",
                                  "quarantine", trigger or DRAIN)
    parsed = billing.parsed_bill_lines(running.unique_lines(lines, "line"))
    bills = billing.bill_total(billing.bills_of(parsed))
    totals = bills.groupBy("cust_name", "room_no").agg(F.sum("bill_total").alias("total_bill"))
    q2 = running.start_update_log(totals, out, f"{out}/checkpoint/totals", trigger or DRAIN)
    drain(q1, q2)
    return running.current_result(spark, out, ["cust_name", "room_no"],
                                  "cust_name string, room_no string, total_bill long")


def product_sales_summary_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """The sales summary kept up to date as order detail files arrive.

    Only totals are logged.  The catalog is joined when the result is read, so a product
    listed after its first sale gets its name.
    """
    out = out or new_output_dir(spark, "product_sales_summary_stream")
    lines = running.stream_lines(spark, tables_dir, _file(ORDER_DETAIL))
    quarantine = where_derived(
        sales.parsed_sales(lines), "_p", F.col("_p.reason").isNotNull(),
        ["file_name", "byte_offset", "line"]).select(
        "file_name", "byte_offset", "line", "reason").dropDuplicates(list(LINE_KEY))
    q1 = consumers.start_consumer(quarantine, f"{out}/quarantine", f"{out}/checkpoint",
                                  "quarantine", trigger or DRAIN)
    parsed = sales.parsed_sales(running.unique_lines(lines, "line"))
    good = where_derived(parsed, "_p", F.col("_p.reason").isNull(), []).select(
        "product_id", "order_qty", F.col("_total_text").cast("double").alias("line_total"),
        exact_amount(F.col("_total_text")).alias("line_amount"))
    totals = good.groupBy("product_id").agg(
        F.sum(F.col("order_qty").cast("long")).alias("total_qty"),
        sales.total_amount(F.col("line_amount"), F.col("line_total")).alias("total_amount"))

    q2 = running.start_update_log(totals, out, f"{out}/checkpoint/totals", trigger or DRAIN)
    drain(q1, q2)
    current = running.current_result(spark, out, ["product_id"],
                                     "product_id int, total_qty long, total_amount double")
    catalog = sales.catalog_entries(sales.parse_products(
        spark.read.parquet(_files(tables_dir, PRODUCTS))))
    return sales.product_sales_summary(current, catalog)


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_log(spark, tables_dir, _file(LOG))


def ingest_people_stream(spark: SparkSession, tables_dir: str, out: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Person messages streamed into the person table; undecodable ones quarantined."""
    out = out or new_output_dir(spark, "person_table")
    q = ingest.start_ingest(_message_stream(spark, tables_dir), out, f"{out}/checkpoint",
                            trigger or DRAIN)
    drain(q)
    return ingest.person_table(spark, out)


def ingest_people_fan_out(spark: SparkSession, tables_dir: str, out: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Per batch, people to the person table and one log line each to a message log."""
    out = out or new_output_dir(spark, "person_fan_out")
    q = ingest.start_ingest(_message_stream(spark, tables_dir), f"{out}/table",
                            f"{out}/checkpoint", trigger or DRAIN, log=f"{out}/log")
    drain(q)
    return ingest.ingest_log(spark, f"{out}/log")


def ingest_people_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Person messages upserted by id into a keyed table; returns the rows messages produced."""
    target = target or new_output_dir(spark, "person_keyed")
    q = ingest.start_upsert(_message_stream(spark, tables_dir), target, f"{target}/checkpoint",
                            trigger or DRAIN)
    drain(q)
    versions = ingest.keyed_versions(spark, target)
    return versions.where(F.col("from_messages")).drop("from_messages")


def people_ingest_audit(spark: SparkSession, tables_dir: str, out: str | None = None
                        ) -> DataFrame:
    """Ingests the person topic, then checks the table: counts, age sum and flags."""
    table = ingest_people_stream(spark, tables_dir, out)
    return table.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
        F.coalesce(F.sum(F.col("age").cast("long")), F.lit(0)).alias("age_sum"),
        F.coalesce(F.bool_and("active"), F.lit(True)).alias("all_active"),
        F.coalesce(F.bool_and(F.col("created") == F.col("updated")), F.lit(True))
        .alias("times_equal"))


STRINGS_SCHEMA = "topic string, partition int, offset long, key string, value string"


def consume_strings(spark: SparkSession, tables_dir: str, out: str | None = None,
                    consumer: str = "strings", trigger: dict | None = None) -> DataFrame:
    """The two string topics consumed from the earliest offset by a named consumer.

    Run again with the same ``out`` it resumes after the last message it processed.
    """
    out = out or new_output_dir(spark, "consume_strings")
    rows = messages.consume_strings(_message_stream(spark, tables_dir))
    q = consumers.start_consumer(rows, f"{out}/rows", f"{out}/checkpoint", consumer,
                                 trigger or DRAIN)
    drain(q)
    return consumers.consumed(spark, f"{out}/rows", STRINGS_SCHEMA)


def replay_boot_topic(spark: SparkSession, tables_dir: str, out: str | None = None,
                      consumer: str = "boot", trigger: dict | None = None) -> DataFrame:
    """The listener's topic replayed from its earliest offset as a checkpointed stream."""
    from recordflow.sources.tables import ENVELOPE_SCHEMA
    out = out or new_output_dir(spark, "replay_boot")
    rows = messages.on_topics(_message_stream(spark, tables_dir), messages.BOOT_TOPIC)
    q = consumers.start_consumer(rows, f"{out}/rows", f"{out}/checkpoint", consumer,
                                 trigger or DRAIN)
    drain(q)
    return consumers.consumed(spark, f"{out}/rows", ENVELOPE_SCHEMA)


COMPACTED_SCHEMA = "partition int, key binary, value binary, offset long, timestamp timestamp"


def compacted_boot_topic(spark: SparkSession, tables_dir: str, out: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """The current value of each key of the listener's topic, kept up to date as messages arrive.

    The newest message of a key is the one with the largest offset, in whatever order they
    arrive; a null value deletes the key.  Each batch writes the keys it changed.
    """
    out = out or new_output_dir(spark, "compacted_boot")
    newest = messages.latest_values(_message_stream(spark, tables_dir))
    drain(running.start_update_log(newest, out, f"{out}/checkpoint", trigger or DRAIN))
    current = running.current_result(spark, out, ["partition", "key"], COMPACTED_SCHEMA)
    return current.where(F.col("value").isNotNull())


def subscribe_strings_latest(spark: SparkSession, tables_dir: str, out: str | None = None,
                             consumer: str = "strings-latest", trigger: dict | None = None
                             ) -> DataFrame:
    """The string topic consumed from its latest offset on first start, then resumed.

    On the first start the end of every partition of the log is saved beside the
    checkpoint, and only messages after it are consumed: those of ``message_log_later``
    and of log files that land afterwards.  Later starts continue from the checkpoint.
    """
    out = out or new_output_dir(spark, "subscribe_strings_latest")
    log = read_log(spark, _files(tables_dir, LOG))
    starts = consumers.start_positions(spark, messages.on_topics(log, messages.STRING_TOPIC),
                                       f"{out}/checkpoint", consumer, "latest")
    arriving = stream_log(spark, tables_dir, f"{{{LOG},{LOG}_[0-9]*,{LOG}_later}}.parquet")
    stream = consumers.from_positions(arriving, starts)
    rows = messages.consume_strings(stream, [messages.STRING_TOPIC])
    q = consumers.start_consumer(rows, f"{out}/rows", f"{out}/checkpoint", consumer,
                                 trigger or DRAIN)
    drain(q)
    return consumers.consumed(spark, f"{out}/rows", STRINGS_SCHEMA)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each named consumer has not processed, per topic partition.

    Measured against the positions the consumers saved, without consuming anything.  A
    partition without a saved position is unread.
    """
    return consumers.consumer_lag(read_log(spark, _files(tables_dir, LOG)),
                                  read_table(spark, tables_dir, "consumer_positions"))
