"""Message topics: Kafka when it is deployed, or a landing folder of envelope rows.

Both transports expose Spark's Kafka source schema (``envelope``): key, value,
topic, partition, offset, timestamp, timestampType.

* Kafka: the functions only pass options to Spark's Kafka connector, which must
  be on the classpath.
* Landing folder: Parquet files of envelope rows, read in batch or with the file
  stream source.  Appending assigns each message a partition and the next offsets
  of that partition; one writer at a time may append to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.sinks.batches import _path as _hadoop_path
from recordflow.sinks.batches import committed_batch_ids, path_exists, write_batch
from recordflow.sources.tables import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp",
                    "timestampType")
CREATE_TIME = 0
ENDS_SCHEMA = "topic string, partition int, _base long"


# ----------------------------------------------------------------- Kafka

def kafka_reader(spark: SparkSession, bootstrap_servers: str, topics, starting: str = "latest",
                 streaming: bool = True, **options):
    """A Kafka source (stream or bounded read) subscribed to ``topics``."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = (reader.option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader


def kafka_writer(df: DataFrame, bootstrap_servers: str, topic: str | None = None, **options):
    """A Kafka sink for rows with key, value and, without ``topic``, a topic column."""
    writer = (df.writeStream if df.isStreaming else df.write).format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer


def person_sequence(spark: SparkSession, n: int = 10) -> DataFrame:
    """People ``first<i>``, ``last<i>``, age ``i`` for i = 1..n, generated by the cluster.

    A smoke-test source for a person topic: ``person_messages`` of it publishes
    the classic ten demo people.
    """
    i = F.col("id")
    return spark.range(1, n + 1).select(
        F.concat(F.lit("first"), i.cast("string")).alias("first"),
        F.concat(F.lit("last"), i.cast("string")).alias("last"), i.cast("int").alias("age"))


# ----------------------------------------------------------------- landing folders

def log_data(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of a message log (a landing folder's data or a Parquet log file)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_log(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A message log folder as a stream; files added later arrive in later batches."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In the path, a pattern also matches logs stored as folders of part files.
    return reader.parquet(f"{folder}/{file_glob}" if file_glob else folder)


def _ends(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The next offset of each topic partition of a landing folder, and the number of its next
    append.  Only a log without saved ends is read for them."""
    past = committed_batch_ids(spark, f"{root.rstrip('/')}/ends")
    if past:
        number, path = past[-1]
        return spark.read.schema(ENDS_SCHEMA).parquet(path), number + 1
    if path_exists(spark, log_data(root)):
        return read_log(spark, log_data(root)).groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("_base")), 0
    return spark.createDataFrame([], ENDS_SCHEMA), 0


def append_messages(spark: SparkSession, messages: DataFrame, root: str,
                    topic: str | None = None, partitions: int = 1) -> str:
    """Appends messages (key, value and a topic column or ``topic``) to a landing folder.

    A keyed message goes to the partition of its key's hash; keyless messages are
    spread round-robin.  Offsets continue each partition's log, whose end is saved with every
    append, so earlier messages aren't read again.  The batch is first
    staged so that numbering runs over a stable order: every staged file numbers
    its own rows, and only per-file counts are ordered centrally.  Returns the
    folder holding the log data.
    """
    if topic is not None:
        messages = messages.withColumn("topic", F.lit(topic))
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    messages.select("key", "value", "topic").write.parquet(staging)
    staged = spark.read.parquet(staging).select(
        "key", "value", "topic", F.col("_metadata.file_name").alias("_f"),
        F.col("_metadata.row_index").alias("_r"))
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))
                  ).otherwise(F.pmod(F.col("_r"), F.lit(partitions)))
    staged = staged.withColumn("partition", part.cast("int"))
    in_file = Window.partitionBy("_f", "topic", "partition").orderBy("_r")
    staged = staged.withColumn("_i", F.row_number().over(in_file) - 1)
    counts = staged.groupBy("_f", "topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_f").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    data = log_data(root)
    ends, number = _ends(spark, root)
    added = counts.groupBy("topic", "partition").agg(F.sum("_n").alias("_added"))
    # Saved first: an append that fails after this leaves a gap, never the same offsets twice.
    write_batch(ends.join(added, ["topic", "partition"], "full").select(
        "topic", "partition", (F.coalesce("_base", F.lit(0)) + F.coalesce("_added", F.lit(0)))
        .alias("_base")).coalesce(1), f"{root.rstrip('/')}/ends", number)
    out = (staged.join(counts.drop("_n"), ["_f", "topic", "partition"])
           .join(ends, ["topic", "partition"], "left"))
    out = out.select(
        "key", "value", "topic", "partition",
        (F.coalesce("_base", F.lit(0)) + F.col("_before") + F.col("_i")).cast("long")
        .alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(CREATE_TIME).alias("timestampType"))
    out.write.mode("append").parquet(data)
    fs, staged_path = _hadoop_path(spark, staging)
    fs.delete(staged_path, True)  # the staging folder was created above, in this call
    return data
