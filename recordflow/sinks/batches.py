"""Per-micro-batch outputs that a replayed batch cannot duplicate.

``foreachBatch`` sinks are at-least-once: after a failure the last batch runs again
with the same batch id.  Each batch writes into its own folder
``<root>/batch=<id>/attempt=<uuid>``; after the write succeeds a ``_COMMITTED`` marker
file commits the attempt (Spark readers skip files starting with ``_``), a batch
that already has a committed attempt is skipped, and readers use one committed
attempt per batch.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMMIT_MARKER = "_COMMITTED"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def _committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for name in _children(spark, batch_dir, "attempt="):
        if path_exists(spark, f"{batch_dir}/{name}/{COMMIT_MARKER}"):
            return f"{batch_dir}/{name}"
    return None


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Writes ``df`` as batch ``batch_id`` unless that batch is already committed.

    Adds a ``_batch`` column (except for text) so readers can order versions.
    Returns True when this call wrote the batch.
    """
    spark = df.sparkSession
    target = batch_dir(root, batch_id)
    if _committed_attempt(spark, target) is not None:
        # The batch must still be read: its state is saved as it is, and a restarted
        # query fails for good if that is missing.
        df.write.format("noop").mode("overwrite").save()
        return False
    if fmt != "text":
        df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
    attempt = f"{target}/attempt={uuid.uuid4().hex}"
    df.write.format(fmt).save(attempt)
    mark_committed(spark, attempt)
    return True


def claim(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Ties a batch log to the query with this checkpoint, whose batch numbers it uses.

    Another query counts its own batches from 0, so its rows would be taken for batches
    already written.  It fails here instead.
    """
    name = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:32]
    owners = _children(spark, root, "_owner=")
    if owners and owners != [f"_owner={name}"]:
        raise ValueError(f"{root} belongs to a query with another checkpoint than {checkpoint}; "
                         "give each query a target of its own")
    fs, p = _path(spark, f"{root.rstrip('/')}/_owner={name}")
    fs.mkdirs(p)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Marks a completely written folder as committed."""
    fs, p = _path(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(p, False).close()


def committed_batch_ids(spark: SparkSession, root: str, prefix: str = "batch=",
                        after: int | None = None) -> list[tuple[int, str]]:
    """(batch id, folder of its committed attempt) for every committed batch, in order.

    With ``after``, folders of earlier batches aren't looked into.
    """
    out = []
    for name in _children(spark, root, prefix):
        if after is not None and int(name[len(prefix):]) <= after:
            continue
        attempt = _committed_attempt(spark, f"{root.rstrip('/')}/{name}")
        if attempt:
            out.append((int(name[len(prefix):]), attempt))
    return out


def read_batches(spark: SparkSession, root: str, schema: str, fmt: str = "parquet",
                 after: int | None = None) -> DataFrame:
    """Committed batches as one DataFrame (empty with ``schema`` when none).

    With ``after``, only batches with a larger id are read.
    """
    paths = [p for _, p in committed_batch_ids(spark, root, after=after)]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if fmt != "text":
        reader = reader.schema(schema)
    return reader.load(paths)


_FIXED_WIDTH = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double",
                "date", "timestamp", "timestamp_ntz")


def latest_by_key(updates: DataFrame, keys: list[str], order: str = "_batch") -> DataFrame:
    """The newest version of each key in an update log (merge on read).

    A key has at most one version per batch.  When every value column is
    fixed-width, each is taken with ``max_by`` in one hash aggregate.  Otherwise the
    newest batch per key is found by a hash aggregate and joined back.
    """
    types = dict(updates.dtypes)
    values = [c for c in updates.columns if c not in keys and c != order]
    if all(types[c] in _FIXED_WIDTH for c in values):
        return updates.groupBy(*keys).agg(
            *[F.max_by(c, F.col(order)).alias(c) for c in values])
    newest = updates.groupBy(*keys).agg(F.max(order).alias(order))
    return updates.join(newest, [*keys, order]).select(*keys, *values)


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, root: str):
    found = committed_batch_ids(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", prefix="upto=")
    return found[-1] if found else None


def read_current(spark: SparkSession, root: str, schema: str, keys: list[str] | None = None
                 ) -> DataFrame:
    """The rows of a batch log: the latest snapshot plus the batches written after it.

    ``schema`` includes ``_batch long``.  With ``keys`` only the newest version of
    each key is kept (an update log); without, all rows are kept (an append log).
    """
    snapshot = _latest_snapshot(spark, root)
    upto = None
    rows = None
    if snapshot is not None:
        upto, path = snapshot
        rows = spark.read.schema(schema).parquet(path)
    later = read_batches(spark, root, schema, after=upto)
    rows = later if rows is None else rows.unionByName(later)
    return latest_by_key(rows, keys) if keys else rows


def compact(spark: SparkSession, root: str, schema: str, keys: list[str] | None = None
            ) -> str | None:
    """Writes the current rows of a batch log as one snapshot covering all its batches.

    Readers then list and read one snapshot plus the batches after it instead of
    every small batch folder.  Nothing is deleted.  Returns the snapshot folder, or
    None when there is nothing to compact.
    """
    batches = committed_batch_ids(spark, root)
    if not batches:
        return None
    last = batches[-1][0]
    snapshot = _latest_snapshot(spark, root)
    if snapshot is not None and snapshot[0] >= last:
        return snapshot[1]
    current = read_current(spark, root, schema, keys)
    if keys:
        current = current.withColumn("_batch", F.lit(last).cast("long"))
    folder = f"{root.rstrip('/')}/{SNAPSHOTS}/upto={last:012d}/attempt={uuid.uuid4().hex}"
    current.write.parquet(folder)
    mark_committed(spark, folder)
    return folder
