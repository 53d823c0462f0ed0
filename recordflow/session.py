"""Session helpers: where jobs keep their outputs and state, and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should start from.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; its skew handling splits hot join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, checkpoints and lineage cuts.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a fresh private folder, so that tests and
    single-machine runs work out of the box; a cluster session without it fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the work folder, for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """``df`` computed once and saved in the work folder, with its lineage cut.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost executor
    does not force recomputation from the raw inputs.
    """
    work_dir(spark)
    return df.checkpoint(eager=True)
