"""Session settings and shared-folder helpers.

The library never creates its own SparkSession inside a job; callers pass one
in.  ``recommended_conf`` lists the settings the jobs are tuned for, and
``run_folder`` hands out a fresh folder below the cluster's shared checkpoint
directory for jobs that write tables or stream checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  AQE re-plans joins and coalesces small shuffle
# partitions at run time; skew-join splitting handles hot keys in joins; the
# RocksDB state store keeps streaming dedup state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: lineage cuts and table writes must go to a
    folder every executor can reach, never a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidemark-runs/{label}-{uuid.uuid4().hex[:12]}"
