"""Session settings and storage locations used by the warehouse jobs.

Jobs that write (the warehouse build, snapshots, incremental loads and the
streaming jobs) store under a shared folder.  That folder is the one the
cluster names in ``spark.checkpoint.dir``; only when the session has none
(a local session, a test) is a folder under ``spark.sql.warehouse.dir``
used, and registered as the checkpoint folder so ``checkpoint()`` works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a warehouse session should run with.  Adaptive execution
# re-plans joins from runtime sizes (a sort-merge join becomes a broadcast
# join only when one side proves small) and splits skewed join partitions
# such as the hot product or the walk-in customer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended adaptive-execution options on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def _get(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def storage_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write tables and checkpoints."""
    root = _get(spark, "spark.checkpoint.dir")
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root is None:
        warehouse = _get(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        if not spark.sparkContext.master.startswith("local") and (":" not in warehouse or warehouse.startswith("file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_varejo"
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex}"
