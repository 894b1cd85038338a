"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and shuffle
# partition counts from measured sizes and splits skewed join partitions;
# scans read 256 MB splits and shuffles aim at 128 MB partitions, which keeps
# task counts manageable on very large inputs while each task fits in memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


class NoSharedFolder(RuntimeError):
    """Raised when the session names no shared folder for written tables."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    raise NoSharedFolder(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs write their tables and checkpoints there"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints at the shared folder, if the context has none yet."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/starloom/{job}/{uuid.uuid4().hex}"
