"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC, so timestamps print and truncate as UTC text."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that cut lineage or keep stream state write below this folder. On a cluster it
    must be a shared file system path and is read from the session, never invented.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that checkpoint or keep stream state"
        )
    return root.rstrip("/")
