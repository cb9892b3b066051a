"""The cluster's shared folder for written intermediate and result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; every executor can reach it."""
    path = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set: name a shared folder for written tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether a shared folder for written tables is configured."""
    return bool(spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir())


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
