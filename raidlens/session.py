"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/raidlens-{name}-{uuid.uuid4().hex[:12]}"
