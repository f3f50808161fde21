"""Shared storage areas for jobs that write intermediate or output tables.

Jobs never write to a machine-local temporary folder: every area lives under the folder the
cluster names in ``spark.checkpoint.dir``, which must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_area(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh area and read back: computed once, and kept if executors go."""
    path = new_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
