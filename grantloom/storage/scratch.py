"""Intermediate tables in the folder named by ``spark.checkpoint.dir``, where they outlive a lost executor."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="grantloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch subdirectory."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "stage"))


def materialize_measuring(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    metrics = (expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving their partitioning and the order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
