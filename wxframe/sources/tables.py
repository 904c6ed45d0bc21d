"""Reading the stored tables and finding a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table, ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh folder under the system temp directory is
    made and registered as the checkpoint folder. On a cluster the setting is required, because
    a machine-local folder would not be visible to the executors.
    """
    d = _checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="wxframe-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
