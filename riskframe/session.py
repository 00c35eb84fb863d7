"""Session helpers: where jobs keep the tables they write between stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs may write intermediate tables to.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own (a
    local session runs on one machine, so a local folder is its shared folder);
    on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the storage root for one job run."""
    return os.path.join(storage_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared storage folder and read it back.

    Later jobs then start from the written table instead of recomputing the
    lineage, and a lost executor costs a re-read rather than a recomputation
    of everything upstream.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_with_tasks() -> None:
    """Send this library's functions to Python tasks by value.

    Tasks that call library code (``mapInPandas`` steps) then run on
    executors where the package is not installed; deployments that ship it
    with ``--py-files`` lose nothing.
    """
    import riskframe
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(riskframe)
