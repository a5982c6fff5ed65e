"""Shared work folder for lineage cuts and job outputs.

Jobs that must cut lineage (iterative joins) or write intermediate tables use
the folder the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; only a local-mode session without one (tests, a laptop) gets
a fresh private folder, because a machine-local folder is useless to the
executors of a real cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster; "
                "set it in the session configuration"
            )
        configured = tempfile.mkdtemp(prefix="threadline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "threadline", *parts, uuid.uuid4().hex)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    This cuts lineage like a reliable checkpoint and survives executor loss,
    but in a single pass: an eager ``checkpoint()`` of a plan that is not
    persisted computes it twice (once to count, once to write).  The read-back
    also carries file sizes, which adaptive execution uses for join choices.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics`` computed during the same write.

    The metrics (e.g. ``pending=F.count_if(...)``) are gathered by the write
    job itself, so a loop that needs a count per round runs no extra job.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()])
    spark = df.sparkSession
    path = work_path(spark, name)
    observed.write.parquet(path)
    return spark.read.parquet(path), dict(obs.get)
