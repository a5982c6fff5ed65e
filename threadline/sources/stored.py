"""Stored results that belong to a certain state of the input tables.

A trained model or an index is written once to the shared work folder, below a
key made from the files of the tables it came from, and loaded by every later
job on the same tables.  Changed tables have another key.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from threadline.sources.tables import table_path
from threadline.sources.workspace import work_path


#: Raised whenever stored indexes or models get another form or come from another method, so that older ones are made anew.
FORMAT = 3


def table_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A key that changes with the name, size or time of any file of the named tables."""
    # One row per file; without its content column, this source only lists files.
    paths = [table_path(data_dir, name) for name in names]
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    files = listed.select("path", "length", "modificationTime")
    total = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{FORMAT}-{total['n']}-{total['h']}"


def new_path(spark: SparkSession, kind: str, state: str) -> str:
    """A fresh folder for a ``kind`` of result made from tables in this ``state``."""
    return work_path(spark, "stored", kind, state)


def newest_path(spark: SparkSession, kind: str, state: str, last_table: str) -> str | None:
    """The newest complete folder of this kind and state; ``last_table`` is the one that is written last."""
    jvm = spark.sparkContext._jvm
    parent = os.path.dirname(new_path(spark, kind, state))
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(parent, "*", last_table, "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        return None
    newest = max(found, key=lambda status: status.getModificationTime())
    return newest.getPath().getParent().getParent().toString()
