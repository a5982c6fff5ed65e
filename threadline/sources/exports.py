"""Readers for files as other systems export them: message tables as CSV, evaluation sets as JSON arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.sources.tables import EVAL_CASES, TWEETS


def whole_number(text: Column) -> Column:
    """``text`` as a BIGINT if it is a whole number, with or without '.0'; NULL for anything else."""
    return F.regexp_extract(text, r"^(-?[0-9]+)(?:\.0)?\z", 1).try_cast("bigint")


def read_message_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Typed messages from CSV files with a header.

    Quoted fields may hold line breaks, so a file is read by one task: export
    large tables as many files.  Ids that are no whole numbers become NULL and
    the row stays; empty fields are NULL; other text is kept as it is.
    """
    raw = T.StructType([T.StructField(field.name, T.StringType()) for field in TWEETS])
    rows = spark.read.schema(raw).csv(
        path, header=True, enforceSchema=False, multiLine=True, escape='"', lineSep=line_end, mode="FAILFAST"
    )

    def typed(field: T.StructField) -> Column:
        text = F.nullif(F.col(field.name), F.lit(""))
        if field.dataType == T.LongType():
            return whole_number(text)
        return text.try_cast(field.dataType)

    return rows.select(*[typed(field).alias(field.name) for field in TWEETS])


def read_case_sets(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Evaluation cases from one folder or file of JSON arrays per split, ``paths`` by split name."""
    raw = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "case_id" else f.dataType) for f in EVAL_CASES if f.name != "split"]
    )
    sets = None
    for split, path in paths.items():
        rows = spark.read.schema(raw).json(path, multiLine=True, mode="FAILFAST").withColumn("split", F.lit(split))
        sets = rows if sets is None else sets.unionByName(rows)
    return sets.withColumn("case_id", whole_number(F.col("case_id"))).select(*EVAL_CASES.names)
