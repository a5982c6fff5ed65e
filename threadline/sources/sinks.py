"""Writers for job outputs: Parquet tables and newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet dataset."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines (one object per row), e.g. for evaluation sets."""
    df.write.mode(mode).json(path)
