"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of each class.

    Documents come in the order of a hash of their id, so equal tables give equal samples.  Rows that
    repeat a document id count once; a document labelled both ways counts as 1.
    """
    given = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = [given.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    picked = picked[0].union(picked[1])  # at most 2 * per_class ids
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
