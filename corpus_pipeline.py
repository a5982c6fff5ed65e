"""Turn a table of documents into training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
secrets are blotted out, sources are mixed to their target weights, and the mix
is packed into token sequences.  Each stage takes the table that the one before
it returned; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import toxicity
from threadline.llm.mixing import mixed_documents
from threadline.llm.near_dedup import drop_near_duplicates
from threadline.llm.packing import pack
from threadline.llm.queries import held_out, tokenizer_file
from threadline.llm.secrets import without_secrets
from threadline.sources.tables import table_path
from threadline.sources.workspace import materialize

#: Documents with at least this chance of being toxic go.
TOXIC = 0.3
#: Shards of the mix, and how often it takes a document at most.
SHARDS, MOST_TAKEN = 64, 2.0
#: Text bytes that a writing task of the mix gets, at most and at least; about.
TASK_BYTES, SMALL_TASK = 128 << 20, 8 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below ``TOXIC``, by a model trained on the labels of the folder; empty and null texts stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return _with_text(docs, without_secrets(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights; one row per time taken, shuffled.

    Large shards are cut into stretches of the shuffled order, so that no task gets more than about ``TASK_BYTES``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(MOST_TAKEN * size / SHARDS / TASK_BYTES))) if size else 0
    stretch = F.shiftrightunsigned(F.col("place").bitwiseXOR(-(1 << 63)), 63 - bits)  # orders like "place"
    mixed = mixed_documents(docs, shards=SHARDS, most=MOST_TAKEN).withColumn("stretch", F.shiftrightunsigned(stretch, 1))
    dealt = mixed.repartition(max(1, min(SHARDS << bits, size // SMALL_TASK)), "shard", "stretch").sortWithinPartitions("shard", "stretch", "place")
    return _with_text(dealt.select("doc.*"), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all documents into unpadded token sequences of power-of-two lengths."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another ``text`` and the length that goes with it."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("secrets", blot_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
