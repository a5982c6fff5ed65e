"""The operators of this package applied to whole tables of a folder.

Every function takes the session and the folder that holds one Parquet table
per name, and returns the full result over all rows.  Tokenizer files come from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import quality, toxicity
from threadline.llm.filter_audit import audit_document_filters
from threadline.llm.importance_resampling import resample
from threadline.llm.mixing import mix
from threadline.llm.near_dedup import near_duplicates
from threadline.llm.packing import pack
from threadline.llm.pattern_packing import pack_by_patterns
from threadline.llm.secrets import secret_spans
from threadline.llm.substring_dedup import remove_repeats
from threadline.llm.token_counts import section_token_counts
from threadline.llm.topk import top_k
from threadline.llm.vector_dedup import near_vectors
from threadline.llm.vectors import finite
from threadline.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, at five-word shingles and a similarity of 0.75."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    return mix(_table(spark, data_dir, "documents")).select("doc.doc_id", "size", "source_size", "target", "taken", "parts")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as unpadded power-of-two sequences of at most 4096 tokens, each with a checksum of its ids."""
    pieces = pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels no model may learn."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _classified(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from the labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return _classified(docs, toxicity.toxicity(model, F.col("text")), 0.3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that learned from the labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return _classified(docs, quality.quality(model, F.col("text")), 0.7)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, to see what boilerplate and tables cost."""
    return section_token_counts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those with known forms, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda x: x["kind"] != "entropy")
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, lambda x: x == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth, by integer inner product."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 64))
    vectors = _table(spark, data_dir, "embeddings").where(finite(F.col("embedding"))).select("vec_id", x.alias("x"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return near_vectors(_table(spark, data_dir, "embeddings"), 0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat 50-word passages of earlier documents, and a digest of the rest."""
    return remove_repeats(_table(spark, data_dir, "documents"), as_text=False).withColumnRenamed("kept", "kept_sha256")


def fully_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 2048 tokens as possible, each piece with a checksum of its ids."""
    pieces = pack_by_patterns(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each source, in every order of the filters."""
    return audit_document_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark texts, by importance resampling."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
