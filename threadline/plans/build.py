"""Corpus-build and index-build entry points: raw messages to written evaluation assets and index tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import splits as sp
from threadline.operators import threads as th
from threadline.operators.index import TABLES, CorpusIndex, index_meta, stop_words_of
from threadline.sources.sinks import write_json, write_parquet
from threadline.sources.tables import Tables
from threadline.sources.workspace import checkpoint_root, materialize, work_path


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or work_path(spark, name)


def build_assets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brand: str = th.DEFAULT_BRAND,
    dev_count: int = 3,
    gold_count: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cases, unresolved cases, dev / golden splits, agreement subset, corpus and manifest, all written.

    Every table is written once and read back, so later steps never recompute
    the threading.  Returns the one-row manifest.
    """
    checkpoint_root(spark)
    out = _out(spark, output_dir, "eval-assets")
    t = Tables(spark, data_dir)
    tweets = t.tweets
    messages = th.dedupe_messages(tweets)
    write_parquet(messages, os.path.join(out, "messages"))
    messages = spark.read.parquet(os.path.join(out, "messages"))
    roots = th.thread_roots(messages)
    write_parquet(roots, os.path.join(out, "roots"))
    roots = spark.read.parquet(os.path.join(out, "roots"))
    links = materialize(th.message_links(messages, brand), "links")
    replies = th.reply_links(links, roots)
    write_parquet(th.cases_of_links(messages, replies, with_root_pos=True), os.path.join(out, "cases"))
    cases = spark.read.parquet(os.path.join(out, "cases"))
    write_parquet(th.unresolved_cases(messages, brand, links=links, replies=replies), os.path.join(out, "unresolved_cases"))
    unresolved = spark.read.parquet(os.path.join(out, "unresolved_cases"))

    split = sp.stratified_split(cases.drop("root_pos"), t.intent_rules, t.taxonomy, dev_count, gold_count, seed)
    write_parquet(split, os.path.join(out, "splits"))
    split = spark.read.parquet(os.path.join(out, "splits"))
    for name in ["dev", "golden"]:
        write_json(split.where(F.col("split") == name), os.path.join(out, f"{name}_set"))
    subset_input = split.select(
        "case_id", "split", "customer_text", "gold_intent", "historical_agent_reply"
    )
    agreement = sp.agreement_subset(subset_input)
    write_parquet(agreement, os.path.join(out, "agreement_subset"))
    agreement = spark.read.parquet(os.path.join(out, "agreement_subset"))

    corpus = sp.retrieval_corpus(cases, split, agreement)
    write_parquet(corpus, os.path.join(out, "corpus"))
    corpus = spark.read.parquet(os.path.join(out, "corpus"))
    checks = sp.leakage_checks(split, agreement, corpus)
    write_parquet(checks, os.path.join(out, "leakage_checks"))
    report = sp.split_report(split, t.taxonomy)
    write_parquet(report, os.path.join(out, "split_report"))

    counts = (
        tweets.select(F.lit("raw").alias("k"))
        .unionByName(messages.where(F.col("author_id") == brand).select(F.lit("brand").alias("k")))
        .unionByName(cases.select(F.lit("case").alias("k")))
        .unionByName(unresolved.select(F.lit("open").alias("k")))
        .agg(
            F.count_if(F.col("k") == "raw").cast("long").alias("raw_rows"),
            F.count_if(F.col("k") == "brand").cast("long").alias("brand_outbound"),
            F.count_if(F.col("k") == "case").cast("long").alias("resolved_cases"),
            F.count_if(F.col("k") == "open").cast("long").alias("unresolved_cases"),
        )
    )
    manifest = counts.crossJoin(sp.split_manifest(split, agreement, corpus))
    write_parquet(manifest, os.path.join(out, "manifest"))
    return spark.read.parquet(os.path.join(out, "manifest"))


def write_cases(tweets: DataFrame, out: str, brand: str = th.DEFAULT_BRAND) -> DataFrame:
    """Write the resolved cases of a brand and a manifest of counts below ``out``; return the cases."""
    links = materialize(th.message_links(tweets, brand), "links")
    replies = th.reply_links(links)
    write_parquet(th.cases_of_links(tweets, replies, with_root_pos=True), os.path.join(out, "cases"))
    cases = tweets.sparkSession.read.parquet(os.path.join(out, "cases"))
    write_parquet(th.corpus_manifest(tweets, brand, links, replies, cases), os.path.join(out, "manifest"))
    return cases.select(*th.CASE_COLUMNS)


def write_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write docs, postings, terms and corpus statistics of the retrieval corpus; return the index description."""
    checkpoint_root(spark)
    out = _out(spark, output_dir, "index")
    t = Tables(spark, data_dir)
    cases = th.build_cases(t.tweets, with_root_pos=True)
    corpus = sp.retrieval_corpus(cases, t.eval_cases, t.human_scores)
    write_parquet(corpus, os.path.join(out, "corpus"))
    for at, name in enumerate(TABLES):
        index = CorpusIndex.load(spark, out, stop_words_of(t.intent_rules), TABLES[:at])
        write_parquet(getattr(index, name), os.path.join(out, name))
    return describe_index(spark, t, out)


def describe_index(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the one-row description of the index in ``out``, which marks it as complete."""
    index = CorpusIndex.load(spark, out, stop_words_of(t.intent_rules))
    meta = index_meta(index.corpus, sp.held_out_ids(t.eval_cases, t.human_scores), index.docs, index.vocab, index.terms)
    write_parquet(meta, os.path.join(out, "corpus_stats"))
    return spark.read.parquet(os.path.join(out, "corpus_stats"))
