"""Structured Streaming versions of triage, case assembly and hourly brand volume.

The message table is read as a file stream.  Each micro-batch is handled in
``foreachBatch`` and appended to tables in the shared work folder; the
stream's checkpoint records which input files were consumed, so a restarted
query resumes after the last committed batch without losing or repeating
input.  Results are merged on read, so a batch that is retried after a failure
cannot duplicate results.

Case assembly and brand volume depend on messages that may arrive in any
later batch (a reply before its root, a late parent).  They keep threads and
counts between batches and change only what a batch touches
(:mod:`threadline.streaming.forest`, :mod:`threadline.streaming.volume`).
Both give exactly the batch result for any batching.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.rules import RuleBook, Taxonomy, any_match, first_match_label
from threadline.functions.text import literal_pattern, strip
from threadline.operators import threads as th
from threadline.sources.tables import TWEETS, Tables, table_path
from threadline.sources.workspace import checkpoint_root, is_directory, work_path
from threadline.streaming.forest import CaseForest
from threadline.streaming.volume import HourlyVolume

BRAND = th.DEFAULT_BRAND


def message_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The message table as a stream of new files, all that are there in one batch unless a number is given."""
    path = table_path(data_dir, "tweets")
    reader = spark.readStream.schema(TWEETS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def keep_up_to_date(stream: DataFrame, add, checkpoint: str) -> None:
    """Hand every available micro-batch with its id to ``add``, and return when all are taken in."""
    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_to_store(stream: DataFrame, handle_batch, store: str, checkpoint: str) -> None:
    """Process every available input once (``availableNow``) and append batch outputs to ``store``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = handle_batch(batch)
        out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(store)

    keep_up_to_date(stream, sink, checkpoint)


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    checkpoint_root(spark)
    base = work_dir or work_path(spark, name)
    return os.path.join(base, "store"), os.path.join(base, "_checkpoint")


def triage_batch(batch: DataFrame, rules: RuleBook, tax: Taxonomy, handle: str = "@" + BRAND) -> DataFrame:
    """Rule intent, anger and a retrieval-free routing decision for new customer root messages."""
    mention = F.coalesce(F.col("text").rlike("(?iu)" + literal_pattern(handle)), F.lit(False))
    roots = batch.where(
        F.col("tweet_id").isNotNull() & F.col("inbound") & F.col("in_response_to_tweet_id").isNull() & mention
    )
    text = strip(F.col("text"))
    label = first_match_label(text, rules.rules("strong_trigger"))
    intent = F.coalesce(label, F.lit("general_feedback"))
    conf = F.when(label.isNotNull(), 0.85).otherwise(0.30)
    angry = any_match(text, rules.single_pattern("anger_router"))
    rule = (
        F.when(angry, "escalate_customer_sentiment")
        .when(tax.sensitive(intent), "escalate_sensitive_intent")
        .when(conf < 0.45, "escalate_low_confidence")
        .otherwise("auto_handle_routine")
    )
    return roots.select(
        "tweet_id",
        "row_pos",
        intent.alias("intent"),
        conf.cast("double").alias("confidence"),
        angry.alias("angry"),
        F.when(rule == "auto_handle_routine", "auto_handle").otherwise("escalate").alias("decision"),
        rule.alias("rule_triggered"),
    )


def stream_triage(spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    rules, tax = RuleBook(t.intent_rules), Taxonomy(t.taxonomy)
    store, ckpt = _paths(spark, "stream-triage", work_dir)
    run_to_store(message_stream(spark, data_dir, files_per_batch), lambda b: triage_batch(b, rules, tax), store, ckpt)
    results = spark.read.parquet(store)
    cols = ["intent", "confidence", "angry", "decision", "rule_triggered"]
    # Upsert by message id: the copy latest in file order wins.
    return (
        results.groupBy("tweet_id")
        .agg(F.max_by(F.struct(*cols), F.col("row_pos")).alias("r"))
        .select("tweet_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def stream_case_assembly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, brand: str = BRAND, files_per_batch: int | None = None
) -> DataFrame:
    """Resolved cases kept up to date as messages stream in, late and repeated messages included.

    A reply that arrives before its root waits in a thread named after the
    missing message and joins its case when that arrives.  Each batch reads and
    writes only the threads it touches.
    """
    folder, checkpoint = _paths(spark, "stream-cases", work_dir)
    forest = CaseForest(spark, folder, brand)
    keep_up_to_date(message_stream(spark, data_dir, files_per_batch), forest.add, checkpoint)
    return forest.cases()


def hourly_brand_volume(messages: DataFrame) -> DataFrame:
    """Inbound and outbound counts per (brand handle, hour) over deduplicated messages."""
    deduped = th.dedupe_messages(messages).withColumn("ts", th.parse_created_at(F.col("created_at")))
    outbound = deduped.where(~F.col("inbound") & F.col("ts").isNotNull()).select(
        F.col("author_id").alias("handle"), F.date_trunc("hour", "ts").alias("hour"), F.lit(0).alias("i"), F.lit(1).alias("o")
    )
    parents = deduped.where(~F.col("inbound")).select(F.col("tweet_id").alias("parent"), F.col("author_id").alias("handle"))
    inbound = (
        deduped.where(F.col("inbound") & F.col("ts").isNotNull() & F.col("in_response_to_tweet_id").isNotNull())
        .select(F.col("in_response_to_tweet_id").alias("parent"), "ts")
        .join(parents, "parent", "inner")
        .select("handle", F.date_trunc("hour", "ts").alias("hour"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    return (
        outbound.unionByName(inbound)
        .groupBy("handle", "hour")
        .agg(F.sum("i").cast("long").alias("inbound"), F.sum("o").cast("long").alias("outbound"))
    )


def stream_brand_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly counts per handle, kept up to date by what each batch adds and takes back."""
    folder, checkpoint = _paths(spark, "stream-volume", work_dir)
    volume = HourlyVolume(spark, folder)
    keep_up_to_date(message_stream(spark, data_dir, files_per_batch), volume.add, checkpoint)
    return volume.counts()
