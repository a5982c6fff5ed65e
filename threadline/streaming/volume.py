"""Hourly message counts per brand handle, kept as signed changes.

A later copy of a message takes back what the earlier one counted.  A customer
message counts for the handle it answers, so counts of replies by parent are
stored too: when the parent arrives late or changes its author, all replies it
already had move with it, without reading them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import threads as th
from threadline.sources.workspace import materialize
from threadline.streaming.forest import newer_copies
from threadline.streaming.state import IDS_PER_FOLDER, KeyedTable, latest, taken_in


class HourlyVolume:
    """Counts per handle and hour below a folder.

    ``messages`` holds what the counts need of each message, ``replies`` the
    change in customer replies per parent and hour, ``changes`` the change per
    handle and hour, each with one row per key and batch.  ``handle`` is a
    struct, so that a brand message without an author differs from a customer's.
    """

    def __init__(self, spark: SparkSession, folder: str, ids_per_folder: int = IDS_PER_FOLDER):
        def table(name: str, key: str, schema: str, width: int = ids_per_folder) -> KeyedTable:
            return KeyedTable(spark, os.path.join(folder, name), key, schema, width)

        self.spark = spark
        self.messages = table(
            "messages",
            "tweet_id",
            "tweet_id BIGINT, handle STRUCT<author_id: STRING>, inbound BOOLEAN, hour TIMESTAMP, in_response_to_tweet_id BIGINT, row_pos BIGINT",
        )
        self.replies = table("replies", "tweet_id", "tweet_id BIGINT, hour TIMESTAMP, n BIGINT")
        self.changes = table(
            "changes", "day", "day BIGINT, handle STRUCT<author_id: STRING>, hour TIMESTAMP, inbound BIGINT, outbound BIGINT", 1
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw messages; batch ids must rise, and a repeated one must bring the same rows."""
        arrived = th.dedupe_messages(batch).select(
            "tweet_id",
            F.when(~F.col("inbound"), F.struct("author_id")).alias("handle"),
            "inbound",
            F.date_trunc("hour", th.parse_created_at(F.col("created_at"))).alias("hour"),
            "in_response_to_tweet_id",
            "row_pos",
        )
        arrived = taken_in(self.spark, arrived, "arrived")
        known = materialize(latest(self.messages.lookup(arrived, batch_id), "tweet_id"), "known")
        fresh = materialize(newer_copies(arrived, known), "fresh")
        if fresh.isEmpty():
            return
        replaced = known.join(fresh.select("tweet_id"), "tweet_id", "left_semi")
        signed = fresh.withColumn("n", F.lit(1)).unionByName(replaced.withColumn("n", F.lit(-1)))
        signed = signed.where(F.col("hour").isNotNull())
        written = signed.where(~F.col("inbound")).select("handle", "hour", F.lit(0).alias("i"), F.col("n").alias("o"))

        replies = materialize(
            signed.where(F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull())
            .groupBy(F.col("in_response_to_tweet_id").alias("tweet_id"), "hour")
            .agg(F.sum("n").cast("long").alias("n"))
            .where(F.col("n") != 0),
            "replies",
        )
        parents = replies.select("tweet_id").distinct().join(fresh, "tweet_id", "left_anti")
        settled = latest(self.messages.lookup(materialize(parents, "parents"), batch_id), "tweet_id").select("tweet_id", "handle")
        handles = settled.unionByName(fresh.select("tweet_id", "handle"))
        gained = replies.join(handles, "tweet_id").select("handle", "hour", F.col("n").alias("i"), F.lit(0).alias("o"))

        renamed = (
            fresh.select("tweet_id", F.col("handle").alias("new"))
            .join(replaced.select("tweet_id", F.col("handle").alias("old")), "tweet_id", "left")
            .where(~F.col("new").eqNullSafe(F.col("old")))
        )
        earlier = self.replies.lookup(materialize(renamed, "renamed"), batch_id).select("tweet_id", "hour", "n", "batch_id").distinct()
        moved = earlier.join(renamed, "tweet_id").select(
            F.inline(
                F.array(
                    F.struct(F.col("new").alias("handle"), F.col("n").alias("i")),
                    F.struct(F.col("old").alias("handle"), (-F.col("n")).alias("i")),
                )
            ),
            "hour",
        )
        moved = moved.select("handle", "hour", "i", F.lit(0).alias("o"))

        changes = (
            written.unionByName(gained)
            .unionByName(moved)
            .where(F.col("handle").isNotNull())
            .groupBy("handle", "hour")
            .agg(F.sum("i").cast("long").alias("inbound"), F.sum("o").cast("long").alias("outbound"))
            .where((F.col("inbound") != 0) | (F.col("outbound") != 0))
            .withColumn("day", F.unix_date(F.to_date("hour")).cast("long"))
        )
        self.changes.append(changes, batch_id)
        self.replies.append(replies, batch_id)
        self.messages.append(fresh, batch_id)

    def counts(self) -> DataFrame:
        """One row per handle and hour with at least one message."""
        return (
            self.changes.read()
            .select("batch_id", "handle", "hour", "inbound", "outbound")
            .distinct()
            .groupBy("handle", "hour")
            .agg(F.sum("inbound").cast("long").alias("inbound"), F.sum("outbound").cast("long").alias("outbound"))
            .where((F.col("inbound") > 0) | (F.col("outbound") > 0))
            .withColumn("handle", F.col("handle.author_id"))
        )
