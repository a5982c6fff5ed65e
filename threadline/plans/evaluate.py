"""Evaluation entry point: run the three systems on the golden sample with a resumable checkpoint.

The checkpoint is an append-only prediction table.  A run computes only the
(system, case) pairs that the checkpoint still lacks, appends them with their
chunk number and write time, and then reports every metric over the latest
prediction per pair.  Every write has a folder of its own and counts only once it
is complete, so a run that is killed loses at most the chunks of one write and
never leaves half of one.  ``max_chunks`` bounds the work of one run (a request
budget): the run stops after that many chunks per system and keeps what it
wrote, and the next run resumes from there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.ordering import global_positions
from threadline.operators import judge as jd
from threadline.operators import labels as lb
from threadline.operators import metrics as mt
from threadline.operators import routing as ro
from threadline.operators import splits as sp
from threadline.sources.sinks import write_parquet
from threadline.sources.tables import SYSTEM_PREDICTIONS, Tables
from threadline.sources.workspace import checkpoint_root, materialize, work_path

CHUNK = 10
#: Chunks of each system that are predicted and written together.
CHUNKS_PER_WRITE = 100


class Checkpoint:
    """Predictions of all runs below ``path``; a new one starts with the given ``first`` rows."""

    def __init__(self, spark: SparkSession, path: str, first: DataFrame):
        self.spark, self.path = spark, path
        if not self._complete():
            self.append(first)

    def _complete(self) -> list[str]:
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "*", "_SUCCESS"))
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def append(self, rows: DataFrame) -> None:
        write_parquet(rows, os.path.join(self.path, uuid.uuid4().hex))

    def rows(self) -> DataFrame:
        return self.spark.read.schema(SYSTEM_PREDICTIONS).parquet(*self._complete())


def open_checkpoint(spark: SparkSession, data_dir: str, output_dir: str | None) -> Checkpoint:
    """The checkpoint of the evaluation in ``output_dir``, or a new one that starts from the stored predictions."""
    checkpoint_root(spark)
    return Checkpoint(spark, os.path.join(output_dir or work_path(spark, "evaluation"), "predictions"), Tables(spark, data_dir).system_predictions)


def prediction_rows(rows: DataFrame, system: str) -> DataFrame:
    """``rows`` in the checkpoint's layout, written now."""
    about = {"system": F.lit(system), "written_at": F.current_timestamp()}
    return rows.select(*[about.get(name, F.col(name)).alias(name) for name in SYSTEM_PREDICTIONS.names])


def _with_judge(df: DataFrame, checklists: DataFrame) -> DataFrame:
    rows = df.join(checklists, "case_id", "left")
    s = jd.rubric(F.col("draft_reply"), F.col("rubric_checklist"))
    return rows.withColumn(
        "judge_scores",
        F.struct(*[v.alias(k) for k, v in s.items()], F.lit(jd.JUDGE_MODE_OFFLINE).alias("judge_mode")),
    )


def _system_rows(spark: SparkSession, data_dir: str, system: str, case_ids: DataFrame) -> DataFrame:
    """Predictions of one system for the given case ids, in the checkpoint's column layout."""
    from threadline import jobs

    t = Tables(spark, data_dir)
    texts = lb.case_texts(t.eval_cases).join(case_ids, "case_id", "left_semi")
    if system == "agent":
        from threadline.plans.agent import process

        out = process(texts, jobs.corpus_index(spark, data_dir), jobs.intent_model(spark, data_dir), t.intent_rules, t.taxonomy)
        return out.select(
            "case_id", "intent", "confidence", "method", "decision", "rule_triggered", "draft_reply",
            F.col("groundedness").alias("groundedness_score"), "max_similarity",
        )
    if system == "simple":
        base = ro.simple_baseline(t.eval_cases.join(case_ids, "case_id", "left_semi"), t.intent_rules, t.taxonomy)
        method = F.lit("keyword")
    else:
        base = ro.trivial_baseline(t.eval_cases.join(case_ids, "case_id", "left_semi"))
        method = F.lit("majority")
    return base.select(
        "case_id", "intent", "confidence", method.alias("method"), "decision", "rule_triggered", "draft_reply",
        F.col("groundedness").alias("groundedness_score"), F.lit(None).cast("double").alias("max_similarity"),
    )


def agent_rows(payload: DataFrame, eval_cases: DataFrame) -> DataFrame:
    """The agent's payload of all golden cases in the checkpoint's layout, scored by the offline rubric."""
    golden = materialize(mt.golden_cases(eval_cases).select("case_id", "rubric_checklist"), "golden")
    chunk = F.floor(F.col("pos") / CHUNK).cast("int").alias("chunk_no")
    rows = _with_judge(payload.withColumnRenamed("groundedness", "groundedness_score"), golden)
    return prediction_rows(rows.join(global_positions(golden.select("case_id"), [F.col("case_id")]).select("case_id", chunk), "case_id"), "agent")


def metrics_table(pairs: DataFrame) -> DataFrame:
    """Long ``(system, group, metric, value)`` table of every headline metric."""
    groups = {
        "classification": mt.classification_summary(pairs),
        "routing": mt.routing_cost(pairs),
        "reply": mt.reply_distribution(pairs),
        "judge": mt.judge_means(pairs),
    }
    out = None
    for group, df in groups.items():
        cols = [c for c in df.columns if c != "system"]
        long = df.select(
            "system",
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])).alias("kv"),
        ).select("system", F.lit(group).alias("group"), "kv.metric", "kv.value")
        out = long if out is None else out.unionByName(long)
    return out


def run_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int | None = None,
    max_chunks: int | None = None,
    chunks_per_write: int = CHUNKS_PER_WRITE,
) -> DataFrame:
    """Resume the checkpoint, predict the pending pairs, write predictions and metrics; return metrics.

    Every run writes its own folder below ``reports``, so a resumed run keeps the reports before it.
    """
    checkpoint_root(spark)
    out = output_dir or work_path(spark, "evaluation")
    t = Tables(spark, data_dir)
    checkpoint = open_checkpoint(spark, data_dir, out)
    sample = sp.eval_sample(t.eval_cases, n)
    pending = materialize(mt.resume_pending(checkpoint.rows(), sample, chunk=CHUNK), "pending")
    chunks = (pending.agg(F.max("chunk_no")).first()[0] or 0) + 1
    checklists = mt.golden_cases(t.eval_cases).select("case_id", "rubric_checklist")
    for first in range(0, chunks if max_chunks is None else min(chunks, max_chunks), chunks_per_write):
        end = first + chunks_per_write if max_chunks is None else min(first + chunks_per_write, max_chunks)
        own = pending.where((F.col("chunk_no") >= first) & (F.col("chunk_no") < end))
        for (system,) in own.select("system").distinct().collect():
            todo = own.where(F.col("system") == system)
            rows = _system_rows(spark, data_dir, system, todo.select("case_id"))
            rows = _with_judge(rows, checklists).join(todo.select("case_id", "chunk_no"), "case_id", "inner")
            checkpoint.append(prediction_rows(rows, system))
    pairs = mt.latest_predictions(checkpoint.rows()).join(sample.select("case_id"), "case_id", "left_semi").join(
        mt.golden_cases(t.eval_cases), "case_id", "inner"
    )
    metrics = metrics_table(pairs)
    reports = os.path.join(out, "reports", uuid.uuid4().hex)
    write_parquet(metrics, os.path.join(reports, "metrics"))
    metrics = spark.read.parquet(os.path.join(reports, "metrics"))
    comparison = mt.system_comparison(
        mt.classification_summary(pairs), mt.routing_cost(pairs), mt.reply_distribution(pairs), mt.judge_means(pairs)
    )
    write_parquet(comparison, os.path.join(reports, "comparison"))
    return metrics
