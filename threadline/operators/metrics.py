"""Evaluation metrics over the checkpointed predictions of the three systems.

Every metric is a grouped aggregation keyed by ``system`` (and label where
needed) over the prediction / gold pairs; each system's label set is small
and bounded by the intents it predicts or is graded on.  Rates use
zero-safe division so constant or empty inputs give 0 or NULL instead of an
ANSI division error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEMS = ["agent", "simple", "trivial"]
PREDICTION_COLUMNS = [
    "system",
    "case_id",
    "intent",
    "confidence",
    "decision",
    "rule_triggered",
    "draft_reply",
    "groundedness_score",
    "max_similarity",
    "written_at",
]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0.0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def latest_predictions(system_predictions: DataFrame) -> DataFrame:
    """One row per (system, case_id): the latest write, then the larger chunk number; all columns."""
    rest = [c for c in system_predictions.columns if c not in ("system", "case_id")]
    return (
        system_predictions.groupBy("system", "case_id")
        .agg(F.max_by(F.struct(*rest), F.struct("written_at", "chunk_no")).alias("p"))
        .select("system", "case_id", *[F.col(f"p.{c}").alias(c) for c in rest])
    )


def checkpoint_latest(system_predictions: DataFrame) -> DataFrame:
    return latest_predictions(system_predictions).select(*PREDICTION_COLUMNS)


def golden_cases(eval_cases: DataFrame) -> DataFrame:
    """One row per golden case id with its gold labels (copies collapse)."""
    return (
        eval_cases.where(F.col("split") == "golden")
        .groupBy("case_id")
        .agg(
            F.min_by(
                F.struct("gold_intent", "gold_decision", "rubric_checklist", "customer_text"), F.col("gold_intent")
            ).alias("g")
        )
        .select("case_id", "g.gold_intent", "g.gold_decision", "g.rubric_checklist", "g.customer_text")
    )


def golden_pairs(system_predictions: DataFrame, eval_cases: DataFrame) -> DataFrame:
    """Latest predictions joined with their golden labels."""
    return latest_predictions(system_predictions).join(golden_cases(eval_cases), "case_id", "inner")


# --------------------------------------------------------------------------- classification


def _class_counts(pairs: DataFrame) -> DataFrame:
    """Per (system, label): support, predicted and true-positive counts over the label union."""
    roles = pairs.select(
        "system",
        F.explode(
            F.array(
                F.struct(
                    F.col("gold_intent").alias("label"),
                    F.lit(1).alias("s"),
                    F.lit(0).alias("p"),
                    F.when(F.col("gold_intent") == F.col("intent"), 1).otherwise(0).alias("tp"),
                ),
                F.struct(F.col("intent").alias("label"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("tp")),
            )
        ).alias("r"),
    )
    return (
        roles.where(F.col("r.label").isNotNull())
        .groupBy("system", F.col("r.label").alias("label"))
        .agg(
            F.sum("r.s").cast("long").alias("support"),
            F.sum("r.p").cast("long").alias("predicted"),
            F.sum("r.tp").cast("long").alias("tp"),
        )
    )


def per_class_raw(pairs: DataFrame) -> DataFrame:
    counts = _class_counts(pairs)
    p = safe_ratio(F.col("tp"), F.col("predicted"))
    r = safe_ratio(F.col("tp"), F.col("support"))
    return counts.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def per_class_metrics(pairs: DataFrame) -> DataFrame:
    return per_class_raw(pairs).select(
        "system",
        "label",
        F.round("precision", 4).alias("precision"),
        F.round("recall", 4).alias("recall"),
        F.round("f1", 4).alias("f1"),
        "support",
        "predicted",
        "tp",
    )


def classification_summary(pairs: DataFrame) -> DataFrame:
    per_class = per_class_raw(pairs).groupBy("system").agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )
    acc = pairs.groupBy("system").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.when(F.col("intent") == F.col("gold_intent"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    return acc.join(per_class, "system", "inner").select(
        "system",
        "n",
        *[F.round(c, 4).alias(c) for c in ["accuracy", "macro_precision", "macro_recall", "macro_f1", "weighted_f1"]],
    )


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Dense matrix per system over its label union; the label set is per-system and small."""
    counts = pairs.groupBy("system", F.col("gold_intent").alias("gold"), F.col("intent").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    labels = _class_counts(pairs).groupBy("system").agg(F.array_sort(F.collect_set("label")).alias("labels"))
    grid = labels.select(
        "system",
        F.explode(
            F.flatten(F.transform("labels", lambda g: F.transform("labels", lambda p: F.struct(g.alias("gold"), p.alias("predicted")))))
        ).alias("cell"),
    ).select("system", "cell.gold", "cell.predicted")
    return grid.join(counts, ["system", "gold", "predicted"], "left").select(
        "system", "gold", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


# --------------------------------------------------------------------------- routing


def routing_counts(pairs: DataFrame, key: list[str]) -> DataFrame:
    esc_gold = F.col("gold_decision") == "escalate"
    esc_pred = F.col("decision") == "escalate"
    return pairs.groupBy(*key).agg(
        F.count_if(esc_gold & esc_pred).cast("long").alias("tp"),
        F.count_if(~esc_gold & esc_pred).cast("long").alias("fp"),
        F.count_if(~esc_gold & ~esc_pred).cast("long").alias("tn"),
        F.count_if(esc_gold & ~esc_pred).cast("long").alias("fn"),
        F.count_if(F.col("gold_decision") == "auto_handle").cast("long").alias("gold_auto"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )


def routing_rates(counts: DataFrame, cost_fn: float = 5.0, cost_fp: float = 1.0) -> DataFrame:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    expected = safe_ratio(cost_fn * F.col("fn") + cost_fp * F.col("fp"), F.col("n"))
    always = safe_ratio(cost_fp * F.col("gold_auto"), F.col("n"))
    return (
        counts.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .withColumn("expected_cost", expected)
        .withColumn("always_escalate_cost", always)
        .withColumn(
            "cost_reduction_vs_always",
            F.when(F.col("always_escalate_cost") != 0, 1.0 - F.try_divide(F.col("expected_cost"), F.col("always_escalate_cost"))),
        )
    )


def routing_cost(pairs: DataFrame, cost_fn: float = 5.0, cost_fp: float = 1.0) -> DataFrame:
    rates = routing_rates(routing_counts(pairs, ["system"]), cost_fn, cost_fp)
    cols = ["precision", "recall", "f1", "expected_cost", "always_escalate_cost", "cost_reduction_vs_always"]
    return rates.select("system", "tp", "fp", "tn", "fn", *[F.round(c, 4).alias(c) for c in cols])


# --------------------------------------------------------------------------- replies and judge


def reply_distribution(pairs: DataFrame) -> DataFrame:
    g = F.coalesce(F.col("groundedness_score"), F.lit(0.0))
    s = F.coalesce(F.col("max_similarity"), F.lit(0.0))
    stats = pairs.groupBy("system").agg(
        F.avg(g).alias("mean_groundedness"),
        F.median(g).alias("median_groundedness"),
        F.min(g).alias("min_groundedness"),
        F.max(g).alias("max_groundedness"),
        F.avg(s).alias("mean_similarity"),
    )
    cols = ["mean_groundedness", "median_groundedness", "min_groundedness", "max_groundedness", "mean_similarity"]
    return stats.select("system", *[F.round(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), 4).alias(c) for c in cols])


JUDGE_FIELDS = ["correctness_groundedness", "tone_brand_fit", "completeness", "actionability"]


def judge_means(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("system").agg(
        F.round(F.avg("judge_scores.overall_score"), 2).alias("overall"),
        *[F.round(F.avg(F.col(f"judge_scores.{f}").cast("double")), 2).alias(f) for f in JUDGE_FIELDS],
    )


def provenance_counts(latest: DataFrame) -> DataFrame:
    counts = latest.groupBy("system").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("judge_scores.judge_mode") == "llm_live").cast("long").alias("live"),
    )
    return counts.select(
        "system",
        "n",
        "live",
        (F.col("n") - F.col("live")).alias("fallback"),
        F.round(safe_ratio(F.col("n") - F.col("live"), F.col("n")), 4).alias("fallback_rate"),
        (F.col("live") * 600).cast("long").alias("tokens_in"),
        (F.col("live") * 120).cast("long").alias("tokens_out"),
        F.round((F.col("live") * 600 * 0.15 + F.col("live") * 120 * 0.60) / 1_000_000.0, 6).alias("est_cost_usd"),
        F.when(F.col("live") == 0, "offline").when(F.col("live") == F.col("n"), "live").otherwise("mixed").alias("status"),
    )


def run_latency(system_predictions: DataFrame, pause: float = 600) -> DataFrame:
    """Running time and latency per case of each system, from the write times of its predictions.

    A write took the time since the system's previous write.  After more than
    ``pause`` seconds a new session began, and that write counts as untimed.
    Positions join each write to the one before it, so a system with many
    writes is not sorted in one task.
    """
    from threadline.functions.ordering import positions_within

    writes = system_predictions.groupBy("system", "written_at").agg(F.count(F.lit(1)).alias("cases"))
    numbered = positions_within(writes, "system", [F.col("written_at")])
    before = numbered.select("system", (F.col("pos") + 1).alias("pos"), F.col("written_at").alias("previous"))
    took = F.unix_micros("written_at") - F.unix_micros("previous")
    timed = F.coalesce(F.col("took") <= F.lit(int(pause * 1_000_000)), F.lit(False))
    totals = (
        numbered.join(before, ["system", "pos"], "left")
        .withColumn("took", took)
        .groupBy("system")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.coalesce(F.sum(F.when(timed, F.col("cases"))), F.lit(0)).cast("long").alias("timed_cases"),
            (F.coalesce(F.sum(F.when(timed, F.col("took"))), F.lit(0)) / 1_000_000).cast("double").alias("elapsed_seconds"),
        )
    )
    per_case = F.when(F.col("timed_cases") > 0, F.col("elapsed_seconds") / F.col("timed_cases"))
    return totals.withColumn("avg_latency_per_case_sec", per_case)


def system_comparison(
    summary: DataFrame, routing: DataFrame, replies: DataFrame, judge: DataFrame, systems: list[str] = SYSTEMS
) -> DataFrame:
    """One row per headline metric, one column per system."""
    wide = (
        summary.select("system", "accuracy", "macro_f1", "weighted_f1")
        .join(
            routing.select(
                "system",
                F.col("precision").alias("routing_precision"),
                F.col("recall").alias("routing_recall"),
                F.col("f1").alias("routing_f1"),
                "expected_cost",
            ),
            "system",
            "full_outer",
        )
        .join(replies.select("system", "mean_groundedness", "mean_similarity"), "system", "full_outer")
        .join(judge.select("system", F.col("overall").alias("judge_overall")), "system", "full_outer")
    )
    metrics = [
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "routing_precision",
        "routing_recall",
        "routing_f1",
        "expected_cost",
        "mean_groundedness",
        "mean_similarity",
        "judge_overall",
    ]
    long = wide.select(
        "system",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("kv"),
    ).select("system", "kv.metric", "kv.value")
    trivial_cost = routing.where(F.col("system") == "trivial").select(F.col("expected_cost").alias("tc"))
    reduction = routing.join(trivial_cost, how="left", on=F.lit(True)).select(
        "system",
        F.lit("cost_reduction_vs_trivial").alias("metric"),
        F.when(F.col("tc") != 0, F.round(1.0 - F.try_divide(F.col("expected_cost"), F.col("tc")), 4)).alias("value"),
    )
    return (
        long.unionByName(reduction)
        .groupBy("metric")
        .pivot("system", systems)
        .agg(F.first("value"))
        .select("metric", *[F.col(s).cast("double").alias(s) for s in systems])
    )


# --------------------------------------------------------------------------- failures


def error_slices(pairs: DataFrame) -> DataFrame:
    slices = F.array(
        F.when((F.col("gold_decision") == "escalate") & (F.col("decision") == "auto_handle"), F.lit("false_negative")),
        F.when((F.col("gold_decision") == "auto_handle") & (F.col("decision") == "escalate"), F.lit("false_positive")),
        F.when(~F.col("intent").eqNullSafe(F.col("gold_intent")), F.lit("intent_mismatch")),
    )
    return pairs.select(
        "system",
        "case_id",
        F.explode(F.filter(slices, lambda s: s.isNotNull())).alias("slice"),
        "gold_intent",
        F.col("intent").alias("pred_intent"),
        "gold_decision",
        "decision",
        "confidence",
        "rule_triggered",
    )


def confusion_pairs(slices: DataFrame, k: int = 8) -> DataFrame:
    from pyspark.sql import Window

    counts = (
        slices.where(F.col("slice") == "intent_mismatch")
        .groupBy("system", "gold_intent", "pred_intent")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    w = Window.partitionBy("system").orderBy(F.desc("count"), F.asc("gold_intent"), F.asc("pred_intent"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("system", F.col("rank").cast("int").alias("rank"), "gold_intent", "pred_intent", "count")
    )


def retrieval_quality(hits: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Hit rate, mean reciprocal rank and precision of each retrieval variant.

    ``hits(variant, case_id, rank, hit_intent)``; a hit is relevant if its intent is the query's
    ``gold_intent``.  All ``queries`` count, also those without hits; without queries the rates are NULL.
    """
    relevant = hits.join(queries, "case_id").where(F.col("hit_intent") == F.col("gold_intent"))
    found = relevant.groupBy("variant", "case_id").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    sums = found.groupBy("variant").agg(F.count(F.lit(1)).alias("hit"), F.sum(1 / F.col("first")).alias("reciprocal"), F.sum("n").alias("n"))
    variants = queries.agg(F.count(F.lit(1)).alias("queries")).select(F.explode(F.array(*map(F.lit, ("bm25", "cosine", "hybrid")))).alias("variant"), "queries")
    rate = lambda name, of: F.when(F.col("queries") > 0, F.coalesce(F.col(name), F.lit(0)) / (F.col("queries") * of))
    return variants.join(sums, "variant", "left").select(
        "variant", "queries", rate("hit", 1).alias("hit_rate"), rate("reciprocal", 1).alias("mrr"), rate("n", k).alias("precision")
    )


def resume_pending(system_predictions: DataFrame, sample: DataFrame, systems: list[str] = SYSTEMS, chunk: int = 10) -> DataFrame:
    """(system, case_id) pairs of the sample without any checkpointed prediction, numbered in chunks.

    Chunk numbers need a per-system position; a system holds a third of the
    pairs, so positions come from a distributed global numbering rather than a
    window partitioned by system.
    """
    from threadline.functions.ordering import positions_within

    wanted = sample.select("case_id").distinct().select(
        F.explode(F.array(*[F.lit(s) for s in systems])).alias("system"), "case_id"
    )
    done = system_predictions.select("system", "case_id").distinct()
    pending = wanted.join(done, ["system", "case_id"], "left_anti")
    numbered = positions_within(pending, "system", [F.col("case_id")], name="pos")
    return numbered.select("system", "case_id", F.floor(F.col("pos") / chunk).cast("int").alias("chunk_no"))
