"""Rule-based labelling: trigger and keyword intents, anger flags, gold labels and weak labels.

All rules come from the ``intent_rules`` table and the intent dimension from
``taxonomy``; both are bounded configuration tables turned into literal
Column expressions (see :mod:`threadline.functions.rules`), so every job here
is a single narrow projection or a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.rules import RuleBook, Taxonomy, any_match, first_match_label
from threadline.functions.text import is_blank, strip

GENERAL_INTENT = "general_feedback"


def case_texts(eval_cases: DataFrame) -> DataFrame:
    """One row per distinct ``case_id`` of the evaluation cases with its customer text.

    A case listed under both splits carries the same text; the smallest text
    is taken so the choice never depends on file order.
    """
    return eval_cases.groupBy("case_id").agg(F.min("customer_text").alias("customer_text"))


# --------------------------------------------------------------------------- trigger / keyword intents


def uniform_prob_map(taxonomy: Taxonomy) -> Column:
    n = max(1, len(taxonomy.intents))
    return F.map_from_arrays(
        taxonomy.intents_array(),
        F.transform(taxonomy.intents_array(), lambda _: F.lit(1.0 / n)),
    )


def trigger_prob_map(taxonomy: Taxonomy, intent: Column) -> Column:
    keys = F.array_distinct(F.concat(taxonomy.intents_array(), F.array(intent)))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.when(k == intent, 0.85).otherwise(0.05)))


def strong_trigger(df: DataFrame, text_col: str, rules: RuleBook, taxonomy: Taxonomy) -> DataFrame:
    """Add ``intent, confidence, method, prob_map`` from the ordered strong-trigger rules.

    The text is stripped first; blank text gets the general intent with a
    uniform probability map.
    """
    text = strip(F.col(text_col))
    label = first_match_label(text, rules.rules("strong_trigger"))
    blank = is_blank(F.col(text_col))
    return (
        df.withColumn("__label", label)
        .withColumn("__blank", blank)
        .withColumn(
            "intent",
            F.when(F.col("__blank"), F.lit(GENERAL_INTENT)).otherwise(F.col("__label")),
        )
        .withColumn(
            "confidence",
            F.when(F.col("__blank"), F.lit(0.10))
            .when(F.col("__label").isNotNull(), F.lit(0.85))
            .otherwise(F.lit(None).cast("double")),
        )
        .withColumn(
            "method",
            F.when(F.col("__blank"), F.lit("empty_input"))
            .when(F.col("__label").isNotNull(), F.lit("strong_trigger"))
            .otherwise(F.lit("no_trigger")),
        )
        .withColumn(
            "prob_map",
            F.when(F.col("__blank"), uniform_prob_map(taxonomy)).when(
                F.col("__label").isNotNull(), trigger_prob_map(taxonomy, F.col("__label"))
            ),
        )
        .drop("__label", "__blank")
    )


def strong_trigger_intent(eval_cases: DataFrame, intent_rules: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Trigger-rule intent per evaluation case (first matching rule by priority wins)."""
    out = strong_trigger(case_texts(eval_cases), "customer_text", RuleBook(intent_rules), Taxonomy(taxonomy))
    return out.select("case_id", "intent", "confidence", "method", "prob_map")


def keyword_intent(df: DataFrame, text_col: str, rules: RuleBook) -> DataFrame:
    """Add the simple baseline's keyword ``intent, confidence, method`` (text not stripped)."""
    label = first_match_label(F.col(text_col), rules.rules("baseline_keyword"))
    return (
        df.withColumn("__label", label)
        .withColumn("intent", F.coalesce(F.col("__label"), F.lit(GENERAL_INTENT)))
        .withColumn("confidence", F.when(F.col("__label").isNotNull(), 0.60).otherwise(0.35))
        .withColumn(
            "method", F.when(F.col("__label").isNotNull(), "keyword_rule").otherwise("keyword_fallback")
        )
        .drop("__label")
    )


def baseline_keyword_intent(eval_cases: DataFrame, intent_rules: DataFrame) -> DataFrame:
    out = keyword_intent(case_texts(eval_cases), "customer_text", RuleBook(intent_rules))
    return out.select("case_id", "intent", "confidence", "method")


# --------------------------------------------------------------------------- anger and gold labels


def anger_flags(eval_cases: DataFrame, intent_rules: DataFrame) -> DataFrame:
    """Router and labeller anger flags per evaluation case."""
    rules = RuleBook(intent_rules)
    text = F.col("customer_text")
    return case_texts(eval_cases).select(
        "case_id",
        any_match(text, rules.single_pattern("anger_router")).alias("angry_router"),
        any_match(text, rules.single_pattern("anger_label")).alias("angry_label"),
    )


def gold_columns(df: DataFrame, intent_col: str, text_col: str, rules: RuleBook, taxonomy: Taxonomy) -> DataFrame:
    """Add ``gold_decision, gold_reason, edge_case_tag`` from the intent's routing and the anger rule."""
    angry = any_match(F.col(text_col), rules.single_pattern("anger_label"))
    base = F.coalesce(taxonomy.default_routing(F.col(intent_col)), F.lit("auto_handle"))
    return (
        df.withColumn("__angry", angry)
        .withColumn("gold_decision", F.when(F.col("__angry"), "escalate").otherwise(base))
        .withColumn("gold_reason", F.when(F.col("__angry"), "customer_frustration").otherwise("default_routing"))
        .withColumn("edge_case_tag", F.when(F.col("__angry"), "angry_sentiment").otherwise("standard"))
        .drop("__angry")
    )


def gold_labels(eval_cases: DataFrame, taxonomy: DataFrame, intent_rules: DataFrame) -> DataFrame:
    """Gold decision, reason and edge tag per case, from its (smallest) stratum intent."""
    per_case = eval_cases.groupBy("case_id").agg(
        F.min_by(F.struct("gold_intent", "customer_text"), F.struct("gold_intent", "customer_text")).alias("g")
    ).select("case_id", F.col("g.gold_intent").alias("gold_intent"), F.col("g.customer_text").alias("customer_text"))
    out = gold_columns(per_case, "gold_intent", "customer_text", RuleBook(intent_rules), Taxonomy(taxonomy))
    return out.select("case_id", "gold_decision", "gold_reason", "edge_case_tag")


# --------------------------------------------------------------------------- weak labels


def weak_label_scores(text: Column, phrases: dict[str, list[str]]) -> Column:
    """Array of ``(score, intent)`` structs: distinct phrases of each intent found as substrings of lower-case ``text``."""
    items = []
    for intent in sorted(phrases):
        score = F.lit(0)
        for p in phrases[intent]:
            score = score + F.when(text.contains(p.lower()), 1).otherwise(0)
        items.append(F.struct(score.cast("int").alias("score"), F.lit(intent).alias("intent")))
    return F.array(*items) if items else F.array().cast("array<struct<score:int,intent:string>>")


def weak_labels(cases: DataFrame, held_out: DataFrame, intent_rules: DataFrame) -> DataFrame:
    """Clear-winner keyword labels for training cases; ``held_out(case_id)`` cases are excluded.

    A case is kept when its best intent scores at least 1 and beats the
    runner-up by at least 1.
    """
    rules = RuleBook(intent_rules)
    phrases = rules.phrases_by_label("weak_label")
    held_out = held_out.select("case_id").distinct()
    pool = cases.join(held_out, "case_id", "left_anti")
    lowered = pool.select("case_id", F.lower(F.coalesce("customer_text", F.lit(""))).alias("text"))
    # As a generator, the scores are made once per case.  A plain column would be copied into the filter
    # below, which then runs on all messages before the joins that leave the cases.
    scores = F.sort_array(weak_label_scores(F.col("text"), phrases), asc=False)
    ranked = lowered.select("case_id", F.explode(F.array(scores)).alias("s"))
    top = F.col("s")[0]
    second = F.coalesce(F.col("s")[1]["score"], F.lit(0))
    return ranked.where((top["score"] >= 1) & (top["score"] - second >= 1)).select(
        "case_id", top["intent"].alias("intent"), top["score"].cast("int").alias("score")
    )


def label_histogram(weak: DataFrame) -> DataFrame:
    """Examples per weak label with share and rank (aggregated rows only are ranked)."""
    counts = weak.groupBy("intent").agg(F.count(F.lit(1)).alias("examples"))
    total = weak.agg(F.count(F.lit(1)).alias("total"))
    # One row per label of the weak-label rule set (a bounded dimension), so
    # ranking them in one window is a handful of rows.
    order = Window.orderBy(F.desc("examples"), F.asc("intent"))
    return counts.crossJoin(F.broadcast(total)).select(
        "intent",
        "examples",
        (F.col("examples") / F.col("total")).cast("double").alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def seeded_order(key: Column, seed: int) -> list[Column]:
    """A repeatable pseudo-random total order determined by ``key`` and ``seed`` only."""
    return [F.xxhash64(key, F.lit(seed)), key]


def balanced_training_sample(weak: DataFrame, per_class: int = 300, seed: int = 42) -> DataFrame:
    """At most ``per_class`` weak-labelled cases per intent, chosen by a seeded hash of case_id.

    The ``row_number() <= n`` filter is planned as a window group limit, so
    each map task forwards at most ``per_class`` rows per intent to the shuffle
    even when one intent holds most of the data.
    """
    w = Window.partitionBy("intent").orderBy(*seeded_order(F.col("case_id"), seed))
    return (
        weak.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= per_class)
        .select("case_id", "intent", "score")
    )


# --------------------------------------------------------------------------- taxonomy lookup


def taxonomy_lookup(system_predictions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    tax = Taxonomy(taxonomy)
    valid = tax.valid_intent(F.col("intent"))
    return (
        system_predictions.select("system", "case_id", "intent")
        .distinct()
        .withColumn("valid_intent", valid)
        .select(
            "system",
            "case_id",
            "intent",
            "valid_intent",
            tax.sensitive_or_null(F.col("valid_intent")).alias("sensitive"),
            tax.default_routing(F.col("valid_intent")).alias("default_routing"),
        )
    )
