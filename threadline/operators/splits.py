"""Evaluation assets: stratified dev / golden splits, reports, leakage checks and the retrieval corpus.

Strata are processed in priority order and a case chosen by one stratum is
never offered to a later one.  Only a bounded candidate set can influence the
choice (for stratum i, the first ``sum(need_0..need_i)`` matching cases by
the seeded hash order), so one pass with a window group limit picks those
candidates from the whole case table and the sequential resolution then runs
over that small set only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.ordering import global_positions
from threadline.functions.rules import RuleBook, Taxonomy, any_match
from threadline.functions.text import normalize_ws, word_tokens
from threadline.operators.labels import GENERAL_INTENT, gold_columns, seeded_order
from threadline.operators.search import Search
from threadline.operators.threads import eval_eligibility
from threadline.sources.workspace import materialize, materialize_observed


class StratumTooSmall(RuntimeError):
    """A stratum has fewer eligible candidates than the split needs."""


def _strata(rules: RuleBook) -> list[tuple[str, str | None]]:
    strata = [(r.label, r.pattern) for r in rules.rules("baseline_keyword")]
    strata.append((GENERAL_INTENT, None))
    return strata


def stratified_split(
    cases: DataFrame,
    intent_rules: DataFrame,
    taxonomy: DataFrame,
    dev_count: int = 3,
    gold_count: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Select ``dev_count`` dev and ``gold_count`` golden cases per stratum, in stratum order.

    Raises :class:`StratumTooSmall` when a stratum has too few unused eligible
    candidates.
    """
    rules = RuleBook(intent_rules)
    tax = Taxonomy(taxonomy)
    need = dev_count + gold_count
    strata = _strata(rules)
    eligible = eval_eligibility(cases, keep=("first_agent_reply",)).where("eligible and case_id is not null")
    matched = F.array(
        *[
            F.when(F.lit(True) if p is None else any_match(F.col("clean_text"), p), F.lit(i))
            for i, (_, p) in enumerate(strata)
        ]
    )
    h, tie = seeded_order(F.col("case_id"), seed)
    exploded = eligible.select(
        "case_id", "clean_text", "first_agent_reply", F.explode(F.filter(matched, lambda x: x.isNotNull())).alias("stratum")
    ).withColumn("h", h)
    # Stratum i can lose at most need*i of its first candidates to earlier strata.
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("h", "case_id"))
    limit = (F.col("stratum") + 1) * need
    pool = materialize(exploded.withColumn("__rn", rank).where(F.col("__rn") <= limit).drop("__rn"), "strata-pool")

    # Strata are taken in order; each written pick is small (``need`` rows), so
    # the picks so far are a union of a few file reads, and the write of each
    # pick also counts it.
    picks: list[DataFrame] = []
    for i, (label, _) in enumerate(strata):
        cand = pool.where(F.col("stratum") == i)
        for earlier in picks:
            cand = cand.join(earlier.select("case_id"), "case_id", "left_anti")
        picked, m = materialize_observed(
            cand.orderBy("h", "case_id").limit(need).withColumn("gold_intent", F.lit(label)),
            "stratum",
            rows=F.count(F.lit(1)),
        )
        got = int(m["rows"] or 0)
        if got < need:
            raise StratumTooSmall(f"stratum {label!r} has {got} eligible candidates, {need} needed")
        picks.append(picked)
    chosen = picks[0]
    for p in picks[1:]:
        chosen = chosen.unionByName(p)

    pos = F.row_number().over(Window.partitionBy("gold_intent").orderBy("h", "case_id"))
    out = chosen.withColumn("__pos", pos).withColumn(
        "split", F.when(F.col("__pos") <= dev_count, "dev").otherwise("golden")
    )
    out = gold_columns(out, "gold_intent", "clean_text", rules, tax)
    return out.select(
        "case_id",
        "split",
        F.col("clean_text").alias("customer_text"),
        "gold_intent",
        "gold_decision",
        "gold_reason",
        "edge_case_tag",
        F.col("first_agent_reply").alias("historical_agent_reply"),
    )


def split_report(eval_cases: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Dev and golden case counts per gold intent with expected routing, plus a total row."""
    tax = Taxonomy(taxonomy)
    per_intent = (
        eval_cases.select("case_id", "split", "gold_intent")
        .distinct()
        .groupBy("gold_intent")
        .agg(
            F.count_if(F.col("split") == "dev").cast("long").alias("dev_cases"),
            F.count_if(F.col("split") == "golden").cast("long").alias("golden_cases"),
        )
    )
    total = per_intent.agg(
        F.lit(None).cast("string").alias("gold_intent"),
        F.coalesce(F.sum("dev_cases"), F.lit(0)).cast("long").alias("dev_cases"),
        F.coalesce(F.sum("golden_cases"), F.lit(0)).cast("long").alias("golden_cases"),
    )
    return per_intent.withColumn("expected_routing", tax.default_routing(F.col("gold_intent"))).unionByName(
        total.withColumn("expected_routing", F.lit(None).cast("string"))
    )


def held_out_ids(eval_cases: DataFrame, human_scores: DataFrame) -> DataFrame:
    """Distinct case ids of every evaluation and agreement case."""
    return eval_cases.select("case_id").unionByName(human_scores.select("case_id")).distinct()


def retrieval_corpus(
    cases: DataFrame, eval_cases: DataFrame, human_scores: DataFrame, max_docs: int | None = None
) -> DataFrame:
    """Resolved cases that are not held out, numbered by root file position.

    ``cases`` must carry ``root_pos`` (see ``build_cases(with_root_pos=True)``).
    """
    kept = cases.join(held_out_ids(eval_cases, human_scores), "case_id", "left_anti").select(
        "case_id", F.col("customer_text").alias("text"), F.col("first_agent_reply").alias("reply"), "root_pos"
    )
    if max_docs is not None:
        kept = kept.orderBy("root_pos", "case_id").limit(max_docs)
    numbered = global_positions(kept, [F.col("root_pos"), F.col("case_id")], name="doc_pos")
    return numbered.select("doc_pos", "case_id", "text", "reply")


def _norm_lower(c):
    return F.lower(normalize_ws(c))


def leakage_checks(eval_cases: DataFrame, human_scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row per overlap check with its number of offending case ids."""
    dev = eval_cases.where(F.col("split") == "dev").select("case_id").distinct()
    golden = eval_cases.where(F.col("split") == "golden").select("case_id").distinct()
    corpus_ids = corpus.select("case_id").distinct()
    agreement = human_scores.select("case_id").distinct()
    corpus_text = corpus.select(_norm_lower(F.col("text")).alias("t")).where(F.col("t").isNotNull()).distinct()
    eval_text = eval_cases.select("case_id", _norm_lower(F.col("customer_text")).alias("t"))

    def check(name: str, offenders: DataFrame) -> DataFrame:
        return offenders.select("case_id").distinct().agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check"), "violations"
        )

    checks = [
        check("dev_golden_ids", dev.join(golden, "case_id", "left_semi")),
        check("golden_corpus_ids", golden.join(corpus_ids, "case_id", "left_semi")),
        check("dev_corpus_ids", dev.join(corpus_ids, "case_id", "left_semi")),
        check("agreement_in_golden", agreement.join(golden, "case_id", "left_anti")),
        check("eval_corpus_text", eval_text.join(corpus_text, "t", "left_semi")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))


def near_copy_leaks(eval_cases: DataFrame, corpus: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Evaluation cases whose words are mostly those of a corpus text: number of such texts and the most similar one.

    Similarity is the share of shared words among the distinct words of both.  Equal sets of words are
    compared once, and only pairs that reach ``threshold`` leave the tasks that compare them.
    """
    words = lambda text: F.array_sort(F.array_distinct(word_tokens(F.col(text))))
    key = F.sha2(F.array_join("words", " "), 256)
    cases = eval_cases.select("split", "case_id", words("customer_text").alias("words")).where(F.size("words") > 0)
    cases = materialize(cases.withColumn("key", key), "eval")
    texts = corpus.select("case_id", words("text").alias("words")).where(F.size("words") > 0).withColumn("key", key)
    texts = texts.groupBy("key").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("case_id").alias("first"))
    texts = global_positions(texts, [F.col("key")], name="doc_pos")
    sets = global_positions(cases.groupBy("key").agg(F.first("words").alias("words")), [F.col("key")], name="set")
    # Only words of evaluation cases can be shared; they are numbered.
    each = sets.select("set", F.explode("words").alias("word"))
    numbers = global_positions(each.select("word").distinct(), [F.col("word")], name="t").select("word", F.col("t").cast("int").alias("t"))
    terms = each.join(numbers, "word").select(F.col("set").alias("case_id"), "t", F.lit(1.0).alias("qw"), F.lit(0.0).alias("lex"))
    held = texts.select("doc_pos", F.size("words").cast("double").alias("norm"), F.explode("words").alias("word")).join(numbers, "word")
    entry = F.struct("t", F.lit(1.0).alias("w"), F.lit(0.0).alias("lex"))
    vectors = held.groupBy("doc_pos", "norm").agg(F.collect_list(entry).alias("terms")).withColumn("case_id", F.col("doc_pos"))
    near = Search(terms, materialize(vectors, "word-sets")).every("similarity", threshold).withColumnRenamed("case_id", "set")
    best = F.max_by("first", F.struct("similarity", -F.col("first"))).alias("nearest_case_id")
    found = near.join(texts.select("doc_pos", "n", "first"), "doc_pos").groupBy("set").agg(F.sum("n").alias("copies"), best, F.max("similarity").alias("similarity"))
    found = found.join(sets.select("set", "key"), "set")
    return cases.join(found, "key").select("split", "case_id", "copies", "nearest_case_id", "similarity")


def split_manifest(eval_cases: DataFrame, human_scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row: split sizes, agreement subset size, corpus size and whether all leakage checks pass."""
    counts = eval_cases.select("case_id", "split").distinct().agg(
        F.count_if(F.col("split") == "dev").cast("long").alias("dev_cases"),
        F.count_if(F.col("split") == "golden").cast("long").alias("golden_cases"),
    )
    agreement = human_scores.agg(F.count_distinct("case_id").cast("long").alias("agreement_cases"))
    docs = corpus.agg(F.count(F.lit(1)).cast("long").alias("corpus_docs"))
    leak = leakage_checks(eval_cases, human_scores, corpus).agg(F.bool_and("passed").alias("leakage_free"))
    return counts.crossJoin(agreement).crossJoin(docs).crossJoin(leak)


def proxy_reply_scores(reply, site: str):
    """Rule-based proxy scores of a reference reply: (correctness, tone, completeness, actionability)."""
    h = F.lower(reply)
    dm = reply.contains("DM") | h.contains("dm") | h.contains("link")
    steps = F.lit(False)
    for w in ["settings", "restart", site, "check", "update", "version"]:
        steps = steps | h.contains(w)
    friendly = F.lit(False)
    for w in ["happy to help", "reach out", "here for you", "help"]:
        friendly = friendly | h.contains(w)
    correctness = F.when(steps | dm, 5).otherwise(4)
    tone = F.when(friendly, 5).otherwise(4)
    completeness = F.when(dm & ~steps, 4).otherwise(5)
    actionability = F.when(steps | dm, 5).otherwise(3)
    return correctness, tone, completeness, actionability


def agreement_subset(
    eval_cases: DataFrame, per_intent: int = 5, max_rows: int = 40, site: str = "nimbus.example"
) -> DataFrame:
    """First cases per intent (by case_id) of the golden set, up to ``max_rows``, with proxy scores."""
    golden = (
        eval_cases.where((F.col("split") == "golden") & F.col("historical_agent_reply").isNotNull())
        .groupBy("case_id")
        .agg(F.min_by(F.struct("gold_intent", "historical_agent_reply"), F.col("gold_intent")).alias("g"))
        .select("case_id", "g.gold_intent", "g.historical_agent_reply")
    )
    w = Window.partitionBy("gold_intent").orderBy("case_id")
    firsts = golden.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= per_intent)
    chosen = firsts.orderBy("gold_intent", "case_id").limit(max_rows)
    c, t, m, a = proxy_reply_scores(F.col("historical_agent_reply"), site)
    return chosen.select(
        "case_id",
        "gold_intent",
        c.cast("int").alias("correctness_groundedness"),
        t.cast("int").alias("tone_brand_fit"),
        m.cast("int").alias("completeness"),
        a.cast("int").alias("actionability"),
        F.round((c + t + m + a) / 4.0, 2).cast("double").alias("overall_score"),
    )


def eval_sample(eval_cases: DataFrame, n: int | None = None) -> DataFrame:
    """Golden cases ordered by case_id, the first ``n`` of them (all by default)."""
    golden = eval_cases.where(F.col("split") == "golden").dropDuplicates(["case_id"]).select(
        "case_id", "customer_text", "gold_intent", "gold_decision", "rubric_checklist"
    )
    if n is not None:
        golden = golden.orderBy("case_id").limit(n)
    return golden
