"""One callable per job: ``job(spark, data_dir, **params) -> DataFrame``.

Each job reads the input tables it needs from ``data_dir`` (one Parquet
dataset per table), chains the operators of :mod:`threadline.operators`, and
returns the result DataFrame without collecting it.  Intermediate tables that
several steps of one job reuse are written once per job.  The retrieval index
and the intent model are stored in the shared work folder and loaded by every
later job on the same tables; changed tables get a new index and model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.text import strip
from threadline.operators import classifier as clf
from threadline.operators import judge as jd
from threadline.operators import labels as lb
from threadline.operators import metrics as mt
from threadline.operators import replies as rp
from threadline.operators import responses as rs
from threadline.operators import retrieval as rt
from threadline.operators import routing as ro
from threadline.operators import splits as sp
from threadline.operators import threads as th
from threadline.operators.index import CorpusIndex, emerging_terms, stop_words_of
from threadline.operators.index import index_meta as build_index_meta
from threadline.sources.sinks import write_parquet
from threadline.sources.stored import new_path, newest_path, table_state
from threadline.sources.tables import Tables
from threadline.sources.workspace import checkpoint_root, materialize, work_path

BRAND = th.DEFAULT_BRAND


def tables(spark: SparkSession, data_dir: str) -> Tables:
    checkpoint_root(spark)
    return Tables(spark, data_dir)


# --------------------------------------------------------------------------- threading


def ingest_tweets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed messages, the rows set aside and the counts of both; return the typed messages."""
    tweets = tables(spark, data_dir).tweets
    out = output_dir or work_path(spark, "ingest")
    typed, quarantine = th.ingest_messages(tweets)
    for name, table in {"messages": typed, "quarantine": quarantine, "counts": th.ingest_counts(tweets)}.items():
        write_parquet(table, os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "messages"))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows set aside by ingest (no usable message id), with the reason, for repair upstream."""
    _, quarantine = th.ingest_messages(tables(spark, data_dir).tweets)
    return quarantine


def dedupe_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.dedupe_messages(tables(spark, data_dir).tweets)


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.thread_roots(th.dedupe_messages(tables(spark, data_dir).tweets))


def build_cases(spark: SparkSession, data_dir: str, brand: str = BRAND, output_dir: str | None = None) -> DataFrame:
    """Write the resolved cases of a brand (``cases``) and their counts (``manifest``); return the cases."""
    from threadline.plans.build import write_cases

    return write_cases(tables(spark, data_dir).tweets, output_dir or work_path(spark, "cases"), brand)


def response_times(spark: SparkSession, data_dir: str, target: float = 3600) -> DataFrame:
    return th.response_times(tables(spark, data_dir).tweets, target)


def repeat_contacts(spark: SparkSession, data_dir: str, days: float = 7) -> DataFrame:
    return th.repeat_contacts(tables(spark, data_dir).tweets, days)


def emerging_issues(spark: SparkSession, data_dir: str, brand: str = BRAND, k: int = 20) -> DataFrame:
    """Per week the words and word pairs that customers write to the brand suddenly more often than before."""
    t = tables(spark, data_dir)
    messages = th.dedupe_messages(t.tweets).where("inbound and in_response_to_tweet_id is null")
    named = F.lower("text").contains(f"@{brand}".lower())
    week = F.date_trunc("week", th.parse_created_at(F.col("created_at"))).cast("date")
    weekly = materialize(messages.where(named).select(week.alias("week"), "text").where("week is not null"), "weekly-messages")
    return emerging_terms(weekly, stop_words_of(t.intent_rules), k)


def unresolved_cases(
    spark: SparkSession, data_dir: str, brand: str = BRAND, handles: list[str] | None = None
) -> DataFrame:
    return th.unresolved_cases(tables(spark, data_dir).tweets, brand, handles)


def capped_cases(spark: SparkSession, data_dir: str, brand: str = BRAND, max_resolved: int = 30000) -> DataFrame:
    return th.capped_cases(tables(spark, data_dir).tweets, brand, max_resolved)


def corpus_manifest(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    return th.corpus_manifest(tables(spark, data_dir).tweets, brand)


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.brand_profile(tables(spark, data_dir).tweets)


def opening_phrases(spark: SparkSession, data_dir: str, brand: str = BRAND, n: int = 3, k: int = 20) -> DataFrame:
    return th.opening_phrases(tables(spark, data_dir).tweets, brand, n, k)


def brand_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.brand_reach_approx(tables(spark, data_dir).tweets)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.normalize_text(tables(spark, data_dir).tweets)


def eval_eligibility(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    return th.eval_eligibility(th.build_cases(tables(spark, data_dir).tweets, brand))


# --------------------------------------------------------------------------- rules and labels


def strong_trigger_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.strong_trigger_intent(t.eval_cases, t.intent_rules, t.taxonomy)


def baseline_keyword_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.baseline_keyword_intent(t.eval_cases, t.intent_rules)


def anger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.anger_flags(t.eval_cases, t.intent_rules)


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.gold_labels(t.eval_cases, t.taxonomy, t.intent_rules)


def weak_labels(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.weak_labels(th.build_cases(t.tweets, brand), t.eval_cases.select("case_id"), t.intent_rules)


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.label_histogram(weak_labels(spark, data_dir))


def balanced_training_sample(spark: SparkSession, data_dir: str, per_class: int = 300, seed: int = 42) -> DataFrame:
    return lb.balanced_training_sample(weak_labels(spark, data_dir), per_class, seed)


def taxonomy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lb.taxonomy_lookup(t.system_predictions, t.taxonomy)


# --------------------------------------------------------------------------- evaluation assets


def stratified_split(
    spark: SparkSession, data_dir: str, dev_count: int = 3, gold_count: int = 20, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Write the two evaluation sets (``dev``, ``golden``) and return both; fails if a stratum has too few candidates."""
    t = tables(spark, data_dir)
    out = output_dir or work_path(spark, "evaluation-sets")
    cases = materialize(th.build_cases(t.tweets), "split-cases")
    chosen = sp.stratified_split(cases, t.intent_rules, t.taxonomy, dev_count, gold_count, seed)
    sets = [os.path.join(out, name) for name in ("dev", "golden")]
    for path in sets:
        write_parquet(chosen.where(F.col("split") == os.path.basename(path)), path)
    return spark.read.parquet(*sets)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return sp.split_report(t.eval_cases, t.taxonomy)


def corpus(spark: SparkSession, data_dir: str, max_docs: int | None = None) -> DataFrame:
    """The retrieval corpus: resolved cases minus every held-out case, numbered by root position."""
    t = tables(spark, data_dir)
    cases = th.build_cases(t.tweets, with_root_pos=True)
    return sp.retrieval_corpus(cases, t.eval_cases, t.human_scores, max_docs)


def retrieval_corpus(spark: SparkSession, data_dir: str, max_docs: int | None = None) -> DataFrame:
    return corpus(spark, data_dir, max_docs)


def leakage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return sp.leakage_checks(t.eval_cases, t.human_scores, corpus(spark, data_dir))


def near_copy_leaks(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return sp.near_copy_leaks(tables(spark, data_dir).eval_cases, corpus(spark, data_dir), threshold)


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return sp.split_manifest(t.eval_cases, t.human_scores, corpus(spark, data_dir))


def agreement_subset(
    spark: SparkSession, data_dir: str, per_intent: int = 5, max_rows: int = 40, site: str = "nimbus.example"
) -> DataFrame:
    return sp.agreement_subset(tables(spark, data_dir).eval_cases, per_intent, max_rows, site)


def eval_sample(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return sp.eval_sample(tables(spark, data_dir).eval_cases, n)


# --------------------------------------------------------------------------- index and retrieval


#: The tables that the index and the intent model are made from.
LEARNED_FROM = ["tweets", "eval_cases", "human_scores", "intent_rules"]


def corpus_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> CorpusIndex:
    """The index in ``index_dir``, or the stored one of these tables, which is built first if there is none."""
    t = tables(spark, data_dir)
    if index_dir is None:
        state = table_state(spark, data_dir, LEARNED_FROM)
        index_dir = newest_path(spark, "index", state, "corpus_stats")
        if index_dir is None:
            index_dir = new_path(spark, "index", state)
            corpus_index_build(spark, data_dir, index_dir)
    return CorpusIndex.load(spark, index_dir, stop_words_of(t.intent_rules))


def index_doc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return CorpusIndex(corpus(spark, data_dir), []).docs


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return CorpusIndex(corpus(spark, data_dir), []).terms


def index_vocabulary(spark: SparkSession, data_dir: str, max_terms: int = 8000) -> DataFrame:
    t = tables(spark, data_dir)
    return CorpusIndex(corpus(spark, data_dir), stop_words_of(t.intent_rules), max_terms).vocab


def tfidf_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir).postings


def index_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    idx = corpus_index(spark, data_dir)
    held = sp.held_out_ids(t.eval_cases, t.human_scores)
    return build_index_meta(idx.corpus, held, idx.docs, idx.vocab, idx.terms)


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.eval_queries(tables(spark, data_dir).eval_cases)


def bm25_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.bm25_scores(_queries(spark, data_dir), corpus_index(spark, data_dir))


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.cosine_scores(_queries(spark, data_dir), corpus_index(spark, data_dir))


def hybrid_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return rt.hybrid_topk(_queries(spark, data_dir), corpus_index(spark, data_dir), k).drop("hybrid")


def retrieval_summary(spark: SparkSession, data_dir: str, k: int = 3, cold_threshold: float = 0.25) -> DataFrame:
    q = _queries(spark, data_dir)
    ranked = rt.hybrid_ranked(q, corpus_index(spark, data_dir), k)
    return rt.retrieval_summary(q, ranked, cold_threshold)


def bm25_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return rt.bm25_topk(_queries(spark, data_dir), corpus_index(spark, data_dir), k)


def cosine_topk(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top-k past cases per query by vector-space similarity alone (the third retrieval variant)."""
    return rt.cosine_topk(_queries(spark, data_dir), corpus_index(spark, data_dir), k)


def retrieval_comparison(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """How often and how early each retrieval variant finds a past case of the right intent for the golden cases."""
    t = tables(spark, data_dir)
    index = corpus_index(spark, data_dir)
    golden = t.eval_cases.where("split = 'golden'").groupBy("case_id").agg(F.first("gold_intent").alias("gold_intent"))
    queries = _queries(spark, data_dir).where("not blank").join(golden, "case_id")
    hits = None
    for variant, top in (("bm25", rt.bm25_topk), ("cosine", rt.cosine_topk), ("hybrid", rt.hybrid_ranked)):
        own = top(queries.drop("gold_intent"), index, k).select(F.lit(variant).alias("variant"), "case_id", "rank", "doc_pos")
        hits = own if hits is None else hits.unionByName(own)
    labelled = lb.strong_trigger(index.corpus.select("doc_pos", "text"), "text", lb.RuleBook(t.intent_rules), lb.Taxonomy(t.taxonomy))
    labelled = labelled.where("method = 'strong_trigger'").select("doc_pos", F.col("intent").alias("hit_intent"))
    return mt.retrieval_quality(hits.join(labelled, "doc_pos"), queries.select("case_id", "gold_intent"), k)


def corpus_index_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the index tables, to the store unless a folder is named, and return the one-row index description."""
    from threadline.plans.build import write_index

    checkpoint_root(spark)
    return write_index(spark, data_dir, output_dir or new_path(spark, "index", table_state(spark, data_dir, LEARNED_FROM)))


def index_refresh(spark: SparkSession, data_dir: str, cut: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Bring an index of the messages up to ``cut`` (by default the first 90 %) up to date with the later ones.

    Returns the documents that changed.  The refreshed index is stored, and later searches on these tables use it.
    """
    from threadline.plans.refresh import refresh_index

    checkpoint_root(spark)
    out = new_path(spark, "index", table_state(spark, data_dir, LEARNED_FROM))
    return refresh_index(spark, data_dir, work_dir or work_path(spark, "growing-index"), out, cut)


# --------------------------------------------------------------------------- replies and routing


def draft_replies(
    spark: SparkSession,
    data_dir: str,
    site: str = rp.DEFAULT_SITE,
    dm_reply: str = rp.DM_REPLY,
    no_hit_reply: str = rp.NO_HIT_REPLY,
) -> DataFrame:
    q = _queries(spark, data_dir)
    idx = corpus_index(spark, data_dir)
    hits = rt.hybrid_topk(q, idx, 3)
    drafts = rp.draft_replies(q, hits, idx.stop_words, site, dm_reply, no_hit_reply)
    return drafts.select("case_id", "draft_reply", "groundedness", "generation_mode")


def groundedness_scores(spark: SparkSession, data_dir: str, site: str = rp.DEFAULT_SITE) -> DataFrame:
    q = _queries(spark, data_dir)
    idx = corpus_index(spark, data_dir)
    hits = rt.hybrid_topk(q, idx, 3)
    return rp.draft_replies(q, hits, idx.stop_words, site).select("case_id", "reply_tokens", "matched_tokens", "groundedness")


def _agent_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.latest_predictions(tables(spark, data_dir).system_predictions).where(F.col("system") == "agent")


def route_cases(spark: SparkSession, data_dir: str, thresholds: ro.Thresholds = ro.Thresholds()) -> DataFrame:
    t = tables(spark, data_dir)
    return ro.route_cases(_agent_latest(spark, data_dir), t.eval_cases, t.intent_rules, t.taxonomy, thresholds)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ro.threshold_sweep(_agent_latest(spark, data_dir), t.eval_cases, t.intent_rules, t.taxonomy)


def trivial_baseline(spark: SparkSession, data_dir: str, **texts: str) -> DataFrame:
    """``texts`` may set ``majority_intent`` and ``fixed_reply``."""
    return ro.trivial_baseline(tables(spark, data_dir).eval_cases, **texts)


def simple_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ro.simple_baseline(t.eval_cases, t.intent_rules, t.taxonomy)


# --------------------------------------------------------------------------- classifier


def train_intent_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the intent model on the current tables, write it to ``model_dir`` or the store, and describe it in one row."""
    t = tables(spark, data_dir)
    path = model_dir or new_path(spark, "intent-model", table_state(spark, data_dir, LEARNED_FROM + ["taxonomy"]))
    cases = materialize(th.build_cases(t.tweets), "training-cases")
    weak = lb.weak_labels(cases, sp.held_out_ids(t.eval_cases, t.human_scores), t.intent_rules)
    return clf.train(lb.balanced_training_sample(weak), cases, stop_words_of(t.intent_rules), path)


def intent_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> clf.IntentModel:
    """The model in ``model_dir``, or the stored one of these tables, which is trained first if there is none."""
    t = tables(spark, data_dir)
    if model_dir is None:
        state = table_state(spark, data_dir, LEARNED_FROM + ["taxonomy"])
        model_dir = newest_path(spark, "intent-model", state, "meta")
        if model_dir is None:
            model_dir = new_path(spark, "intent-model", state)
            train_intent_classifier(spark, data_dir, model_dir)
    return clf.IntentModel(spark, model_dir, stop_words_of(t.intent_rules))


def predict_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return clf.predict(lb.case_texts(t.eval_cases), intent_model(spark, data_dir), t.intent_rules, t.taxonomy)


def classifier_dev_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    dev = (
        t.eval_cases.where(F.col("split") == "dev")
        .dropDuplicates(["case_id"])
        .select("case_id", F.col("customer_text").alias("text"), "gold_intent")
    )
    pred = clf.argmax_class(dev.select("case_id", "text"), intent_model(spark, data_dir))
    pairs = dev.join(pred, "case_id", "inner").withColumn("system", F.lit("model"))
    return mt.per_class_metrics(pairs).select("label", "precision", "recall", "f1", "support")


def _run_agent(spark: SparkSession, data_dir: str, texts: DataFrame, index_dir: str | None, model_dir: str | None, **options) -> DataFrame:
    from threadline.plans.agent import process

    t = tables(spark, data_dir)
    index, model = corpus_index(spark, data_dir, index_dir), intent_model(spark, data_dir, model_dir)
    return process(texts, index, model, t.intent_rules, t.taxonomy, **options)


def process_cases(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, model_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """The agent over all evaluation cases, from the stored index and model; writes ``predictions`` and returns them."""
    predictions = _run_agent(spark, data_dir, lb.case_texts(tables(spark, data_dir).eval_cases), index_dir, model_dir)
    out = os.path.join(output_dir or work_path(spark, "agent"), "predictions")
    write_parquet(predictions, out)
    return spark.read.parquet(out)


def backlog_triage(spark: SparkSession, data_dir: str, index_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Intent, draft reply and routing decision for every unanswered customer message, to work off the backlog."""
    texts = materialize(unresolved_cases(spark, data_dir).select("case_id", "customer_text"), "backlog")
    return _run_agent(spark, data_dir, texts, index_dir, model_dir).drop("system", "method")


def open_thread_triage(
    spark: SparkSession, data_dir: str, messages: DataFrame | None = None, index_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """The agent over any ``messages(case_id, customer_text)``; by default the threads in which the customer wrote last.

    A thread that is a past case itself is never its own answer.
    """
    texts = th.open_threads(tables(spark, data_dir).tweets) if messages is None else messages.select("case_id", "customer_text")
    texts = materialize(texts, "own-messages")
    out = _run_agent(spark, data_dir, texts, index_dir, model_dir, skip_own=True).drop("system", "method")
    return texts.join(out, "case_id")


def dev_router_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    preds = process_cases(spark, data_dir)
    dev = t.eval_cases.where(F.col("split") == "dev").groupBy("case_id").agg(F.min("gold_decision").alias("gold_decision"))
    pairs = preds.join(dev, "case_id", "inner")
    rates = mt.routing_rates(mt.routing_counts(pairs, ["system"]))
    cols = ["precision", "recall", "f1", "expected_cost", "always_escalate_cost"]
    return rates.select("tp", "fp", "tn", "fn", *[F.round(c, 4).alias(c) for c in cols])


def dev_router_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev cases the full agent auto-handled although gold says escalate, with the signals behind the decision."""
    t = tables(spark, data_dir)
    dev = (
        t.eval_cases.where(F.col("split") == "dev")
        .groupBy("case_id")
        .agg(F.min("gold_decision").alias("gold_decision"), F.min("gold_intent").alias("gold_intent"), F.min("customer_text").alias("customer_text"))
    )
    return (
        process_cases(spark, data_dir)
        .join(dev, "case_id", "inner")
        .where((F.col("gold_decision") == "escalate") & (F.col("decision") == "auto_handle"))
        .select(
            "case_id", "gold_intent", "intent", "confidence", "method", "max_similarity", "groundedness", "rule_triggered", "customer_text"
        )
    )


# --------------------------------------------------------------------------- checkpoint metrics


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return mt.golden_pairs(t.system_predictions, t.eval_cases)


def checkpoint_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.checkpoint_latest(tables(spark, data_dir).system_predictions)


def run_latency(spark: SparkSession, data_dir: str, pause: float = 600) -> DataFrame:
    return mt.run_latency(tables(spark, data_dir).system_predictions, pause)


def resume_pending(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    t = tables(spark, data_dir)
    return mt.resume_pending(t.system_predictions, sp.eval_sample(t.eval_cases, n))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.per_class_metrics(_pairs(spark, data_dir))


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.classification_summary(_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_matrix(_pairs(spark, data_dir))


def routing_cost(spark: SparkSession, data_dir: str, cost_fn: float = 5.0, cost_fp: float = 1.0) -> DataFrame:
    return mt.routing_cost(_pairs(spark, data_dir), cost_fn, cost_fp)


def reply_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.reply_distribution(_pairs(spark, data_dir))


def judge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.judge_means(_pairs(spark, data_dir))


def provenance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.provenance_counts(mt.latest_predictions(tables(spark, data_dir).system_predictions))


def system_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    return mt.system_comparison(
        mt.classification_summary(pairs), mt.routing_cost(pairs), mt.reply_distribution(pairs), mt.judge_means(pairs)
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.error_slices(_pairs(spark, data_dir))


def confusion_pairs(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return mt.confusion_pairs(mt.error_slices(_pairs(spark, data_dir)), k)


def rubric_scores(spark: SparkSession, data_dir: str, site: str = jd.DEFAULT_SITE) -> DataFrame:
    t = tables(spark, data_dir)
    return jd.rubric_scores(t.system_predictions, t.eval_cases, site)


# --------------------------------------------------------------------------- agreement


def agreement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jd.agreement_pairs(tables(spark, data_dir).human_scores).drop("human_notes")


def kappa_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return jd.kappa_agreement(jd.agreement_pairs(tables(spark, data_dir).human_scores))


def disagreements(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return jd.disagreements(jd.agreement_pairs(tables(spark, data_dir).human_scores), k)


def agreement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return jd.agreement_status(jd.agreement_pairs(tables(spark, data_dir).human_scores))


# --------------------------------------------------------------------------- model requests and responses


def parse_judge_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.parse_judge_responses(tables(spark, data_dir).model_responses)


def parse_classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return rs.parse_classify_responses(t.model_responses, t.taxonomy)


def parse_generate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.parse_generate_responses(tables(spark, data_dir).model_responses)


def judge_request_batches(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    t = tables(spark, data_dir)
    return rs.judge_request_batches(t.system_predictions, t.eval_cases, batch_size)


def generate_request_batches(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    """Requests for model replies to all golden cases, with their intents and best past cases."""
    t = tables(spark, data_dir)
    golden = t.eval_cases.where(F.col("split") == "golden").dropDuplicates(["case_id"]).select("case_id", "customer_text")
    intents = predict_intent(spark, data_dir)
    return rs.generate_request_batches(golden, intents, hybrid_topk(spark, data_dir), batch_size)


def classify_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to classify the cases that the trained model is unsure about."""
    t = tables(spark, data_dir)
    unsure = predict_intent(spark, data_dir).where("fallback_triggered").select("case_id")
    texts = lb.case_texts(t.eval_cases).join(unsure, "case_id", "left_semi").select("case_id", strip(F.col("customer_text")).alias("text"))
    texts = materialize(texts, "unsure-cases")
    return rs.classify_request_batches(texts, intent_model(spark, data_dir).probabilities(texts), t.taxonomy)


def apply_model_replies(spark: SparkSession, data_dir: str, site: str = rp.DEFAULT_SITE) -> DataFrame:
    """The final reply of every requested case: the model's where it is usable, else the offline draft."""
    t = tables(spark, data_dir)
    idx = corpus_index(spark, data_dir)
    replies = rs.usable_replies(t.model_responses)
    queries = _queries(spark, data_dir).join(replies.select("case_id"), "case_id", "left_semi")
    hits = materialize(rt.hybrid_topk(queries, idx, 3), "hits")
    return rp.with_model_replies(queries, hits, replies, idx.stop_words, site)


def apply_model_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None, system: str = "agent") -> DataFrame:
    """Final rubric scores of a system's replies: the model's where usable, else the offline rubric's.

    They are also added to the checkpoint of the evaluation in ``output_dir``.
    """
    from threadline.plans.evaluate import open_checkpoint, prediction_rows

    t = tables(spark, data_dir)
    checkpoint = open_checkpoint(spark, data_dir, output_dir)
    latest = materialize(mt.latest_predictions(checkpoint.rows()).where(F.col("system") == system), "predictions")
    scores = materialize(jd.final_scores(jd.rubric_scores(latest, t.eval_cases), rs.usable_scores(t.model_responses)), "scores")
    judged = scores.select("case_id", F.struct(*rs.SCORES, "judge_mode").alias("judge_scores"))
    checkpoint.append(prediction_rows(latest.drop("judge_scores").join(judged, "case_id"), system))
    return scores


def apply_model_intents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final intent and routing decision of every case, from the model where the classifier was unsure and was answered.

    Those of the golden cases are also added to the checkpoint of the evaluation in ``output_dir``.
    """
    from threadline.plans.evaluate import agent_rows, open_checkpoint

    t = tables(spark, data_dir)
    intents = materialize(clf.with_model_answers(predict_intent(spark, data_dir), rs.usable_intents(t.model_responses, t.taxonomy)), "intents")
    payload = _run_agent(spark, data_dir, lb.case_texts(t.eval_cases), None, None, intents=intents)
    payload = materialize(payload.join(intents.select("case_id", "request_id"), "case_id"), "final-intents")
    open_checkpoint(spark, data_dir, output_dir).append(agent_rows(payload, t.eval_cases))
    return payload.select("case_id", "intent", "confidence", "method", "request_id", "decision", "rule_triggered")


def request_cache_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.request_cache_dedupe(tables(spark, data_dir).model_responses)


# --------------------------------------------------------------------------- entry points


def build_eval_assets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    from threadline.plans.build import build_assets

    return build_assets(spark, data_dir, output_dir)


def evaluation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int | None = None, max_chunks: int | None = None
) -> DataFrame:
    """Run the three systems on the first ``n`` golden cases; ``max_chunks`` per system is the quota of this run."""
    from threadline.plans.evaluate import run_evaluation

    return run_evaluation(spark, data_dir, output_dir, n, max_chunks)


# --------------------------------------------------------------------------- streaming


def stream_triage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Triage of all messages so far; a run with the ``work_dir`` of an earlier one goes on where that ended."""
    from threadline.streaming import jobs as sj

    return sj.stream_triage(spark, data_dir, work_dir, files_per_batch=files_per_batch)


def stream_case_assembly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Cases of all messages so far; a run with the ``work_dir`` of an earlier one goes on where that ended."""
    from threadline.streaming import jobs as sj

    return sj.stream_case_assembly(spark, data_dir, work_dir, files_per_batch=files_per_batch)


def stream_brand_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly volume of all messages so far; a run with the ``work_dir`` of an earlier one goes on where that ended."""
    from threadline.streaming import jobs as sj

    return sj.stream_brand_volume(spark, data_dir, work_dir, files_per_batch=files_per_batch)


