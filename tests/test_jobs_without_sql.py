"""Jobs whose result plain SQL cannot state: checked against brute-force Python,
exact round trips (stream vs batch) or their fixed properties."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadline import jobs
from threadline.operators import labels as lb
from threadline.operators import splits as sp
from threadline.operators import threads as th
from threadline.sources.tables import Tables


def _pdf(df):
    return df.toPandas()


# --------------------------------------------------------------------------- weak labels


@pytest.fixture(scope="module")
def weak_inputs(spark, sf001):
    t = Tables(spark, sf001)
    cases = _pdf(th.build_cases(t.tweets).select("case_id", "customer_text"))
    held = set(_pdf(t.eval_cases.select("case_id"))["case_id"])
    rules = _pdf(t.intent_rules.where(F.col("ruleset") == "weak_label"))
    return cases, held, rules


def _brute_weak(cases, held, rules):
    phrases = defaultdict(set)
    for r in rules.itertuples():
        phrases[r.label].add(r.pattern)
    out = {}
    for r in cases.itertuples():
        if r.case_id in held or r.customer_text is None:
            continue
        text = r.customer_text.lower()
        scores = sorted(((sum(p in text for p in ps), lbl) for lbl, ps in phrases.items()), reverse=True)
        top = scores[0]
        second = scores[1][0] if len(scores) > 1 else 0
        if top[0] >= 1 and top[0] - second >= 1:
            out[int(r.case_id)] = (top[1], top[0])
    return out


def test_weak_labels_match_brute_force(spark, sf001, weak_inputs):
    expected = _brute_weak(*weak_inputs)
    got = {int(r["case_id"]): (r["intent"], r["score"]) for r in jobs.weak_labels(spark, sf001).collect()}
    assert got == expected


def test_label_histogram_counts_shares_and_ranks(spark, sf001, weak_inputs):
    expected = _brute_weak(*weak_inputs)
    counts = defaultdict(int)
    for intent, _ in expected.values():
        counts[intent] += 1
    total = sum(counts.values())
    order = sorted(counts, key=lambda i: (-counts[i], i))
    want = {i: (counts[i], round(counts[i] / total, 9), order.index(i) + 1) for i in counts}
    got = {r["intent"]: (r["examples"], round(r["share"], 9), r["rank"]) for r in jobs.label_histogram(spark, sf001).collect()}
    assert got == want


def test_balanced_sample_caps_each_class_and_ignores_partitioning(spark, sf001):
    weak = jobs.weak_labels(spark, sf001).cache()
    per_class = 40
    first = lb.balanced_training_sample(weak, per_class, seed=7)
    rows = _pdf(first)
    all_rows = _pdf(weak)
    assert set(rows["case_id"]) <= set(all_rows["case_id"])
    for intent, n in all_rows.groupby("intent").size().items():
        assert (rows["intent"] == intent).sum() == min(n, per_class)
    # Same rows from a differently partitioned input and another shuffle width.
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _pdf(lb.balanced_training_sample(weak.repartition(5), per_class, seed=7))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(again["case_id"]) == sorted(rows["case_id"])
    other_seed = _pdf(lb.balanced_training_sample(weak, per_class, seed=8))
    assert len(other_seed) == len(rows)
    weak.unpersist()


# --------------------------------------------------------------------------- stratified split


def test_stratified_split_counts_disjointness_and_eligibility(spark, sf001):
    split = _pdf(jobs.stratified_split(spark, sf001))
    strata = split.groupby("gold_intent")["split"].value_counts().unstack(fill_value=0)
    assert (strata["dev"] == 3).all() and (strata["golden"] == 20).all()
    assert split["case_id"].is_unique
    t = Tables(spark, sf001)
    elig = _pdf(th.eval_eligibility(th.build_cases(t.tweets)))
    eligible = dict(zip(elig["case_id"], zip(elig["eligible"], elig["clean_text"])))
    for r in split.itertuples():
        ok, clean = eligible[r.case_id]
        assert ok and clean == r.customer_text
    again = _pdf(jobs.stratified_split(spark, sf001))
    assert sorted(map(tuple, again[["case_id", "split", "gold_intent"]].values)) == sorted(
        map(tuple, split[["case_id", "split", "gold_intent"]].values)
    )


def test_stratified_split_fails_on_a_short_stratum(spark, data_root):
    with pytest.raises(sp.StratumTooSmall):
        jobs.stratified_split(spark, os.path.join(data_root, "sf0.001")).collect()


# --------------------------------------------------------------------------- capped cases


def test_capped_cases_follow_the_file_order_scan(spark, sf001):
    t = Tables(spark, sf001)
    messages = th.dedupe_messages(t.tweets)
    roots = th.thread_roots(messages)
    replies = _pdf(th.brand_replies_with_roots(messages, roots, th.DEFAULT_BRAND)).sort_values("reply_pos")
    full = _pdf(th.build_cases(t.tweets))
    cap = max(2, replies["root_id"].nunique() // 3)
    seen, kept = set(), []
    for r in replies.itertuples():
        seen.add(r.root_id)
        kept.append(r)
        if len(seen) == cap:
            break
    by_root = defaultdict(list)
    for r in kept:
        if r.reply_text is not None:
            by_root[r.root_id].append(r.reply_text)
    got = _pdf(jobs.capped_cases(spark, sf001, max_resolved=cap))
    valid = set(full["case_id"])
    assert set(got["case_id"]) == {rid for rid in seen if rid in valid}
    for r in got.itertuples():
        assert list(r.agent_replies) == by_root[r.case_id]
    uncapped = _pdf(jobs.capped_cases(spark, sf001, max_resolved=10**9))
    assert set(uncapped["case_id"]) == valid


# --------------------------------------------------------------------------- approximate reach


def test_brand_reach_within_stated_error(spark, sf001):
    tw = pd.read_parquet(os.path.join(sf001, "tweets.parquet"))
    tw = tw[tw["tweet_id"].notna()].sort_values("row_pos").groupby("tweet_id", as_index=False).tail(1)
    handles = set(tw.loc[~tw["inbound"], "author_id"])
    author_of = dict(zip(tw["tweet_id"], zip(tw["author_id"], tw["inbound"])))
    reach = defaultdict(set)
    for r in tw[tw["inbound"]].itertuples():
        text = (r.text or "").lower()
        for h in handles:
            if "@" + h.lower() in text:
                reach[h].add(r.author_id)
        parent = author_of.get(r.in_response_to_tweet_id)
        if parent is not None and not parent[1]:
            reach[parent[0]].add(r.author_id)
    got = {r["author_id"]: r["approx_customers"] for r in jobs.brand_reach_approx(spark, sf001).collect()}
    assert set(got) == handles
    for h in handles:
        exact = len(reach[h])
        bound = 0.05 * exact if exact >= 1000 else 50
        assert abs(got[h] - exact) <= bound, (h, got[h], exact)


# --------------------------------------------------------------------------- leakage


def test_leakage_checks_count_id_overlaps(spark, sf001):
    ec = pd.read_parquet(os.path.join(sf001, "eval_cases.parquet"))
    hs = pd.read_parquet(os.path.join(sf001, "human_scores.parquet"))
    dev = set(ec.loc[ec["split"] == "dev", "case_id"])
    golden = set(ec.loc[ec["split"] == "golden", "case_id"])
    got = {r["check"]: (r["violations"], r["passed"]) for r in jobs.leakage_checks(spark, sf001).collect()}
    assert got["dev_golden_ids"][0] == len(dev & golden)
    assert got["agreement_in_golden"][0] == len(set(hs["case_id"]) - golden)
    assert got["golden_corpus_ids"] == (0, True) and got["dev_corpus_ids"] == (0, True)


# --------------------------------------------------------------------------- streams equal their batch results


@pytest.fixture(scope="module")
def streamed_dir(spark, sf001, tmp_path_factory):
    """A copy of the tables whose message table is split into several files, so a stream sees several batches."""
    root = tmp_path_factory.mktemp("streamed")
    t = Tables(spark, sf001)
    t.tweets.repartitionByRange(4, "row_pos").write.parquet(str(root / "tweets.parquet"))
    for name in ["taxonomy", "intent_rules", "eval_cases", "human_scores", "system_predictions", "model_responses"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), root / f"{name}.parquet")
    return str(root)


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_case_assembly_equals_batch_cases(spark, sf001, streamed_dir):
    assert _sorted_rows(jobs.stream_case_assembly(spark, streamed_dir, files_per_batch=1)) == _sorted_rows(jobs.build_cases(spark, sf001))


def test_stream_brand_volume_equals_batch_volume(spark, sf001, streamed_dir):
    from threadline.streaming.jobs import hourly_brand_volume

    batch = hourly_brand_volume(Tables(spark, sf001).tweets)
    assert _sorted_rows(jobs.stream_brand_volume(spark, streamed_dir, files_per_batch=1)) == _sorted_rows(batch)


def test_stream_triage_is_independent_of_batching(spark, sf001, streamed_dir):
    assert _sorted_rows(jobs.stream_triage(spark, streamed_dir, files_per_batch=1)) == _sorted_rows(jobs.stream_triage(spark, sf001))


# --------------------------------------------------------------------------- classifier


def test_predict_intent_cascade_is_consistent(spark, sf001):
    got = _pdf(jobs.predict_intent(spark, sf001))
    assert got["case_id"].is_unique
    assert got["confidence"].between(0, 1).all()
    assert set(got["method"]) <= {"empty_input", "strong_trigger", "model_high", "model_marginal", "model_low_confidence"}
    low = got[got["method"] == "model_low_confidence"]
    assert (low["intent"] == "general_feedback").all() and (low["confidence"] == 0.30).all()
    trig = got[got["method"] == "strong_trigger"]
    assert (trig["confidence"] == 0.85).all() and not trig["fallback_triggered"].astype(bool).any()
    again = _pdf(jobs.predict_intent(spark, sf001))
    assert sorted(map(tuple, again.values.tolist()), key=repr) == sorted(map(tuple, got.values.tolist()), key=repr)


def test_stream_case_assembly_resumes_after_a_stop(spark, sf001, tmp_path):
    import glob
    import shutil

    staging = tmp_path / "staging"
    Tables(spark, sf001).tweets.repartitionByRange(4, "row_pos").write.parquet(str(staging))
    parts = sorted(glob.glob(str(staging / "part-*.parquet")))
    data = tmp_path / "data"
    (data / "tweets.parquet").mkdir(parents=True)
    for name in ["taxonomy", "intent_rules"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), data / f"{name}.parquet")
    work = str(tmp_path / "work")
    for p in parts[:2]:
        shutil.copy(p, data / "tweets.parquet")
    first = _sorted_rows(jobs.stream_case_assembly(spark, str(data), work_dir=work, files_per_batch=1))
    for p in parts[2:]:
        shutil.copy(p, data / "tweets.parquet")
    resumed = _sorted_rows(jobs.stream_case_assembly(spark, str(data), work_dir=work, files_per_batch=1))
    assert resumed == _sorted_rows(jobs.build_cases(spark, sf001))
    assert first != resumed


def test_evaluation_run_resumes_and_completes_the_checkpoint(spark, sf001, tmp_path):
    from threadline.operators import metrics as mt
    from threadline.plans.evaluate import run_evaluation
    from threadline.sources.tables import SYSTEM_PREDICTIONS

    out = str(tmp_path / "eval")
    t = Tables(spark, sf001)
    original = t.system_predictions.count()
    pending_before = mt.resume_pending(t.system_predictions, sp.eval_sample(t.eval_cases)).count()
    run_evaluation(spark, sf001, out, max_chunks=1)
    after_stop = spark.read.schema(SYSTEM_PREDICTIONS).parquet(os.path.join(out, "predictions", "*"))
    assert after_stop.count() >= original
    metrics = run_evaluation(spark, sf001, out)
    ckpt = spark.read.schema(SYSTEM_PREDICTIONS).parquet(os.path.join(out, "predictions", "*"))
    assert ckpt.count() == original + pending_before
    assert mt.resume_pending(ckpt, sp.eval_sample(t.eval_cases)).count() == 0
    latest = mt.latest_predictions(ckpt)
    assert latest.count() == latest.select("system", "case_id").distinct().count()
    keys = [tuple(r) for r in metrics.select("system", "group", "metric").collect()]
    assert len(keys) == len(set(keys)) and {k[0] for k in keys} == set(mt.SYSTEMS)
    # A finished checkpoint leaves nothing to do: a rerun appends no rows.
    run_evaluation(spark, sf001, out)
    assert spark.read.schema(SYSTEM_PREDICTIONS).parquet(os.path.join(out, "predictions", "*")).count() == ckpt.count()
