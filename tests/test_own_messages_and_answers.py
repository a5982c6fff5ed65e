"""Open threads, repeat contacts, near copies, rising terms and final model answers against plain Python on small rows."""

import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadline import jobs
from threadline.operators import metrics as mt
from threadline.operators import threads as th
from threadline.operators.index import emerging_terms
from threadline.operators.splits import near_copy_leaks
from threadline.plans.evaluate import Checkpoint, run_evaluation
from threadline.sources.tables import Tables

TWEETS = "tweet_id long, author_id string, inbound boolean, created_at string, text string, response_tweet_id string, in_response_to_tweet_id long, row_pos long"


def messages(spark, rows):
    """Made-up messages: (id, author, inbound, day, hour, text, parent)."""
    at = lambda day, hour: f"Mon Feb {day:02d} {hour:02d}:00:00 +0000 2026"
    return spark.createDataFrame([(i, who, inbound, at(day, hour), text, None, parent, n) for n, (i, who, inbound, day, hour, text, parent) in enumerate(rows)], TWEETS)


def test_open_threads_hold_all_customer_texts(spark):
    table = messages(spark, [
        (1, "7", True, 2, 0, "first", None), (2, "Shop", False, 2, 1, "reply", 1), (4, "7", True, 2, 3, "third", 2), (3, "7", True, 2, 2, None, 2), (3, "7", True, 2, 2, "second", 2),
        (10, "8", True, 2, 0, "answered", None), (11, "Shop", False, 2, 1, "done", 10), (20, "9", True, 2, 0, "no reply", None), (21, "9", True, 2, 1, "still none", 20),
    ])
    assert [tuple(r) for r in th.open_threads(table, "Shop").collect()] == [(1, "first\nsecond\nthird")]


def test_repeat_contacts_within_the_limit(spark):
    table = messages(spark, [
        (1, "7", True, 2, 0, "a", None), (2, "Shop", False, 2, 1, "r", 1), (3, "7", True, 9, 0, "exactly seven days on", None), (4, "Shop", False, 9, 1, "r", 3),
        (5, "7", True, 16, 1, "an hour too late", None), (6, "Shop", False, 16, 2, "r", 5), (7, "8", True, 3, 0, "x", None), (8, "Shop", False, 3, 1, "r", 7),
        (9, "8", True, 3, 0, "same second", None), (10, "Shop", False, 3, 2, "r", 9), (11, "8", True, 4, 0, "other brand", None), (12, "Bank", False, 4, 1, "r", 11),
    ])
    got = {r.brand: tuple(r)[1:] for r in th.repeat_contacts(table).collect()}
    assert got == {"Shop": (5, 2, 1, 0.2), "Bank": (1, 1, 0, 0.0)}


def test_near_copies_equal_all_pairs(spark, sf001):
    t = Tables(spark, sf001)
    cases = t.eval_cases.select("split", "case_id", "customer_text")
    changed = cases.limit(5).select(F.lit("planted").alias("split"), "case_id", F.concat(F.lit("Changed! "), "customer_text").alias("customer_text"))
    corpus = jobs.corpus_index(spark, sf001).corpus.select("case_id", "text").union(cases.limit(5).select(F.col("case_id") + 1, "customer_text"))
    cases = cases.union(changed).union(spark.createDataFrame([("odd", 1, None), ("odd", 2, "?!")], cases.schema))
    words = lambda text: frozenset(re.findall(r"\w+", (text or "").lower()))
    docs = [(i, words(text)) for i, text in corpus.collect()]
    want = {}
    for split, case, text in cases.collect():
        own = words(text)
        near = [(-len(own & d) / len(own | d), i) for i, d in docs if own and 10 * len(own & d) >= 6 * len(own | d)]
        if near:
            want[split, case] = (len(near), min(near)[1], -min(near)[0])
    assert {(r.split, r.case_id): tuple(r)[2:] for r in near_copy_leaks(cases, corpus).collect()} == want
    assert sum(split == "planted" for split, _ in want) == 5


def test_rising_terms(spark):
    weeks = ["2026-02-02"] * 4 + ["2026-02-09"] * 3 + ["2026-02-16"] * 2
    texts = ["login broken", "late parcel", "late parcel", "late late", "login broken", "login login", "refund", "refund please", "refund the parcel"]
    rows = spark.createDataFrame(list(zip(weeks, texts)), "week string, text string").withColumn("week", F.col("week").cast("date"))
    got = {(str(r.week), r.term): r for r in emerging_terms(rows, ["the"], 3).collect()}
    # Terms that never came up before rise more clearly here than one that doubled its share.
    assert {got["2026-02-09", term]["rank"] for term in ("login login", "refund")} == {1, 2}
    first = got["2026-02-09", "login"]
    assert (first["rank"], first.messages, first.earlier_messages) == (3, 2, 1)
    a, n, b, m = 2, 3, 1, 4
    p = (a + b) / (n + m)
    cells = [(a, n * p), (n - a, n * (1 - p)), (b, m * p), (m - b, m * (1 - p))]
    assert first.score == pytest.approx(2 * sum(o * math.log(o / e) for o, e in cells))
    assert got["2026-02-16", "refund"]["rank"] == 1 and not any(week == "2026-02-02" for week, _ in got)


def test_model_scores_reach_the_checkpoint(spark, sf001, tmp_path):
    scores = jobs.apply_model_scores(spark, sf001, str(tmp_path))
    live = scores.where("judge_mode = 'llm_live'").count()
    rows = Checkpoint(spark, os.path.join(str(tmp_path), "predictions"), None).rows()
    counts = {r.system: r.live for r in mt.provenance_counts(mt.latest_predictions(rows)).collect()}
    assert live > 0 and counts["agent"] >= live


def test_unfinished_writes_do_not_count(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    run_evaluation(spark, sf001, out, max_chunks=1)
    folder = os.path.join(out, "predictions")
    before = Checkpoint(spark, folder, None).rows().count()
    # What a run leaves that is killed while it writes: files without the mark of a complete write.
    Checkpoint(spark, folder, None).rows().limit(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(folder, "killed"))
    assert Checkpoint(spark, folder, None).rows().count() == before
    run_evaluation(spark, sf001, out, chunks_per_write=3)
    rows = Checkpoint(spark, folder, None).rows()
    done = rows.select("system", "case_id").distinct().count()
    assert done == 3 * Tables(spark, sf001).eval_cases.where("split = 'golden'").select("case_id").distinct().count()


def test_retrieval_quality(spark):
    queries = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "case_id long, gold_intent string")
    hits = spark.createDataFrame([("bm25", 1, 2, "a"), ("bm25", 1, 3, "a"), ("bm25", 2, 1, "a"), ("hybrid", 3, 1, "a")], "variant string, case_id long, rank int, hit_intent string")
    got = {r.variant: tuple(r)[1:] for r in mt.retrieval_quality(hits, queries, 3).collect()}
    assert got == {"bm25": (4, 0.25, 0.125, 2 / 12), "cosine": (4, 0, 0, 0), "hybrid": (4, 0.25, 0.25, 1 / 12)}
    assert all(tuple(r)[1:] == (0, None, None, None) for r in mt.retrieval_quality(hits, queries.limit(0), 3).collect())
