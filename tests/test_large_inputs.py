"""Work that has to stay small on large tables."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from threadline.functions.text import WS_CHARS, WS_CLASS, strip
from threadline.operators import labels as lb
from threadline.operators import retrieval as rt
from threadline.operators import splits as sp
from threadline.operators import threads as th
from threadline.operators.index import CorpusIndex, vector_terms
from threadline.operators.search import Search


def test_strip_takes_off_every_kind_of_white_space(spark):
    assert set(WS_CHARS) == {chr(i) for i in range(0x10000) if re.match(WS_CLASS, chr(i), re.ASCII)}
    texts = [f"{c}{c}a{c}b{c}" for c in WS_CHARS] + [None, "", " \n"]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    assert [r[0] for r in table.orderBy("i").select(strip("x")).collect()] == [f"a{c}b" for c in WS_CHARS] + [None, "", ""]


def test_weak_labels_look_for_each_phrase_once_per_case(spark):
    rules = spark.createDataFrame([("weak_label", 1, "billing", "refund"), ("weak_label", 1, "battery", "charger")], "ruleset string, priority int, label string, pattern string")
    texts = spark.createDataFrame([(1, "REFUND please"), (2, "refund the charger"), (3, None), (4, "Charger")], "case_id long, customer_text string")
    weak = lb.weak_labels(texts, texts.where("case_id = 4"), rules)
    assert [tuple(r) for r in weak.collect()] == [(1, "billing", 1)]
    assert weak._jdf.queryExecution().optimizedPlan().toString().count("refund") == 1


def test_only_alike_sets_leave_the_comparison(spark):
    made_up = random.Random(3)
    sets = {i: set(made_up.sample(range(40), made_up.randint(1, 12))) for i in range(300)}
    rows = [(i, t, 1.0, 0.0) for i, own in sets.items() for t in own]
    terms = spark.createDataFrame(rows, "case_id long, t int, qw double, lex double")
    entries = F.collect_list(F.struct("t", F.col("qw").alias("w"), "lex")).alias("terms")
    vectors = terms.groupBy("case_id").agg(F.count("*").cast("double").alias("norm"), entries).withColumn("doc_pos", F.col("case_id"))
    found = {(r.case_id, r.doc_pos): r.similarity for r in Search(terms, vectors).every("similarity", 0.5).collect()}
    want = {(i, j): len(a & b) / len(a | b) for i, a in sets.items() for j, b in sets.items()}
    assert found == {pair: similarity for pair, similarity in want.items() if similarity >= 0.5}


def test_terms_of_a_text_are_worked_out_once(spark):
    texts = spark.createDataFrame([(1, "The cat, the red CAT"), (2, "the"), (3, None), (4, "red x cat")], "i int, text string")
    terms = texts.select("i", vector_terms(F.col("text"), ["the", "a"]).alias("terms"))
    want = {1: ["cat", "red", "cat", "cat red", "red cat"], 2: [], 3: [], 4: ["red", "cat", "red cat"]}
    assert {r.i: r.terms for r in terms.collect()} == want
    assert terms._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_few_queries_are_prepared_in_several_tasks(spark, monkeypatch):
    corpus = spark.createDataFrame([(i, i, f"red cat {i}", "yes") for i in range(9)], "doc_pos long, case_id long, text string, reply string")
    queries = spark.createDataFrame([(i, "red cat", False) for i in range(100, 150)], "case_id long, query string, blank boolean").coalesce(1)
    seen = []
    weights = rt.query_weights
    monkeypatch.setattr(rt, "query_weights", lambda queries, index: seen.append(queries.rdd.getNumPartitions()) or weights(queries, index))
    found = rt.bm25_topk(queries, CorpusIndex(corpus, []), 2).collect()
    assert len(found) == 100 and seen == [spark.sparkContext.defaultParallelism]


def test_threading_stores_no_texts(spark, monkeypatch):
    # Made-up messages: a thread whose root and reply came twice, an unanswered one and a reply to nothing.
    rows = [
        (1, "ann", True, "my order is lost", None, 0),
        (2, "NimbusHelp", False, "old reply", 1, 1),
        (3, "ann", True, "still lost", 2, 2),
        (4, "NimbusHelp", False, "found it", 3, 3),
        (1, "ann", True, "my red order is lost", None, 4),
        (2, "NimbusHelp", False, "new reply", 1, 5),
        (5, "bob", True, "@nimbushelp are you there", None, 6),
        (6, "NimbusHelp", False, "hello", 99, 7),
    ]
    columns = "tweet_id long, author_id string, inbound boolean, text string, in_response_to_tweet_id long, row_pos long"
    tweets = spark.createDataFrame(rows + rows[4:6], columns).withColumn("created_at", F.lit("today"))
    stored = []
    store = th.materialize
    monkeypatch.setattr(th, "materialize", lambda table, name: stored.append(table.columns) or store(table, name))
    cases = th.build_cases(tweets).collect()
    assert [(c.case_id, c.customer_text, c.first_agent_reply, c.agent_replies) for c in cases] == [(1, "my red order is lost", "found it", ["found it", "new reply"])]
    assert [(c.case_id, c.customer_text) for c in th.unresolved_cases(tweets).collect()] == [(5, "@nimbushelp are you there")]
    assert stored and not any("text" in columns for columns in stored)


def test_split_cleans_each_text_once(spark, monkeypatch):
    # Made-up cases: two with a keyword, four without, a short one, a link, one without text and one mostly not ASCII.
    texts = ["please refund my  order as soon as you can", "I want a refund for the order of last week"]
    texts += [f"the  app number {i} is very slow since yesterday" for i in range(4)] + ["refund", "http://example.org/refund/of/order", None, "refund " + "\u00e9" * 40]
    cases = spark.createDataFrame([(i, x, f"reply {i}") for i, x in enumerate(texts)], "case_id long, customer_text string, first_agent_reply string")
    rules = spark.createDataFrame([("baseline_keyword", 1, "billing", "refund")], "ruleset string, priority int, label string, pattern string")
    taxonomy = spark.createDataFrame([("billing", "escalate", True, "Hello")], "intent string, default_routing string, sensitive boolean, canned_reply string")
    plans = {}
    store = sp.materialize
    monkeypatch.setattr(sp, "materialize", lambda table, name: plans.update({name: table._jdf.queryExecution().optimizedPlan().toString()}) or store(table, name))
    found = sp.stratified_split(cases, rules, taxonomy, dev_count=1, gold_count=1).collect()
    assert {r.case_id for r in found if r.gold_intent == "billing"} == {0, 1}
    assert all(r.customer_text == " ".join(texts[r.case_id].split()) and r.historical_agent_reply == f"reply {r.case_id}" for r in found)
    assert len(found) == 4 and sorted(r.split for r in found) == ["dev", "dev", "golden", "golden"]
    # Two replacements clean a text and one counts its ASCII characters.
    assert plans["strata-pool"].count("regexp_replace") == 3 and "Join" not in plans["strata-pool"]
