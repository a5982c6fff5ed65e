"""Search by segments against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadline import jobs
from threadline.operators import retrieval as rt
from threadline.operators.search import Search, Segment


def made_up_segment(seed, docs=600, terms=80):
    random = np.random.default_rng(seed)
    chance = 1 / np.arange(1, terms + 1)  # the first term is in every document
    held = random.random((docs, terms)) < chance
    held[docs // 2 :] = held[: docs - docs // 2]  # equal documents make ties
    weights = held * np.round(random.random(terms) + 0.1, 1)
    weights /= np.sqrt((weights**2).sum(axis=1, keepdims=True))
    doc, t = np.nonzero(weights)
    norm = 1 + 1 / held.sum(axis=1)
    return weights, norm, Segment(doc, t, weights[doc, t], norm, np.arange(docs) * 2, np.arange(docs) + 1000)


@pytest.mark.parametrize("shares", [(1.0, 0.0), (0.0, 1.0), (0.65, 0.02)])
def test_segments_find_what_scoring_all_documents_finds(shares):
    queries = 0
    for seed in range(5):
        weights, norm, segment = made_up_segment(seed)
        random = np.random.default_rng(seed + 100)
        for query in range(40):
            t = random.choice(np.arange(90), random.integers(1, 12), replace=False)  # some terms are unknown
            qw, lex = random.random(len(t)), random.random(len(t)) * (random.random(len(t)) < 0.7)
            qw /= np.sqrt((qw**2).sum())
            full = np.zeros((len(norm), 90))
            full[:, :80] = weights
            skip = int(random.integers(0, 600)) if query % 2 else None
            score = np.round(shares[0] * full[:, t] @ qw + shares[1] * norm * ((full[:, t] > 0) @ lex), 9)
            if skip is not None:
                score[skip] = 0
            want = [i for i in np.lexsort((-np.arange(600), -score))[:4] if score[i] > 0]
            least = score[want[-1]] if len(want) == 4 and query % 3 == 0 else 0.0
            got, cosine, bm25 = segment.best(t, qw, lex, 4, shares, least, skip)
            assert (got // 2).tolist() == want
            assert np.allclose(shares[0] * cosine + shares[1] * bm25, score[want])
            queries += 1
        assert segment.scored < 40 * 600 / 5


def test_many_queries_at_once_find_what_single_ones_find():
    weights, norm, segment = made_up_segment(7)
    random = np.random.default_rng(8)
    own = [random.choice(np.arange(90), random.integers(0, 12), replace=False) for _ in range(9000)]
    begin, t = np.cumsum([0] + [len(x) for x in own]), np.concatenate(own)
    qw, lex = random.random(len(t)), random.random(len(t))
    n, share = len(own), random.random(len(own))
    parts = list(segment.best_of(begin, t, qw, lex, 3, 0.65, share, np.zeros(n), np.full(n, -1)))
    assert len(parts) > 1
    query, *found = (np.concatenate(x) for x in zip(*parts))
    listed = [np.concatenate(x) for x in zip(*segment.every(begin, t, qw, 0 * lex))]
    full = np.zeros((len(norm), 90))
    full[:, :80] = weights
    for i in range(0, n, 300):
        terms = slice(begin[i], begin[i + 1])
        alone = segment.best(t[terms], qw[terms], lex[terms], 3, (0.65, share[i]), 0.0, None)
        assert all(np.allclose(x[query == i], y) for x, y in zip(found, alone))
        cosine = full[:, t[terms]] @ qw[terms]
        assert (listed[1][listed[0] == i] // 2).tolist() == np.flatnonzero(cosine > 0).tolist()
        assert np.allclose(listed[2][listed[0] == i], cosine[cosine > 0])


def test_search_equals_listing_all_scores(spark, sf001):
    index, queries = jobs.corpus_index(spark, sf001), rt.eval_queries(spark.read.parquet(f"{sf001}/eval_cases.parquet"))
    for name, top in (("bm25", rt.bm25_topk), ("cosine", rt.cosine_topk)):
        scores = getattr(rt, f"{name}_scores")(queries.where(~F.col("blank")), index)
        want = rt._rank(scores, 3, name).select("case_id", "rank", "doc_pos")
        assert sorted(map(tuple, top(queries, index).select("case_id", "rank", "doc_pos").collect())) == sorted(map(tuple, want.collect()))


def test_queries_never_find_themselves_if_asked(spark, sf001):
    index = jobs.corpus_index(spark, sf001)
    queries = index.corpus.select("case_id", F.col("text").alias("query"), F.lit(False).alias("blank")).where("doc_pos % 50 = 0")
    found = {skip: rt.hybrid_topk(queries, index, 3, skip).where("case_id = hit_case_id").count() for skip in (False, True)}
    assert found[False] > 0.8 * queries.count() and found[True] == 0


def test_an_empty_index_gives_no_hits(spark):
    terms = spark.createDataFrame([(1, 1, 1.0, 1.0)], "case_id long, t int, qw double, lex double")
    vectors = spark.createDataFrame([], "doc_pos long, case_id long, norm double, terms array<struct<t: int, w: double, lex: double>>")
    assert Search(terms, vectors).best(3, 1.0, 0.0).count() == 0
