"""Vector operators against brute force, on vectors with copies, ties and unusable rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadline.llm import vector_dedup
from threadline.llm.components import connected_components
from threadline.llm.topk import top_k
from threadline.llm.vector_dedup import near_vectors


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(12, 16))
    rows = [(centers[i % 12] + draw.normal(size=16) * (0.05 + 0.03 * (i % 9))).astype(np.float32).tolist() for i in range(300)]
    rows[7] = rows[3]  # an exact copy
    return rows


def test_near_vectors_of_two_lengths_over_many_tiles(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 40)
    short = [row[:6] for row in vectors[:120]]
    # "x", "cell" and "copies" clash with names that the operator uses inside; the table is a union of two made in memory.
    named = "vec_id long, embedding array<float>, x int, cell int, copies int"
    first = spark.createDataFrame([(i, row, 1, 2, 3) for i, row in enumerate(vectors)], named)
    table = spark.createDataFrame([(1000 + i, row, 1, 2, 3) for i, row in enumerate(short)], named).union(first)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    for start, rows in ((0, vectors), (1000, short)):
        x = np.array(rows, dtype=np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        close = x @ x.T >= 0.9
        component = np.arange(len(x))
        for _ in x:
            component = np.array([component[row].min() for row in close])
        assert [got[start + i] for i in range(len(x))] == [(close[i].sum() - 1, start + component[i]) for i in range(len(x))]


def test_near_vectors_equal_all_pairs(spark, vectors):
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15), (None, vectors[0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    x = np.array(vectors, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = x @ x.T >= 0.9
    component = np.arange(len(x))
    for _ in x:
        component = np.array([component[row].min() for row in close])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert len(got) == len(vectors) + len(odd)
    assert all(got[i] == (close[i].sum() - 1, component[i], component[i] == i) for i in range(len(x)))
    assert all(got[i] == (0, i, True) for i, _ in odd)
    assert near_vectors(table.where("vec_id < 0")).count() == 0


def test_top_k_equals_all_scores(spark, vectors):
    x = np.floor(np.array(vectors) * 4).astype(int)  # coarse, so that scores tie
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, x array<long>")
    got = sorted(tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0, 5).collect())
    want = []
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        best = [i for i in sorted(range(len(x)), key=lambda i: (-scores[i], i)) if i != q][:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert got == want
    assert top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, 5).count() == 2
    assert top_k(table.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_top_k_is_full_for_a_query_whose_row_repeats(spark):
    rows = [(0, [100, 0])] * 25 + [(i, [i, 1]) for i in range(1, 61)]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>").coalesce(1)
    got = sorted(tuple(r) for r in top_k(table, F.col("vec_id") == 0, 20).collect())
    assert got == [(0, rank, 61 - rank, 100 * (61 - rank)) for rank in range(1, 21)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (301, 300), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}
