"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors are small integers.  A posting is a component of a vector, its impact
the component's size; postings are cut into segments by quantised impact.  For a
block of queries the segments are added to all scores in order of descending
impact.  What the remaining segments can still add is bounded by the norms of
what is left, so a vector is dropped only on proof that it cannot reach the
query's k best; the others are rescored exactly.

Queries and vectors meet in a grid of bounded blocks: a task holds one block of
queries and streams vectors past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.vectors import matrix
from threadline.sources.workspace import materialize_observed

#: Queries that a task holds, vectors that a task reads, and vectors scored together.
QUERIES, VECTORS, CHUNK = 4096, 32_768, 1024
#: Lower ends of the impact segments, highest first.
SEGMENTS = (8, 2, 1)


class Searcher:
    """The ``k`` best vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries.astype(np.float64), axis=1)
        self.least = np.full(len(ids), -np.inf)  # the k-th best score, once there are k
        self.best = tuple(np.empty(0, np.int64) for _ in range(3))  # query, score, vector

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.queries).max(initial=0)) * vectors.shape[1]
        kind = np.float32 if largest < 2**24 else np.float64  # exact below that, else the slack covers rounding
        queries, rest = self.queries.astype(kind), vectors.astype(kind)
        slack = 0 if largest < 2**24 else largest * 1e-12
        scores = np.zeros((len(queries), len(vectors)), kind)
        for lower in SEGMENTS:
            segment = np.where(np.abs(rest) >= lower, rest, 0)
            scores += queries @ segment.T
            rest = rest - segment
            left = np.linalg.norm(rest, axis=1)
            reach = (self.norms[:, None] * left[None, :]).astype(kind) * kind(1.00001) + kind(slack)
            if lower != SEGMENTS[-1] and not np.isfinite(self.least).all():
                continue  # without k scores for each query there is nothing to prove against
            if not np.isfinite(self.least).all() and len(ids) >= self.k:
                sure = np.where(self.ids[:, None] == ids[None, :], -np.inf, scores - reach)  # rows with the query's id are no candidates
                self.least = np.maximum(self.least, np.partition(sure, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
            possible = scores + reach >= self.least[:, None]
            if lower == SEGMENTS[-1] or np.count_nonzero(possible) < possible.size // 256:
                break
        self._rescore(ids, vectors, *np.nonzero(possible))

    def _rescore(self, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray) -> None:
        other = self.ids[query] != ids[vector]
        query, vector = query[other], vector[other]
        if not len(query):
            return
        scores = np.concatenate([np.einsum("ij,ij->i", self.queries[query[a : a + 65536]], vectors[vector[a : a + 65536]]) for a in range(0, len(query), 65536)])
        query, score, found = (np.concatenate(x) for x in zip(self.best, (query, scores, ids[vector])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        full = rank == self.k - 1
        self.least[query[full]] = score[full]
        self.best = query[keep], score[keep], found[keep]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, searcher, ids, queries = None, None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            if searcher and len(searcher.best[0]):
                query, score, found = searcher.best
                yield pa.RecordBatch.from_arrays([pa.array(searcher.ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("size", "q", "v", "stored")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(at, end - at)
                own, found = part.column("vec_id").to_numpy(), matrix(part.column("x"))
                if tuple(keys[at, :3]) != block:
                    yield from close()
                    block, searcher, ids, queries = tuple(keys[at, :3]), None, [], []
                if not keys[at, 3]:
                    ids.append(own)
                    queries.append(found)
                elif ids:
                    searcher = searcher or Searcher(np.concatenate(ids), np.concatenate(queries), k)
                    for a in range(0, len(own), CHUNK):
                        searcher.add(own[a : a + CHUNK], found[a : a + CHUNK])
        yield from close()

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other vectors by inner product for every query.

    Args:
        vectors: ``vec_id`` (long) and ``x`` (array of long, no nulls).
        is_query: which rows are queries, over the columns of ``vectors``.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, best first, ties to the smaller id; fewer
        rows where there are fewer vectors.  Rows with the query's id are not candidates.  A repeated
        candidate counts each time, a repeated query once (of different vectors under one id, the
        smallest).  Vectors of different length don't meet.  Null ids take no part.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "x", is_query.alias("asks"), F.size("x").alias("size"))
    rows, seen = materialize_observed(rows, "vectors", all=F.count(F.lit(1)), asks=F.count_if("asks"))
    across, down = max(1, -(-seen["asks"] // QUERIES)), max(1, -(-seen["all"] // VECTORS))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("x").alias("x")).withColumn("size", F.size("x"))
    asked = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int")).select("size", "q", numbers(down).alias("v"), F.lit(0).alias("stored"), "vec_id", "x")
    stored = rows.withColumn("v", F.pmod(F.monotonically_increasing_id(), F.lit(down)).cast("int"))
    stored = stored.select("size", numbers(across).alias("q"), "v", F.lit(1).alias("stored"), "vec_id", "x")
    blocks = asked.union(stored).repartition(max(across * down, 1), "size", "q", "v").sortWithinPartitions("size", "q", "v", "stored")
    found = blocks.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
