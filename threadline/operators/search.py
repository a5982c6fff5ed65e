"""Exact scores of documents in an index for many queries at once: the best k, or all of them.

A score is ``cosine_share * cosine + lexical_share * bm25``, a sum over the terms
that query and document share.  Documents are dealt to segments.  A task holds one
segment and streams the queries past it, many at a time: frequent terms are a
matrix product, rare terms are added from their postings.  For the best k this is
done in single precision, which leaves a few documents per query that can be among
them; their scores are then added up in double precision.  So the result equals
scoring every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.sources.workspace import materialize

#: Documents of a segment at most, and at least while there are cores without one; about.
LARGEST, SMALLEST = 32_768, 4_096
#: Terms in more than one of so many documents of a segment count as frequent, up to a number of terms.
FREQUENT, MOST_FREQUENT = 50, 512
#: Scores that a task holds at once, and pairs whose exact score it adds up at once.
SCORES, PAIRS = 1 << 22, 1 << 16
#: Kept from every bound, so that rounding never skips a document; ranks compare 9 decimals.
MARGIN = 1e-8


def lexicon(vocab: DataFrame, terms: DataFrame) -> DataFrame:
    """Vocabulary terms by number: ``term, t`` and ``bm25_idf``, which is 0 for word pairs."""
    idf = F.when(F.col("term").contains(" "), F.lit(0.0)).otherwise(F.coalesce("bm25_idf", F.lit(0.0)))
    return vocab.join(terms.select("term", "bm25_idf"), "term", "left").select("term", F.col("vocab_rank").alias("t"), idf.alias("bm25_idf"))


def document_vectors(postings: DataFrame, lengths: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per document: ``doc_pos, case_id, norm`` (its BM25 length factor) and its ``terms`` with weights.

    ``lengths`` has ``doc_pos, case_id, norm``.  Documents without vocabulary terms have no row.
    """
    numbered = postings.join(F.broadcast(lexicon.select("term", "t")), "term")
    terms = numbered.groupBy("doc_pos").agg(F.collect_list(F.struct("t", "w", F.lit(0.0).alias("lex"))).alias("terms"))
    return terms.join(lengths, "doc_pos").select("doc_pos", "case_id", "norm", "terms")


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and which range each is from."""
    length = end - begin
    owner = np.repeat(np.arange(len(length)), length)
    return np.arange(len(owner)) + (begin - (np.cumsum(length) - length))[owner], owner


class Segment:
    """Postings of some documents.

    Args:
        doc, t, w: one entry per posting: the document's number in the segment, term and weight.
        norm, doc_pos, case_id: one entry per document.
    """

    def __init__(self, doc: np.ndarray, t: np.ndarray, w: np.ndarray, norm: np.ndarray, doc_pos: np.ndarray, case_id: np.ndarray):
        self.norm, self.doc_pos = norm, doc_pos
        self.terms, place = np.unique(t, return_inverse=True)
        by_term, by_doc = np.lexsort((doc, place)), np.lexsort((place, doc))
        self.doc, self.w = doc[by_term], w[by_term]
        self.at = np.searchsorted(place[by_term], np.arange(len(self.terms) + 1))
        self.doc_at = np.searchsorted(doc[by_doc], np.arange(len(norm) + 1))
        self.doc_term, self.doc_w = place[by_doc], w[by_doc]
        held = np.diff(self.at)
        frequent = np.argsort(-held, kind="stable")[:MOST_FREQUENT]
        frequent = frequent[held[frequent] * FREQUENT > len(norm)]
        self.row = np.full(len(self.terms), -1)  # of a frequent term in the matrix
        self.row[frequent] = np.arange(len(frequent))
        self.matrices: dict[tuple[bool, type], np.ndarray] = {}
        self.own = {case: i for i, case in enumerate(case_id.tolist())}
        self.scored = 0  # documents scored in double precision for a best k, over all queries

    def _matrix(self, lexical: bool, kind: type) -> np.ndarray:
        """What each frequent term has in each document: its weight, or the length factor for BM25."""
        if (lexical, kind) not in self.matrices:
            row = np.repeat(self.row, np.diff(self.at))
            out = np.zeros((self.row.max(initial=-1) + 1, len(self.norm)), kind)
            there = row >= 0
            out[row[there], self.doc[there]] = self.norm[self.doc[there]] if lexical else self.w[there]
            self.matrices[lexical, kind] = out
        return self.matrices[lexical, kind]

    def _scores(self, query: np.ndarray, place: np.ndarray, weight: np.ndarray, lex: np.ndarray, count: int, kind: type) -> np.ndarray:
        """Scores of all documents for ``count`` queries; one entry per query term, with its shares in the weights."""
        row = self.row[place]
        often = row >= 0
        scores = None
        for lexical, share in ((False, weight), (True, lex)):
            if share.any():
                wanted = np.zeros((count, self.row.max(initial=-1) + 1), kind)
                wanted[query[often], row[often]] = share[often]
                product = wanted @ self._matrix(lexical, kind)
                scores = product if scores is None else np.add(scores, product, out=scores)
        if scores is None:
            return np.zeros((count, len(self.norm)), kind)
        rare = ~often
        posting, owner = _ranges(self.at[place[rare]], self.at[place[rare] + 1])
        doc = self.doc[posting]
        added = weight[rare][owner] * self.w[posting] + lex[rare][owner] * self.norm[doc]
        np.add.at(scores.reshape(-1), query[rare][owner] * len(self.norm) + doc, added.astype(kind))
        return scores

    def _batches(self, begin: np.ndarray, t: np.ndarray, qw: np.ndarray, lex: np.ndarray) -> Iterator[tuple]:
        """Queries in groups whose scores fit: first and last one, and for each known term query, place, weight and BM25 idf."""
        size = max(1, SCORES // len(self.norm))
        for first in range(0, len(begin) - 1, size):
            last = min(first + size, len(begin) - 1)
            own = slice(begin[first], begin[last])
            query = np.repeat(np.arange(last - first), np.diff(begin[first : last + 1]))
            place = np.minimum(np.searchsorted(self.terms, t[own]), len(self.terms) - 1)
            there = self.terms[place] == t[own]
            yield first, last, query[there], place[there], qw[own][there], lex[own][there]

    def every(self, begin: np.ndarray, t: np.ndarray, qw: np.ndarray, lex: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, document and score of all pairs that score above 0: cosine and BM25 added, so one of the weights is 0."""
        for first, last, query, place, own_qw, own_lex in self._batches(begin, t, qw, lex):
            scores = self._scores(query, place, own_qw, own_lex, last - first, np.float64)
            found, doc = np.nonzero(scores > 0)
            yield found + first, self.doc_pos[doc], scores[found, doc]

    def alike(self, begin: np.ndarray, t: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, document and share of common terms among those of both, where it is ``threshold`` or more.

        All weights are 1, and ``norm`` is the number of a document's terms, with those that no query has.
        """
        size, one, none = np.diff(begin), np.ones(len(t)), np.zeros(len(t))
        part = threshold / (1 + threshold)  # of both sizes together that must be in common
        for first, last, query, place, weight, lex in self._batches(begin, t, one, none):
            common = self._scores(query, place, weight, lex, last - first, np.float32)
            least = (part * self.norm - 0.01).astype(np.float32)
            found, doc = np.nonzero(common - least >= (part * size[first:last] - 0.01).astype(np.float32)[:, None])
            shared = common[found, doc].astype(np.float64)
            similarity = shared / (size[first:last][found] + self.norm[doc] - shared)
            near = (shared > 0) & (similarity >= threshold)
            yield found[near] + first, self.doc_pos[doc[near]], similarity[near]

    @staticmethod
    def _reaching(scores: np.ndarray, grouped: np.ndarray, most: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query and document of all scores from the query's ``bound`` on; only groups whose maximum reaches it are looked through."""
        members, groups = grouped.shape[1:]
        query, group = np.nonzero(most >= bound[:, None])
        found, doc = [], []
        for at in range(0, len(query), PAIRS):
            own_query, own_group = query[at : at + PAIRS], group[at : at + PAIRS]
            hit, member = np.nonzero(grouped[own_query, :, own_group] >= bound[own_query][:, None])
            found.append(own_query[hit])
            doc.append(member * groups + own_group[hit])
        hit, rest = np.nonzero(scores[:, groups * members :] >= bound[:, None])
        return np.concatenate([*found, hit]), np.concatenate([*doc, rest + groups * members])

    def best_of(
        self, begin: np.ndarray, t: np.ndarray, qw: np.ndarray, lex: np.ndarray, k: int, cosine_share: float, lexical_share: np.ndarray, least: np.ndarray, skip: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Query, document, cosine and BM25 of the best ``k`` per query that score ``least`` or more, and above 0.

        The terms of query ``i`` are the entries from ``begin[i]`` to ``begin[i + 1]``; ``lexical_share``, ``least`` and
        ``skip`` (the number of a document to leave out, or -1) have one entry per query.
        """
        for first, last, query, place, own_qw, own_lex in self._batches(begin, t, qw, lex):
            count, share = last - first, lexical_share[first:last]
            scores = self._scores(query, place, cosine_share * own_qw, share[query] * own_lex, count, np.float32)
            left_out = np.flatnonzero(skip[first:last] >= 0)
            scores[left_out, skip[first:last][left_out]] = 0
            # The k-th largest of the maxima of groups is reached by k documents.
            members = max(1, min(64, len(self.norm) // (4 * k)))
            groups = len(self.norm) // members
            grouped = scores[:, : groups * members].reshape(count, members, groups)
            most = grouped.max(axis=1)
            bound = least[first:last].astype(np.float64)
            if groups >= k:
                bound = np.maximum(bound, np.partition(most, groups - k, axis=1)[:, groups - k])
            # All parts of a sum are positive, so its relative error is below its number of roundings times 2^-24.
            terms = np.bincount(query, minlength=count)
            bound = bound * (1 - (4 * terms + 16) * 2.0**-23) - MARGIN
            bound = np.maximum(bound, np.finfo(np.float32).tiny).astype(np.float32)
            found, doc = self._reaching(scores, grouped, most, bound)
            self.scored += len(found)
            key = query * len(self.terms) + place
            order = np.argsort(key)
            key, own_qw, own_lex = key[order], own_qw[order], own_lex[order]
            cosine, bm25 = np.zeros(len(found)), np.zeros(len(found))
            for at in range(0, len(found), PAIRS):
                part = slice(at, at + PAIRS)
                posting, owner = _ranges(self.doc_at[doc[part]], self.doc_at[doc[part] + 1])
                wanted = found[part][owner] * len(self.terms) + self.doc_term[posting]
                entry = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                shared = key[entry] == wanted
                entry, owner, n = entry[shared], owner[shared], len(found[part])
                cosine[part] = np.bincount(owner, own_qw[entry] * self.doc_w[posting[shared]], n)
                bm25[part] = np.bincount(owner, own_lex[entry], n) * self.norm[doc[part]]
            total = np.round(cosine_share * cosine + share[found] * bm25, 9)
            order = np.lexsort((-self.doc_pos[doc], -total, found))
            rank = np.arange(len(order)) - np.searchsorted(found[order], found[order])
            top = order[rank < k]
            yield found[top] + first, self.doc_pos[doc[top]], cosine[top], bm25[top]

    def best(self, t: np.ndarray, qw: np.ndarray, lex: np.ndarray, k: int, shares: tuple[float, float], least: float, skip: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`best_of` for one query: documents, cosines and BM25."""
        about = np.array([shares[1]]), np.array([least]), np.array([-1 if skip is None else skip])
        return next(self.best_of(np.array([0, len(t)]), t, qw, lex, k, shares[0], *about))[1:]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and the fields ``t, w, lex`` of all entries of a list column."""
    values = column.flatten()
    fields = [values.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
    lengths = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), lengths), *fields


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Segment, pa.RecordBatch]]:
    """Queries with the segment they are to be compared with; rows come by segment, documents (kind 0) first."""
    number, held, segment = None, [], None
    for batch in batches:
        numbers, kinds = batch.column("segment").to_numpy(), batch.column("kind").to_numpy()
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(kinds) != 0)) + 1
        for at, end in zip([0, *cuts], [*cuts, len(numbers)]):
            if at == end:
                continue
            rows = batch.slice(at, end - at)
            if numbers[at] != number:
                number, held, segment = numbers[at], [], None
            if kinds[at] == 0:
                held.append(rows)
                continue
            if segment is None and held:
                docs = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                doc, t, w, _ = _flat(docs.column("terms"))
                segment, held = Segment(doc, t, w, *(docs.column(c).to_numpy() for c in ("norm", "id", "case_id"))), []
            if segment is not None:
                yield segment, rows


def _run(k: int, cosine_share: float, skip_own: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in _segments(batches):
            row, t, w, lex = _flat(rows.column("terms"))
            begin = np.searchsorted(row, np.arange(len(rows) + 1))
            case, share, least = (rows.column(c).to_numpy() for c in ("id", "norm", "least"))
            skip = np.array([segment.own.get(c, -1) for c in case.tolist()]) if skip_own else np.full(len(case), -1)
            for query, *found in segment.best_of(begin, t, w, lex, k, cosine_share, share, least, skip):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (case[query], *found)], ["case_id", "doc_pos", "cosine", "bm25"])

    return run


def _list(score: str, threshold: float = 0.0):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in _segments(batches):
            row, t, w, lex = _flat(rows.column("terms"))
            begin = np.searchsorted(row, np.arange(len(rows) + 1))
            case, none = rows.column("id").to_numpy(), np.zeros(len(t))
            if score == "similarity":
                found = segment.alike(begin, t, threshold)
            else:
                found = segment.every(begin, t, *((w, none) if score == "cosine" else (none, lex)))
            for query, doc_pos, scores in found:
                for at in range(0, len(query), PAIRS):
                    part = slice(at, at + PAIRS)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (case[query[part]], doc_pos[part], scores[part])], ["case_id", "doc_pos", score])

    return run


class Search:
    """Queries against one index.

    Args:
        terms: ``case_id, t, qw`` (weight in the unit-length query vector) and ``lex`` (BM25 idf times
            occurrences), one row per query and vocabulary term.
        vectors: see :func:`document_vectors`.
        skip_own: leave out the document whose ``case_id`` is that of the query.
    """

    def __init__(self, terms: DataFrame, vectors: DataFrame, skip_own: bool = False):
        own = F.collect_list(F.struct("t", F.col("qw").alias("w"), "lex"))
        self.queries = materialize(terms.groupBy("case_id").agg(own.alias("terms")), "queries")
        self.vectors, self.skip_own = vectors, skip_own
        # Every segment sees every query and names its own best, so there are only some more than cores.
        cores, count = vectors.sparkSession.sparkContext.defaultParallelism, vectors.count()
        self.segments = max(1, -(-count // LARGEST), min(3 * cores, count // SMALLEST))

    def _dealt(self, queries: DataFrame) -> DataFrame:
        """Documents and ``queries(id, case_id, norm, least, terms)`` by segment."""
        every = F.explode(F.sequence(F.lit(0), F.lit(self.segments - 1)))
        queries = queries.select(every.alias("segment"), F.lit(1).alias("kind"), "id", "case_id", "norm", "least", "terms")
        segment = F.pmod(F.xxhash64("doc_pos"), F.lit(self.segments)).cast("int")
        docs = self.vectors.select(segment.alias("segment"), F.lit(0).alias("kind"), F.col("doc_pos").alias("id"), "case_id", "norm", F.lit(0.0).alias("least"), "terms")
        return docs.union(queries).repartitionById(self.segments, F.col("segment")).sortWithinPartitions("segment", "kind")

    def every(self, score: str, threshold: float = 0.0) -> DataFrame:
        """``case_id, doc_pos`` and the ``score`` of all pairs: "cosine" or "bm25" where above 0, "similarity" from ``threshold`` on.

        For the similarity of sets, see :meth:`Segment.alike`.
        """
        queries = self.queries.select(F.col("case_id").alias("id"), "case_id", F.lit(0.0).alias("norm"), F.lit(0.0).alias("least"), "terms")
        return self._dealt(queries).mapInArrow(_list(score, threshold), f"case_id long, doc_pos long, {score} double")

    def best(self, k: int, cosine_share: float, lexical_share: float | Column, about: DataFrame | None = None) -> DataFrame:
        """``case_id, doc_pos, cosine, bm25``: at least the ``k`` best documents of each query that score above 0.

        ``about`` may give, by ``case_id``, columns for ``lexical_share`` and ``least``, a score that the
        k-th best is known to reach.
        """
        queries = self.queries.withColumn("least", F.lit(0.0)) if about is None else self.queries.join(about, "case_id")
        share = lexical_share if isinstance(lexical_share, Column) else F.lit(lexical_share)
        queries = queries.select(F.col("case_id").alias("id"), "case_id", share.alias("norm"), "least", "terms")
        return materialize(self._dealt(queries).mapInArrow(_run(k, cosine_share, self.skip_own), "case_id long, doc_pos long, cosine double, bm25 double"), "found")
