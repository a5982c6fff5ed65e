"""Retrieval index as plain tables: document lengths, term statistics, vocabulary and TF-IDF postings.

The index is relational tables instead of an in-memory bundle:

* ``docs``      -- ``doc_pos, case_id, text, reply, doc_len``
* ``terms``     -- every corpus token with ``df`` and the lexical-ranking idf
* ``vocab``     -- the capped vector-space vocabulary (words and word pairs)
* ``postings``  -- ``doc_pos, term, tf, w`` unit-length TF-IDF weights

For searching, ``vectors`` holds the postings of each document in one row.  All
tables can be written once and read by any number of query jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.functions.rules import RuleBook
from threadline.functions.text import drop_words, long_word_tokens, with_bigrams, word_tokens
from threadline.operators import search

K1 = 1.5
B = 0.75
DEFAULT_MAX_TERMS = 8000
#: The written tables besides the corpus, each made from the ones before it.
TABLES = ("docs", "vocab", "terms", "postings", "vectors")


def vector_terms(text: Column, stop_words: list[str]) -> Column:
    """Vector-space terms: 2+ character tokens minus stop words, plus adjacent pairs of those."""
    return with_bigrams(drop_words(long_word_tokens(text), stop_words))


def stop_words_of(intent_rules: DataFrame) -> list[str]:
    return RuleBook(intent_rules).words("stop_words")


def doc_stats(corpus: DataFrame) -> DataFrame:
    """Token length of every document and the corpus mean length (NULL text counts as empty)."""
    return with_mean_length(corpus.select("doc_pos", "case_id", F.size(word_tokens(F.col("text"))).cast("int").alias("doc_len")))


def with_mean_length(lengths: DataFrame) -> DataFrame:
    # The mean is a one-row aggregate; joining it back is a broadcast of one row.
    mean = lengths.agg(F.avg("doc_len").cast("double").alias("avgdl"))
    return lengths.crossJoin(F.broadcast(mean)).select("doc_pos", "case_id", "doc_len", "avgdl")


def length_factor(doc_len: Column, avgdl: Column) -> Column:
    """What a word's idf is multiplied with in a document of this length, for binary term frequency."""
    return F.lit(K1 + 1.0) / (1.0 + K1 * ((1.0 - B) + B * doc_len / avgdl) + 1e-9)


def term_statistics(corpus: DataFrame) -> DataFrame:
    """Document frequency and BM25 idf of every distinct corpus token."""
    n_docs = corpus.agg(F.count(F.lit(1)).alias("n"))
    df = (
        corpus.select("doc_pos", F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return with_bm25_idf(df, n_docs)


def with_bm25_idf(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Adds the idf to ``df(term, df)``; ``n_docs`` is one row with the number of documents ``n``."""
    n = F.col("n").cast("double")
    return df.crossJoin(F.broadcast(n_docs)).select(
        "term",
        F.col("df").cast("long").alias("df"),
        F.log((n - F.col("df") + 0.5) / (F.col("df") + 0.5) + 1.0).alias("bm25_idf"),
    )


def index_vocabulary(corpus: DataFrame, stop_words: list[str], max_terms: int = DEFAULT_MAX_TERMS) -> DataFrame:
    """The ``max_terms`` most frequent vector-space terms (ties by term) with df and TF-IDF idf."""
    n_docs = corpus.agg(F.count(F.lit(1)).alias("n"))
    occurrences = corpus.select("doc_pos", F.explode(vector_terms(F.col("text"), stop_words)).alias("term"))
    per_doc = occurrences.groupBy("doc_pos", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = per_doc.groupBy("term").agg(
        F.sum("tf").cast("long").alias("frequency"), F.count(F.lit(1)).cast("long").alias("df")
    )
    return most_frequent_terms(stats, n_docs, max_terms)


def most_frequent_terms(stats: DataFrame, n_docs: DataFrame, max_terms: int) -> DataFrame:
    """The vocabulary from ``stats(term, frequency, df)``; ``n_docs`` is one row with the number of documents ``n``."""
    top = stats.orderBy(F.desc("frequency"), F.asc("term")).limit(max_terms)
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("term")))
    n = F.col("n").cast("double")
    return top.crossJoin(F.broadcast(n_docs)).select(
        "term",
        "frequency",
        "df",
        rank.cast("int").alias("vocab_rank"),
        (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("tfidf_idf"),
    )


def emerging_terms(messages: DataFrame, stop_words: list[str], k: int = 20) -> DataFrame:
    """Per week the ``k`` terms whose share of messages rose most clearly over all earlier weeks.

    ``messages(week, text)``.  The score is the log-likelihood ratio of the two shares; ties go to the
    smaller term.  A term counts once per message.
    """
    once = F.explode(F.array_distinct(vector_terms(F.col("text"), stop_words))).alias("term")
    terms = messages.select("week", once).groupBy("term", "week").agg(F.count(F.lit(1)).alias("a"))
    earlier = lambda count, *key: F.coalesce(F.sum(count).over(Window.partitionBy(*key).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per week.
    weeks = messages.groupBy("week").agg(F.count(F.lit(1)).alias("n")).withColumn("m", earlier("n"))
    rows = terms.withColumn("b", earlier("a", "term")).join(F.broadcast(weeks), "week").where("m > 0 and a * m > b * n")
    a, b, n, m = (F.col(x).cast("double") for x in "abnm")
    share = (a + b) / (n + m)
    part = lambda seen, expected: F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)
    score = 2 * (part(a, n * share) + part(n - a, n * (1 - share)) + part(b, m * share) + part(m - b, m * (1 - share)))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("score"), "term"))
    top = rows.withColumn("score", score).withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select("week", "rank", "term", F.col("a").alias("messages"), F.col("b").alias("earlier_messages"), "score")


def term_weights(rows: DataFrame, key: str, terms_col: str, vocab: DataFrame, sublinear: bool = False) -> DataFrame:
    """Unit-length TF-IDF weights ``(key, term, tf, w)`` of the vocabulary terms in ``terms_col``.

    The vocabulary is capped by construction (``max_terms`` rows) and comes
    out of a top-n selection in a single partition, so it is broadcast
    explicitly: the per-document rows stay the partitioned, streamed side.
    """
    tf = (
        rows.select(key, F.explode(F.col(terms_col)).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
        .join(F.broadcast(vocab.select("term", "tfidf_idf")), "term", "inner")
    )
    scaled = (1.0 + F.log(F.col("tf").cast("double"))) if sublinear else F.col("tf").cast("double")
    raw = tf.withColumn("raw", scaled * F.col("tfidf_idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "tf", (F.col("raw") / norm).alias("w"))


def tfidf_postings(corpus: DataFrame, vocab: DataFrame, stop_words: list[str]) -> DataFrame:
    docs = corpus.select("doc_pos", vector_terms(F.col("text"), stop_words).alias("terms"))
    return term_weights(docs, "doc_pos", "terms", vocab).select("doc_pos", "term", "tf", "w")


def index_meta(
    corpus: DataFrame, held_out: DataFrame, stats: DataFrame, vocab: DataFrame, terms: DataFrame
) -> DataFrame:
    """One-row description of the index (build time deliberately left out)."""
    parts = [
        corpus.agg(F.count(F.lit(1)).cast("long").alias("n_docs")),
        held_out.agg(F.count_distinct("case_id").cast("long").alias("n_excluded")),
        stats.agg(F.avg("doc_len").cast("double").alias("avgdl")),
        vocab.agg(F.count(F.lit(1)).cast("long").alias("vocab_size")),
        terms.agg(F.count(F.lit(1)).cast("long").alias("n_terms")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


class CorpusIndex:
    """The index tables of one corpus, built lazily from the same inputs or loaded from a folder."""

    def __init__(self, corpus: DataFrame, stop_words: list[str], max_terms: int = DEFAULT_MAX_TERMS):
        self.corpus = corpus
        self.stop_words = stop_words
        self.max_terms = max_terms
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, path: str, stop_words: list[str], names: tuple[str, ...] = TABLES) -> "CorpusIndex":
        """The index whose tables lie in ``path``; those not in ``names`` are made when needed."""
        index = cls(spark.read.parquet(os.path.join(path, "corpus")), stop_words)
        index._cache = {name: spark.read.parquet(os.path.join(path, name)) for name in names}
        return index

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def docs(self) -> DataFrame:
        return self._get("docs", lambda: doc_stats(self.corpus))

    @property
    def terms(self) -> DataFrame:
        return self._get("terms", lambda: term_statistics(self.corpus))

    @property
    def vocab(self) -> DataFrame:
        return self._get("vocab", lambda: index_vocabulary(self.corpus, self.stop_words, self.max_terms))

    @property
    def postings(self) -> DataFrame:
        return self._get("postings", lambda: tfidf_postings(self.corpus, self.vocab, self.stop_words))

    @property
    def lexicon(self) -> DataFrame:
        return self._get("lexicon", lambda: search.lexicon(self.vocab, self.terms))

    @property
    def vectors(self) -> DataFrame:
        norm = length_factor(F.col("doc_len"), F.col("avgdl")).alias("norm")
        return self._get("vectors", lambda: search.document_vectors(self.postings, self.docs.select("doc_pos", "case_id", norm), self.lexicon))
