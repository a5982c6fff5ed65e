"""Lexical (BM25), vector-space (cosine) and hybrid retrieval of past cases for many queries at once.

``bm25_scores`` and ``cosine_scores`` list the scores of all pairs that share a
term.  A word that is in every document makes that every pair.  The top-k
functions give the best of the same scores without listing them.  Both use
:mod:`threadline.operators.search`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.text import is_blank, strip, word_tokens
from threadline.operators.index import CorpusIndex, term_weights, vector_terms
from threadline.operators.labels import case_texts
from threadline.operators.search import Search
from threadline.sources.workspace import materialize

COSINE_WEIGHT = 0.65
LEXICAL_WEIGHT = 0.35
COLD_THRESHOLD = 0.25


def eval_queries(eval_cases: DataFrame) -> DataFrame:
    """Distinct evaluation cases as queries: ``case_id, query`` (stripped text) and ``blank``."""
    return case_texts(eval_cases).select(
        "case_id", strip(F.col("customer_text")).alias("query"), is_blank(F.col("customer_text")).alias("blank")
    )


def lexical_query_terms(queries: DataFrame, index: CorpusIndex) -> DataFrame:
    """``case_id, term, qn``: occurrences of each counted query word (single-word vocabulary terms)."""
    unigrams = index.vocab.where(~F.col("term").contains(" ")).select("term")
    return (
        queries.select("case_id", F.explode(word_tokens(F.lower(F.col("query")))).alias("term"))
        .join(F.broadcast(unigrams), "term", "left_semi")
        .groupBy("case_id", "term")
        .agg(F.count(F.lit(1)).alias("qn"))
    )


def bm25_scores(queries: DataFrame, index: CorpusIndex) -> DataFrame:
    """BM25 of every (query, document) pair with a positive score; repeated query words add again."""
    return searched(queries, index).every("bm25")


def query_weights(queries: DataFrame, index: CorpusIndex) -> DataFrame:
    """Unit-length TF-IDF weights of each query over the corpus vocabulary."""
    terms = queries.select("case_id", vector_terms(F.col("query"), index.stop_words).alias("terms"))
    return term_weights(terms, "case_id", "terms", index.vocab).select("case_id", "term", F.col("w").alias("qw"))


def cosine_scores(queries: DataFrame, index: CorpusIndex) -> DataFrame:
    """Cosine of every (query, document) pair sharing at least one vocabulary term."""
    return searched(queries, index).every("cosine")


def searched(queries: DataFrame, index: CorpusIndex, skip_own: bool = False) -> Search:
    """A search for ``queries``; ``skip_own`` leaves out the document whose case is the query itself."""
    # Queries are few bytes but much work, so they are spread by number and not by size.
    queries = queries.repartition(queries.sparkSession.sparkContext.defaultParallelism, "case_id")
    cos = query_weights(queries, index).select("case_id", "term", "qw", F.lit(0).cast("long").alias("qn"))
    lex = lexical_query_terms(queries, index).select("case_id", "term", F.lit(0.0).alias("qw"), "qn")
    terms = cos.unionByName(lex).groupBy("case_id", "term").agg(F.sum("qw").alias("qw"), F.sum("qn").alias("qn"))
    terms = terms.join(F.broadcast(index.lexicon), "term").select("case_id", "t", "qw", (F.col("qn") * F.col("bm25_idf")).alias("lex"))
    return Search(terms, index.vectors, skip_own)


def _fillers(index: CorpusIndex, k: int) -> list[int]:
    """The ``2k`` largest doc positions.

    With ties ordered by doc_pos descending, a query with p < k scored
    documents takes its k - p zero-score documents from these: at most p of
    them are scored, so at least k are not.  The list is bounded by k.
    """
    rows = index.docs.select("doc_pos").orderBy(F.desc("doc_pos")).limit(2 * k).collect()
    return [int(r["doc_pos"]) for r in rows]


def _rank(df: DataFrame, k: int, score: str) -> DataFrame:
    # Scores are sums of floating-point terms; ranking on 9 decimals makes exact
    # ties independent of summation order, then doc_pos breaks them.  The
    # rank <= k filter becomes a window group limit applied before the shuffle.
    # The rounded key is computed once per row as a column; as a sort
    # expression it would be re-evaluated (through decimal rounding) on every
    # comparison.
    w = Window.partitionBy("case_id").orderBy(F.col("__key").desc(), F.desc("doc_pos"))
    keyed = df.withColumn("__key", F.round(score, 9))
    return keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("__key")


def hybrid_ranked(queries: DataFrame, index: CorpusIndex, k: int = 3, skip_own: bool = False) -> DataFrame:
    """Top-k (case_id, rank, doc_pos, hybrid, cosine) by hybrid score, ties by doc_pos descending.

    Documents sharing no term with a query score 0; they fill the ranks a
    query's scored documents leave free, taken from the largest doc positions,
    so the zero-score tail is never enumerated.
    """
    live = queries.where(~F.col("blank"))
    search = searched(live, index, skip_own)
    # The largest BM25 of each query scales the lexical part, so it is searched first.  The documents
    # found on the way say which hybrid score is reached at least.
    words = search.best(k, 0.0, 1.0)
    largest = F.max("bm25").over(Window.partitionBy("case_id"))
    words = words.withColumn("share", LEXICAL_WEIGHT / F.when(largest > 0, largest).otherwise(F.lit(1.0)))
    hybrid = COSINE_WEIGHT * F.col("cosine") + F.col("share") * F.col("bm25")
    rank = F.row_number().over(Window.partitionBy("case_id").orderBy(F.col("hybrid").desc()))
    kth = F.max(F.when(F.col("rank") == k, F.col("hybrid")))
    known = words.select("case_id", "share", hybrid.alias("hybrid")).withColumn("rank", rank).groupBy("case_id").agg(F.first("share").alias("share"), kth.alias("least"))
    about = search.queries.select("case_id").join(known, "case_id", "left")
    about = materialize(about.select("case_id", F.coalesce("share", F.lit(LEXICAL_WEIGHT)).alias("share"), F.coalesce("least", F.lit(0.0)).alias("known")), "query-max")
    found = search.best(k, COSINE_WEIGHT, F.col("share"), about.withColumnRenamed("known", "least")).join(about, "case_id")
    top = materialize(_rank(found.select("case_id", "doc_pos", "cosine", hybrid.alias("hybrid")), k, "hybrid").drop("rank"), "top-hits")
    fill = _fillers(index, k)
    if fill:
        zeros = live.select(
            "case_id",
            F.explode(F.array(*[F.lit(p).cast("long") for p in fill])).alias("doc_pos"),
            F.lit(0.0).alias("cosine"),
            F.lit(0.0).alias("hybrid"),
        ).join(top.select("case_id", "doc_pos"), ["case_id", "doc_pos"], "left_anti")
        if skip_own:
            own = index.corpus.select("case_id", "doc_pos")
            zeros = zeros.join(own, ["case_id", "doc_pos"], "left_anti")
        top = _rank(top.unionByName(zeros), k, "hybrid")
    else:
        top = _rank(top, k, "hybrid")
    return top.select("case_id", F.col("rank").cast("int").alias("rank"), "doc_pos", "hybrid", "cosine")


def hybrid_topk(queries: DataFrame, index: CorpusIndex, k: int = 3, skip_own: bool = False) -> DataFrame:
    hits = hybrid_ranked(queries, index, k, skip_own)
    docs = index.corpus.select("doc_pos", F.col("case_id").alias("hit_case_id"), F.col("text").alias("hit_text"), F.col("reply").alias("hit_reply"))
    return hits.join(docs, "doc_pos", "inner").select(
        "case_id",
        "rank",
        "doc_pos",
        "hit_case_id",
        "hit_text",
        "hit_reply",
        F.round("hybrid", 4).alias("similarity"),
        F.round("cosine", 4).alias("cosine_sim"),
        "hybrid",
    )


def retrieval_summary(
    queries: DataFrame, ranked: DataFrame, cold_threshold: float = COLD_THRESHOLD
) -> DataFrame:
    """Best similarity, cold flag and hit count per query (blank queries: 0.0, cold, no hits)."""
    per_query = ranked.groupBy("case_id").agg(
        F.max("hybrid").alias("best"), F.count(F.lit(1)).cast("int").alias("n_hits")
    )
    return queries.select("case_id").join(per_query, "case_id", "left").select(
        "case_id",
        F.coalesce(F.round("best", 4), F.lit(0.0)).alias("max_similarity"),
        F.coalesce(F.col("best") < cold_threshold, F.lit(True)).alias("is_cold"),
        F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits"),
    )


def _best(queries: DataFrame, index: CorpusIndex, k: int, score: str, shares: tuple[float, float]) -> DataFrame:
    """Top-k (case_id, rank, doc_pos, score) by one score alone, ties by doc_pos descending; documents that score 0 have no rows."""
    search = searched(queries.where(~F.col("blank")), index)
    return _rank(search.best(k, *shares), k, score).select("case_id", F.col("rank").cast("int").alias("rank"), "doc_pos", F.round(score, 6).alias(score))


def bm25_topk(queries: DataFrame, index: CorpusIndex, k: int = 3) -> DataFrame:
    return _best(queries, index, k, "bm25", (0.0, 1.0))


def cosine_topk(queries: DataFrame, index: CorpusIndex, k: int = 3) -> DataFrame:
    return _best(queries, index, k, "cosine", (1.0, 0.0))
