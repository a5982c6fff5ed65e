"""Every job with reference SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from threadline import jobs
from threadline.sql import reference_sql

SQL = reference_sql()
# Jobs whose SQL is a recursive walk or a full query x corpus scan are checked on
# the main sample only; the rest also run over the small table with odd rows.
HEAVY = {
    "bm25_scores", "bm25_topk", "cosine_scores", "cosine_topk", "hybrid_topk", "retrieval_summary", "tfidf_postings",
    "index_vocabulary", "term_statistics", "index_doc_stats", "retrieval_corpus",
}


def _check(spark, data_dir, name):
    con = duck(data_dir)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = rows_of_duck(con, SQL[name])
    assert list(df.columns) == list(cols)
    problem = diff(rows_of_spark(df), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in HEAVY))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    _check(spark, odd, name)
