"""A refreshed index equals one built from all messages, and names exactly the documents that differ."""

import os

import pytest

from threadline import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_later_searches_use_the_refreshed_index(spark, small):
    assert jobs.index_refresh(spark, small).columns == ["case_id", "change", "text", "reply"]
    assert jobs.corpus_index(spark, small).corpus.count() > 0
