"""Jobs that write tables leave them complete and equal to what they return."""

import pytest

from threadline import jobs
from threadline.operators import threads as th
from threadline.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cases_and_their_counts(spark, sf001, tmp_path):
    cases = jobs.build_cases(spark, sf001, output_dir=str(tmp_path / "out"))
    tweets = Tables(spark, sf001).tweets
    assert _rows(spark.read.parquet(str(tmp_path / "out" / "cases")).drop("root_pos")) == _rows(cases) == _rows(th.build_cases(tweets))
    (counts,) = spark.read.parquet(str(tmp_path / "out" / "manifest")).collect()
    assert counts["raw_rows"] == tweets.count() and counts["resolved_cases"] == cases.count()
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.build_cases(spark, sf001, output_dir=str(tmp_path / "out"))


def test_evaluation_sets(spark, sf001, tmp_path):
    both = jobs.stratified_split(spark, sf001, dev_count=2, gold_count=5, output_dir=str(tmp_path))
    dev, golden = (spark.read.parquet(str(tmp_path / name)) for name in ("dev", "golden"))
    assert _rows(dev.union(golden)) == _rows(both)
    assert golden.count() * 2 == dev.count() * 5 > 0
    assert dev.join(golden, "case_id").isEmpty()


def test_predictions(spark, sf001, tmp_path):
    returned = jobs.process_cases(spark, sf001, output_dir=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "predictions"))
    assert written.count() == returned.count() == written.select("system", "case_id").distinct().count() > 0
