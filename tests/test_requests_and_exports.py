"""Hand-worked cases for exported files, model requests and answers, waiting times and stored results."""

import datetime as dt
import json

import pytest

from threadline.operators import metrics, threads
from threadline.sources.exports import read_case_sets, read_message_csv
from threadline.sources.stored import new_path, newest_path, table_state
from threadline.sources.tables import MODEL_RESPONSES, TWEETS

NOON = dt.datetime(2026, 3, 1, 12)


def _answers(spark, kind, texts):
    rows = [(str(i), kind, [i], text, NOON, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, MODEL_RESPONSES)


def test_csv_keeps_text_and_reads_odd_ids(spark, tmp_path):
    texts = [' a, "b" \r\nc\\ ', "NA", "", "null"]
    ids = ["9007199254740993.0", "unknown", "12", "1.5"]
    lines = [",".join(TWEETS.names)]
    for pos, (number, text) in enumerate(zip(ids, texts)):
        quoted = '"' + text.replace('"', '""') + '"'
        lines.append(f"{number},u,True,then,{quoted},,{number},{pos}")
    (tmp_path / "export.csv").write_bytes(("\n".join(lines) + "\n").encode())
    rows = read_message_csv(spark, str(tmp_path)).orderBy("row_pos").collect()
    assert [row.tweet_id for row in rows] == [9007199254740993, None, 12, None]
    assert [row.text for row in rows] == [texts[0], "NA", None, "null"]
    assert rows[0].inbound is True and rows[0].response_tweet_id is None


def test_case_sets_from_json_arrays(spark, tmp_path):
    (tmp_path / "dev.json").write_text(json.dumps([{"case_id": "7", "customer_text": " é\n", "edge_case_tags": ["b", None, "b"]}], indent=1))
    (tmp_path / "golden.json").write_text(json.dumps([{"case_id": "7", "edge_case_tags": []}, {"case_id": "8"}]))
    sets = read_case_sets(spark, {"dev": str(tmp_path / "dev.json"), "golden": str(tmp_path / "golden.json")})
    got = [(r.case_id, r.split, r.customer_text, r.edge_case_tags) for r in sets.orderBy("split", "case_id").collect()]
    assert got == [(7, "dev", " é\n", ["b", None, "b"]), (7, "golden", None, []), (8, "golden", None, None)]


def test_latency_leaves_out_pauses(spark):
    seconds = [0, 20, 20, 50.5, 2000, 2010]
    rows = [("a", NOON + dt.timedelta(seconds=s)) for s in seconds] + [("b", NOON)]
    got = metrics.run_latency(spark.createDataFrame(rows, "system string, written_at timestamp")).orderBy("system").collect()
    assert [tuple(row) for row in got] == [("a", 5, 4, 60.5, 60.5 / 4), ("b", 1, 0, 0.0, None)]


def test_waits_run_from_the_customers_message_to_the_brands_first_reply(spark):
    def at(minute):
        return f"Mon Feb 02 {minute // 60:02d}:{minute % 60:02d}:00 +0000 2026"

    rows = [
        (1, "u", True, at(0), None),
        (2, "Shop", False, at(90), 1),
        (3, "u", True, at(91), 2),
        (4, "Shop", False, at(95), 3),
        (5, "u", True, at(10), None),
        (6, "Shop", False, at(20), 5),
        (7, "Shop", False, "soon", 5),
        (8, "Bank", False, at(70), 5),
        (9, "Bank", False, at(5), None),
        (10, "Bank", False, at(6), 9),
        (11, "Bank", False, at(6), 99),
    ]
    rows = [(i, who, inbound, when, "x", None, parent, i) for i, who, inbound, when, parent in rows]
    got = threads.response_times(spark.createDataFrame(rows, TWEETS)).orderBy("brand").collect()
    assert [tuple(row) for row in got] == [("Bank", 1, 3600.0, 1.0), ("Shop", 2, 3000.0, 0.5)]


def test_stored_results_belong_to_one_state_of_the_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    state = table_state(spark, str(tmp_path), ["t"])
    assert table_state(spark, str(tmp_path), ["t"]) == state
    path = new_path(spark, "thing", state)
    assert newest_path(spark, "thing", state, "last") is None
    spark.range(1).write.parquet(f"{path}/first")
    assert newest_path(spark, "thing", state, "last") is None
    spark.range(1).write.parquet(f"{path}/last")
    assert newest_path(spark, "thing", state, "last").endswith(path)
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert table_state(spark, str(tmp_path), ["t"]) != state
