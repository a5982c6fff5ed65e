"""The audit of filters against applying them one after the other, for every order."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from threadline.llm.filter_audit import COUNTS, audit_document_filters, audit_filters

WORDS = [f"w{i}" for i in range(60)]
# Made-up texts that fail none, one or several filters, with nulls, repeated rows and copies across sources.
TEXTS = [
    (1, " ".join(WORDS), "a"), (2, " ".join(WORDS), "b"), (3, "short", "a"), (4, None, "a"), (5, "", None), (6, "AND LOUD #1", "b"),
    (7, " ".join(["same"] * 70), "a"), (7, " ".join(["same"] * 70), "a"), (8, " ".join(["same"] * 70) + " &", "b"), (9, " ".join(WORDS) + " 5%", ""),
    (10, " \t\n", "c"), (None, "short", "a"), (11, "été\x85É " * 30, "c"), (12, "short", None), (13, "w " * 99999 + "W", "c"), (14, " ".join(WORDS[:50]).title(), "a"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (6, 1, 1), (7, None, 1), (7, 1, 1), (9, 1, None), (99, 1, 1)]


def brute(texts, labels):
    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in (0, 1))
    docs = []
    for i, text, source in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": any(i is not None and j is not None and j < i and (t or "") == text for j, t, _ in texts),
        }
        docs.append((source or "", {f for f, x in fails.items() if x}, i in good, i in toxic))
    out, shapley = {}, defaultdict(int)
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant, unique = sum(f in d[1] for d in gone), sum(d[0] == part and d[1] == {f} for d in docs)
                left = [d for d in left if f not in d[1]]
                gone += removed
                shapley[part, f] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, unique, sum(d[2] for d in removed), sum(d[3] for d in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_applying_the_filters(spark):
    # "part" and "words" clash with names that the operator uses inside.
    docs = spark.createDataFrame([(*x, "p", 1) for x in TEXTS], "doc_id long, text string, source string, part string, words int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = audit_document_filters(docs, labels).collect()
    assert len(rows) == 600 * 4
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows} == brute(TEXTS, LABELS)
    assert audit_document_filters(docs.where("doc_id < 0"), labels).count() == 0


@pytest.mark.parametrize("filters", ["X", "PQR"])
def test_any_number_of_filters(spark, filters):
    rows = [(None, True, None, *[k % (j + 2) == 0 for j in range(len(filters))]) for k in range(12)]
    flags = spark.createDataFrame(rows, "part string, good boolean, toxic boolean, " + ", ".join(f"{f} boolean" for f in filters))
    got = audit_filters(flags, filters).collect()
    first = [r for r in got if r.step == 1]
    assert len(got) == len(first) * len(filters)
    assert all(r.removed == 12 // (filters.index(r.filter_order[0]) + 2) and r.kept == 12 - r.removed and r.good_lost == r.removed for r in first)
    assert len({r.kept for r in got if r.step == len(filters)}) == 1
