"""Importance resampling against a plain count of all word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from threadline.llm import importance_resampling
from threadline.llm.importance_resampling import joined_crc, resample, run_buckets

# Made-up texts: capitals, digits, other scripts, nulls, repeated rows, ties, one very long word and text.
TEXTS = [
    (1, "The cat sat, on the mat! 42"), (2, None), (3, ""), (4, "...---..."), (5, "Été à la Mer\x85über 日本 cat"), (6, "x" * 5000 + " end"),
    (7, " ".join(f"w{i * i % 97}" for i in range(3000))), (8, "the mat the mat the mat"), (8, "the mat the mat the mat"), (None, "the cat and the mat"),
    *[(i, f"cat number {i % 3} sat") for i in range(20, 60)],
]
TARGET = ["the cat sat on the mat", "THE-MAT", None, "w1 w4 w9"]


def runs(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(texts, target, percent, longest, buckets, least):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, t in texts for f in runs(t, longest)[1])
    t = Counter(bucket(f) for x in target for f in runs(x, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, text in texts:
        words, own = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in own)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    fitting = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fitting[: percent * len(fitting) // 100], 1):
        row[4] = rank
    return sorted((r[:5] for r in rows), key=str)


@pytest.mark.parametrize("longest, buckets, least", [(1, 10_000, 3), (3, 97, 0)])
def test_resampling_equals_a_plain_count(spark, longest, buckets, least):
    # "words" and "rank" clash with names that the operator uses inside.
    docs = spark.createDataFrame([(*x, 1, 2) for x in TEXTS], "doc_id long, text string, words int, rank int").repartition(3)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    rows = resample(docs, target, percent=30, longest=longest, buckets=buckets, least_words=least).collect()
    assert sorted(map(list, rows), key=str) == brute(TEXTS, TARGET, 30, longest, buckets, least)
    assert resample(docs.where("doc_id < 0"), target).count() == 0


def test_checksums_join():
    strings = [b"", b"a", "é b".encode(), b"x" * 1000, b"the mat"]
    crc = np.array([zlib.crc32(x) for x in strings], np.uint64)
    for first in strings:
        got = joined_crc(np.full(len(strings), zlib.crc32(first), np.uint64), crc, np.array(list(map(len, strings))))
        assert got.tolist() == [zlib.crc32(first + x) for x in strings]


def test_words_beyond_the_automaton_count_alike(monkeypatch):
    texts = pa.array([t for _, t in TEXTS] * 3)
    want = run_buckets(texts, 2, 1000)
    monkeypatch.setattr(importance_resampling, "REMEMBERED", 5)
    importance_resampling._automaton.cache_clear()
    for _ in range(3):
        assert all((a == b).all() for a, b in zip(run_buckets(texts, 2, 1000), want))
    importance_resampling._automaton.cache_clear()
