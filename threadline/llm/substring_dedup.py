"""Remove passages that documents with smaller ids already hold, by blocks whose borders follow the text.

Of all ``SEED``-word runs inside a window, the one with the smallest hash
anchors it, and consecutive windows with one anchor form a block of up to
``2 * width - SEED`` words.  Equal passages give equal blocks wherever they stand.

Blocks are joined over all documents.  Where an earlier document holds a block
whole, every window in it repeats.  Only where an anchor is known but its
surroundings differ are single windows compared.  That keeps what is shuffled
at a few values per block instead of one per word, and gives the same result as
comparing all windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import Words, mix, run_hashes, slices
from threadline.sources.workspace import materialize

SEED = 16
_PLACE = np.uint64((1 << 28) - 1)


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each ``n`` consecutive values."""
    reach = 1
    while 2 * reach <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (n - reach)], values[n - reach :])


def _blocks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            if len(words.hashes) < width:
                continue
            windows, grams = run_hashes(words.hashes, width), run_hashes(words.hashes, SEED)
            place = np.arange(len(grams), dtype=np.uint64)
            anchor = (sliding_min((grams & ~_PLACE) | place, width - SEED + 1) & _PLACE).astype(np.int64)  # ties: the first
            doc = np.repeat(np.arange(len(words)), words.counts())
            whole = np.flatnonzero(doc[: len(windows)] == doc[width - 1 :])
            if not len(whole):
                continue
            new = np.ones(len(whole), bool)
            new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (doc[whole[1:]] != doc[whole[:-1]])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(whole)))
            begin = whole[first]
            # The first and the last window of a block overlap, so together they fix all of it.
            block = mix(windows[begin] + mix(windows[begin + count - 1] + count.astype(np.uint64)))
            rows = pa.array(doc[begin])
            columns = [batch.column("row").take(rows), batch.column("doc_id").take(rows), pa.array((begin - words.first[doc[begin]]) * 256 + count * 2)]
            columns += [pa.array(x.view(np.int64)) for x in (grams[anchor[begin]], block)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "span", "anchor", "block"])

    return run


def _cover(words: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which words lie in one of the spans."""
    edges = np.zeros(words + 1, np.int64)
    for start, end in spans:
        edges[start] += 1
        edges[end] -= 1
    return np.cumsum(edges[:-1]) > 0


def _kept(text: bytes, removed: np.ndarray, as_text: bool) -> str:
    kept = b" ".join(compress(text.split(), ~removed))  # bytes split at ASCII white space only
    return kept.decode() if as_text else hashlib.sha256(kept).hexdigest()


def _factor(width: int, as_text: bool):
    """Remove whole factors; documents with open borders keep their text and the windows there for later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            out = []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                at, end = int(words.first[i]), int(words.first[i + 1])
                text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
                spans = np.array(spans or [], dtype=np.int64)
                start, count, repeated = spans >> 8, (spans & 255) >> 1, (spans & 1).astype(bool)
                sure = list(zip(start[repeated].tolist(), (start + count + width - 1)[repeated].tolist()))
                if repeated.all():
                    removed = _cover(end - at, sure)
                    out.append((end - at, int(removed.sum()), _kept(text, removed, as_text), None, None, None, None))
                else:
                    open_ = np.unique(np.concatenate([np.arange(a, a + n) for a, n in zip(start[~repeated], count[~repeated])]))
                    low, high = int(open_[0]), int(open_[-1])
                    hashes = run_hashes(words.hashes[at + low : at + high + width], width)[open_ - low]
                    out.append((end - at, None, None, text.decode(), [x for s in sure for x in s], open_, hashes.view(np.int64)))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), *[pa.list_(pa.int64())] * 3
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "n_words", "n_removed", "kept", "text", "sure", "starts", "windows"])

    return run


def _close(width: int, as_text: bool):
    """Remove the factors and the windows at their borders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for n, text, sure, starts in zip(*(batch.column(c).to_pylist() for c in ("n_words", "text", "sure", "found"))):
                removed = _cover(n, list(zip(sure[::2], sure[1::2])) + [(s, s + width) for s in starts or []])
                counts.append(int(removed.sum()))
                kept.append(_kept(text.encode(), removed, as_text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(counts, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, width: int = 50, as_text: bool = True) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also stands in a document with a smaller id.

    Windows are judged on the input, whatever is removed around them, and lie within one document.

    Args:
        docs: ``doc_id`` (integer) and ``text``; other columns are ignored.
        width: words of a window, from 17 to 100.
        as_text: return the kept text, or else only its digest, which spares the space for the texts.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by
        one space, or the lower-case hex SHA-256 of that.  Null and empty texts have no words.  Rows with
        one id don't remove words from each other.  A row without id neither loses words nor takes them.
    """
    assert SEED < width <= 100
    columns = F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    docs = docs.select(*columns)
    schema = "row long, doc_id long, span long, anchor long, block long"
    blocks = materialize(docs.where("doc_id is not null").mapInArrow(_blocks(width), schema), "blocks")

    index = blocks.groupBy("block", "anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    index = materialize(index, "index")
    several = index.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", F.lit(True).alias("open"))
    index = index.join(several, "anchor", "left").where("open or first < last").select("block", "first", "open")
    found = blocks.join(index, "block").where("first < doc_id or open")
    spans = found.groupBy("row").agg(F.collect_set(F.col("span") + (F.col("first") < F.col("doc_id")).cast("long")).alias("spans"))

    schema = "row long, doc_id long, n_words long, n_removed long, kept string, text string, sure array<long>, starts array<long>, windows array<long>"
    factored = materialize(docs.join(spans, "row", "left").mapInArrow(_factor(width, as_text), schema), "factors")
    borders = factored.where("text is not null")
    windows = borders.select("row", "doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select("row", "doc_id", "w.starts", "w.windows")
    earliest = windows.groupBy("windows").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(earliest, "windows").where("first < doc_id").groupBy("row").agg(F.collect_set("starts").alias("found"))
    closed = borders.select("row", "doc_id", "n_words", "text", "sure").join(repeated, "row", "left").drop("row")
    closed = closed.mapInArrow(_close(width, as_text), "doc_id long, n_words long, n_removed long, kept string")
    return factored.where("text is null").select("doc_id", "n_words", "n_removed", "kept").union(closed)
