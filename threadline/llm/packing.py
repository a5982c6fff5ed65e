"""Pack token sequences by power-of-two decomposition.

A document of ``n`` tokens is cut into pieces whose lengths are powers of two:
as many of the largest as fit, then the binary digits of the rest.  Each piece is
a training sequence of its own: no sequence crosses documents and nothing is
padded.  Pieces of equal length form a bucket.  Every partition holds its share of
each bucket in one run, so batches can be drawn from one bucket at a time, and a
frequent length never gathers in one task.

The tokenizer splits at white space and treats each word alone, so a
worker encodes every distinct word once and looks the others up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import Words, slices

#: Distinct words that a worker remembers before it starts over; bounds its memory.
REMEMBERED = 1_000_000


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins characters across white space."""

    units = Words

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.words, self.begin, self.length = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.parts, self.total, self.ids = [], 0, np.empty(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        data, lengths = words.data, np.zeros(len(at), np.int64)
        for start in range(0, len(at), 2000):
            texts = [data[a:b].tobytes().decode() for a, b in zip(words.starts[at[start : start + 2000]], words.ends[at[start : start + 2000]])]
            encoding = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
            lengths[start : start + len(texts)] = np.bincount(np.array(encoding.word_ids, dtype=np.int64), minlength=len(texts))
            self.parts.append(np.array(encoding.ids, dtype=np.uint32))
        begins = self.total + np.cumsum(lengths) - lengths
        self.total += int(lengths.sum())
        place = np.searchsorted(self.words, hashes)
        self.words, self.begin, self.length = (np.insert(a, place, b) for a, b in ((self.words, hashes), (self.begin, begins), (self.length, lengths)))
        self.ids = np.concatenate([self.ids, *self.parts])
        self.parts = []

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end``, in one array, and the number of ids of each text."""
        words = self.units(column)
        hashes, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > REMEMBERED:
            self._forget()
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            new = self.words[place] != hashes
        else:
            new = np.ones(len(hashes), bool)
        if new.any():
            self._learn(words, hashes[new], at[new])
        place = np.searchsorted(self.words, hashes)[inverse] if len(hashes) else np.empty(0, np.int64)
        length, begin = np.insert(self.length[place], words.first[1:], 1), np.insert(self.begin[place], words.first[1:], len(self.ids))
        after = np.concatenate([[0], np.cumsum(length)])
        moves = np.repeat(begin - after[:-1], length) + np.arange(after[-1])
        totals = after[words.first[1:] + np.arange(1, len(words) + 1)]
        return np.append(self.ids, np.uint32(end))[moves], np.diff(totals, prepend=0)


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two, largest first and none over ``longest`` (itself one), that add up to ``total``."""
    return [longest] * (total // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if total % longest >> k & 1]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """Kept by the worker process from one task to the next."""
    return WordEncoder(path)


def _pack(name: str, longest: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            ids, totals = _encoder(SparkFiles.get(name)).encode(batch.column("text"), end)
            pieces = [binary_lengths(n, longest) for n in totals.tolist()]
            counts = np.array([len(x) for x in pieces])
            length = np.array([x for own in pieces for x in own], dtype=np.int64)
            after = np.concatenate([[0], np.cumsum(length)])
            begin = np.repeat(np.cumsum(totals) - totals, counts)
            data = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((after * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            docs = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            columns = [docs, pa.array(after[:-1] - begin), pa.array(length), pa.array(np.repeat(totals, counts)), data]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def pack(docs: DataFrame, tokenizer: str, longest: int = 4096, end: int = 2) -> DataFrame:
    """Cut every document into power-of-two pieces, each a sequence of its own.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        tokenizer: file of a ``tokenizers`` tokenizer that splits at white space.  Spark ships it to the executors.
        longest: longest sequence, a power of two.
        end: id put after each document.

    Returns:
        One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
        ``doc_tokens`` (ids of the document, ``end`` included), ``ids`` (little-endian 32-bit),
        ``sequence_id`` and ``offset`` (always 0).  Within a partition, rows and ``sequence_id`` go
        from bucket to bucket, shortest first, and in a bucket keep the order of ``docs``.  Null and
        empty texts give the single id ``end``; repeated rows and null ids are packed like any other.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    run = _pack(os.path.basename(tokenizer), longest, end)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")
    pieces = pieces.withColumn("place", F.monotonically_increasing_id()).sortWithinPartitions("length", "place").drop("place")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
