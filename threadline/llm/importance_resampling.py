"""Draw documents that look like a target corpus, by importance resampling on hashed word runs.

Every run of one or more words falls into a bucket by its CRC-32.  How much more
often a bucket occurs in the target than in the documents is its gain; a
document's weight is the sum of its gains, and adding Gumbel noise to the weights
makes the highest scores a weighted sample without replacement.

Words are found by an Aho-Corasick automaton over the words met so far, each
between delimiters.  A match yields the word's checksum and length, and the
checksum of a run follows from those of its words, so no run is ever spelled out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.ordering import global_positions
from threadline.llm.words import slices, text_buffer
from threadline.sources.workspace import materialize_observed

#: Words in a worker's automaton at most, and bytes of each; all others get their checksum directly.
REMEMBERED, LONGEST = 200_000, 40

#: Digits, lower-cased A-Z and everything outside ASCII stand for themselves, all other characters for a space.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


class Automaton:
    """Checksum and length of every word of normalised texts."""

    def __init__(self):
        import ahocorasick

        self.found = ahocorasick.Automaton()
        self.new: dict[str, int] = {}

    def _learn(self) -> None:
        """Take in new words once they are many, so that all building together costs little more than the last one."""
        if len(self.new) > len(self.found) // 4:
            for word, payload in self.new.items():
                self.found.add_word(f" {word} ", payload)
            self.found.make_automaton()
            self.new = {}

    def payloads(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``length << 32 | crc32`` of the words of ``data`` between ``starts`` and ``ends``."""
        text = data.tobytes().decode("latin-1")  # one character per byte
        out = np.full(len(starts), -1, np.int64)
        if len(self.found):
            hits = np.fromiter(chain.from_iterable(self.found.iter(text)), np.int64).reshape(-1, 2)
            out[np.searchsorted(ends, hits[:, 0])] = hits[:, 1]
        for k in np.flatnonzero(out < 0).tolist():
            word = text[starts[k] : ends[k]]
            if (payload := self.new.get(word)) is None:
                payload = len(word) << 32 | zlib.crc32(word.encode("latin-1"))
                if len(word) <= LONGEST and len(self.found) + len(self.new) < REMEMBERED:
                    self.new[word] = payload
            out[k] = payload
        self._learn()
        return out


@lru_cache(maxsize=1)
def _automaton() -> Automaton:
    """Kept by the worker process from one task to the next."""
    return Automaton()


@lru_cache(maxsize=64)
def _shift(power: int) -> np.ndarray:
    """What ``2 ** power`` further zero bytes make of each byte of a CRC-32, at each of its four places."""
    if power:
        return _shifted(_shift(power - 1), _shift(power - 1))
    single = np.array([[1 << bit for bit in range(8 * place, 8 * place + 8)] for place in range(4)], dtype=np.uint64)
    for _ in range(8):
        single = single >> np.uint64(1) ^ (single & np.uint64(1)) * np.uint64(0xEDB88320)
    chosen = np.arange(256)[:, None] >> np.arange(8) & 1 == 1
    return np.stack([np.bitwise_xor.reduce(np.where(chosen, own, np.uint64(0)), axis=1) for own in single])


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    parts = [table[place][(crc >> np.uint64(8 * place) & np.uint64(255)).astype(np.intp)] for place in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from that of each and the length of the second one."""
    for power in range(int(length.max(initial=0)).bit_length()):
        own = length >> power & 1 == 1
        first = np.where(own, _shifted(first, _shift(power)), first)
    return first ^ second


def run_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words, and the words of each text."""
    data, offsets = text_buffer(column)
    length = np.diff(offsets)
    normal = np.full(int(length.sum()) + len(length) + 1, 0x20, np.uint8)  # texts between single spaces
    normal[1:][np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = _NORMAL[data[offsets[0] : offsets[-1]]]
    edges = np.flatnonzero(np.diff(normal != 0x20, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = np.diff(np.searchsorted(starts, offsets - offsets[0] + np.arange(len(offsets)) + 1))
    payload = _automaton().payloads(normal, starts, ends)
    crc, size, text = (payload & 0xFFFFFFFF).astype(np.uint64), payload >> 32, np.repeat(np.arange(len(words)), words)
    found, texts, run = [crc], [text], crc
    space = np.uint64(zlib.crc32(b" "))
    for n in range(2, longest + 1):
        if len(run) < 2:
            break
        spaced = joined_crc(run[:-1], space, np.ones(len(run) - 1, np.int64))
        run = joined_crc(spaced, crc[n - 1 :], size[n - 1 :])
        inside = text[n - 1 :] == text[: len(run)]
        found.append(run[inside])
        texts.append(text[: len(run)][inside])
    return (np.concatenate(found) % np.uint64(buckets)).astype(np.int64), np.concatenate(texts), words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Runs of all ``texts`` in each bucket.  Each task sends one sum per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(run_buckets(batch.column("text"), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, both smoothed by one."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by the document and the seed."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Score every document by its likeness to ``target``, and draw the best.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        target: ``text``.
        percent: share to draw of the documents with at least ``least_words`` words, rounded down.
        longest: words in the longest run that counts as a feature.
        buckets: buckets of features.  Only their counts and gains reach the driver.

    Returns:
        One row per input row: ``doc_id``, ``n_features``, ``weight`` (sum of the gains of its features),
        ``score`` (``weight`` and noise) and ``rank`` among the drawn, from 1; null if not drawn.  Ties go
        to the smaller ``doc_id``, null ids last.  Null and empty texts have no features and are never
        drawn unless ``least_words`` is 0.  Repeated rows get equal scores and ranks of their own.  An empty
        target favours rare buckets; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bucket, text, words = run_buckets(batch.column("text"), longest, buckets)
            features = np.bincount(text, minlength=len(words))
            weight = np.zeros(len(words), np.int64)
            np.add.at(weight, text, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInArrow(run, "doc_id long, words long, n_features long, weight long")
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    fits = F.col("words") >= least_words
    scored, seen = materialize_observed(scored, "scores", fitting=F.count_if(fits))

    ranked = global_positions(scored.where(fits), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank", base=1)
    rank = F.when(F.col("rank") <= percent * seen["fitting"] // 100, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(scored.where(~fits).select(*columns, F.lit(None).cast("long")))
