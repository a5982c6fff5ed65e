"""Pack documents into as few sequences as possible by fitting patterns of lengths.

What matters for packing is only how many documents have which length, and that
histogram is small however many documents there are.  All patterns of up to three
lengths that fill a sequence exactly are enumerated; non-negative least squares
says how often to repeat each so that the patterns together use up the histogram;
the repeats are rounded, and what the patterns leave is packed by best fit, longest
first.  The plan numbers the places that it has for every length, and each document
takes the place of its own number among the documents of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.llm.spaced import SpacedEncoder
from threadline.llm.words import slices
from threadline.sources.workspace import materialize, materialize_observed

#: Steps of the least-squares fit, and the share of its repeats that is used.  The rest keeps documents of
#: every length, short ones above all, for the best fit of what the patterns leave.
STEPS, SHARE = 60, 0.9
#: Cells of parts and lengths up to which their table is sent to every executor; 24 bytes each.
SENT = 2_000_000


def filling_patterns(longest: int, lengths: np.ndarray) -> np.ndarray:
    """All ways to fill ``longest`` with one to three of ``lengths``: one row each, largest first, 0 for none."""
    there = np.zeros(longest + 1, bool)
    there[lengths] = there[0] = True
    rows = []
    for a in range(longest, (longest - 1) // 3, -1):
        if there[a]:
            b = np.arange(-(-(longest - a) // 2), min(a, longest - a) + 1)
            b = b[there[b] & there[longest - a - b]]
            rows.append(np.stack([np.full_like(b, a), b, longest - a - b], axis=1))
    return np.concatenate(rows) if rows else np.empty((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths add up to ``histogram`` as nearly as possible.

    Errors weigh in proportion to the length, since a long document left over is harder to place.
    Multiplicative steps keep every value positive and never make the fit worse.
    """
    flat, weight = patterns.T.ravel(), np.arange(len(histogram), dtype=np.float64)
    goal = (weight * histogram)[patterns].sum(axis=1)
    repeats = goal / max(goal.sum(), 1) * histogram.sum() / 3
    for _ in range(STEPS):
        made = weight * np.bincount(flat, np.tile(repeats, 3), len(histogram))
        repeats *= goal / np.maximum(made[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(histogram: np.ndarray, longest: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack lengths longest first, each into the fullest sequence that still has room; alike sequences are handled together."""
    free: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    some = 0  # bit s: there are sequences with room for s more

    def put(lengths: tuple[int, ...], repeats: int, room: int) -> None:
        nonlocal some
        if repeats:
            free.setdefault(room, []).append((lengths, repeats))
            some |= 1 << room

    for length in range(longest, 0, -1):
        left = int(histogram[length])
        while left:
            fits = some >> length
            room = length + (fits & -fits).bit_length() - 1 if fits else longest
            most = room // length
            lengths, repeats = free[room].pop() if fits else ((), -(-left // most))
            if fits and not free[room]:
                some &= ~(1 << room)
            whole = min(repeats, left // most)
            put(lengths + (length,) * most, whole, room - most * length)
            left -= whole * most
            if whole < repeats:
                put(lengths + (length,) * left, 1, room - left * length)
                put(lengths, repeats - whole - 1, room)
                left = 0
    return [x for own in free.values() for x in own]


def plan(histogram: np.ndarray, longest: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``histogram[n]`` documents of length ``n``: the lengths in each, and how many there are of it."""
    left = histogram.copy()
    patterns = filling_patterns(longest, np.flatnonzero(histogram))
    repeats = SHARE * fit_repeats(patterns, histogram)
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)  # keeps the total of neighbours
    out = []
    for k in np.argsort(-rounded, kind="stable")[: np.count_nonzero(rounded)]:
        lengths = tuple(int(x) for x in patterns[k] if x)
        n = min(int(rounded[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n:
            out.append((lengths, n))
            for x in lengths:
                left[x] -= n
    return out + best_fit(left, longest)


def places(sequences: list[tuple[tuple[int, ...], int]], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places of equal length, in order: their first number (``length << 44`` plus a count), sequence and offset."""
    rows, taken, first = [], [0] * (longest + 1), 0
    for lengths, repeats in sequences:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + taken[length], first, offset))
            taken[length] += repeats
            offset += length
        first += repeats
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def _seat(number: Column, sequences: list[tuple[tuple[int, ...], int]], longest: int) -> Column:
    begins, firsts, offsets = places(sequences, longest)
    seat = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(seat)
    def find(column: pa.Array) -> pa.Array:
        number = column.to_numpy(zero_copy_only=False)
        run = np.searchsorted(begins, number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(firsts[run] + number - begins[run]), pa.array(offsets[run])], ["sequence_id", "offset"])

    return find(number)


@lru_cache(maxsize=1)
def _encoder(path: str) -> SpacedEncoder:
    """Kept by the worker process from one task to the next."""
    return SpacedEncoder(path)


def _pieces(name: str, longest: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(longest + 1, np.int64)
        for batch in slices(batches, "text", 1 << 20):
            ids, totals = _encoder(SparkFiles.get(name)).encode(batch.column("text"), end)
            counts = -(-totals // longest)
            doc = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            length = np.where(piece == 0, (totals - (counts - 1) * longest)[doc], longest)
            after = np.concatenate([[0], np.cumsum(length)])
            begin = np.repeat(np.cumsum(totals) - totals, counts)
            order = np.argsort(length, kind="stable")
            own = np.bincount(length, minlength=longest + 1)
            place = np.empty_like(order)
            place[order] = np.arange(len(order)) - (np.cumsum(own) - own)[length[order]]
            place += seen[length]
            seen += own
            data = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((after * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(after[:-1] - begin), pa.array(length), data, pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "place"])

    return run


def pack_by_patterns(docs: DataFrame, tokenizer: str, longest: int = 2048, end: int = 0) -> DataFrame:
    """Give every document a place in as few sequences of at most ``longest`` tokens as possible.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        tokenizer: file of a byte-level ``tokenizers`` tokenizer.  Spark ships it to the executors.
        longest: longest sequence; the plan takes time and memory with its square, whatever the size of ``docs``.
        end: id put after each document.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
        ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` in the sequence.  Only
        documents over ``longest`` are cut: all pieces but the first are full.  Null and empty texts give
        the single id ``end``; repeated rows and null ids are packed like any other; an empty table gives none.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary, place long"
    pieces = rows.mapInArrow(_pieces(os.path.basename(tokenizer), longest, end), schema)
    pieces = materialize(pieces.withColumn("part", F.spark_partition_id()), "pieces")

    cells = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    cells, seen = materialize_observed(cells.withColumn("before", before), "lengths", cells=F.count(F.lit(1)))
    histogram = np.zeros(longest + 1, np.int64)
    for length, n in cells.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n

    first = cells.select("length", "part", "before")
    numbered = pieces.join(F.broadcast(first) if seen["cells"] <= SENT else first, ["length", "part"])
    seat = _seat(F.shiftleft("length", 44) + F.col("before") + F.col("place"), plan(histogram, longest), longest)
    return numbered.withColumn("seat", seat).select("doc_id", "piece", "start", "length", "ids", "seat.sequence_id", "seat.offset")


def joined_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids``, and ``lengths`` of the pieces in it, in order."""
    own = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    rows = pieces.groupBy("sequence_id").agg(own.alias("own"))
    ids = F.aggregate("own", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return rows.select("sequence_id", ids.alias("ids"), F.transform("own", lambda x: x["length"]).alias("lengths"))
