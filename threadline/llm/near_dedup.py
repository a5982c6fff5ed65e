"""Near-duplicate documents by MinHash-style SetSketch registers.

Documents are compared by the Jaccard similarity of their sets of word
shingles.  Per set, 128 registers each keep a truncated minimum on an
exponential scale with a base close to 1, so equal registers are about as
likely as the sets are similar.  Four registers make a band; sets that share a
band meet in one group and are compared there, first by the joint likelihood
of their registers, then on the full sets.

Scale: equal sets count once.  A set meets the others of its bands at the first
member of each band, so it moves once per distinct first member and no pair
leaves a task: a group returns one link per member.  Groups over ``TILE``
members are cut into tiles that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.components import connected_components
from threadline.llm.words import Words, mix, run_hashes, seeds, slices
from threadline.sources.workspace import materialize

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
BASE = 1.001
#: Members of a group that one task compares with as many others, and their shingles.
TILE, TILE_SHINGLES = 2_000, 2_000_000

_FACTORS = (seeds(REGISTERS, 1) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeds(REGISTERS, 2) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, letters A-Z lower-cased; a shorter text is one shingle."""
    words = Words(column, lower=True)
    runs = run_hashes(words.hashes, width)
    for at, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - at >= width:
            yield np.unique(runs[at : end - width + 1])
        else:
            yield run_hashes(words.hashes[at:end], end - at) + np.uint64(end - at) if end > at else runs[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashed shingles: the larger the register, the smaller the minimum."""
    low = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 512):
        values = keys[at : at + 512, None] * _FACTORS
        values += _SHIFTS
        np.minimum(low, values.min(axis=0), out=low)
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(4000 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            size, key, other, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                size.append(len(shingles))
                key.append(shingles.sum(dtype=np.uint64))
                other.append(mix(shingles).sum(dtype=np.uint64))
                bands.append(registers(shingles).view(np.int64) if len(shingles) else np.zeros(BANDS, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, len(size) * BANDS + 1, BANDS, dtype=np.int32), np.concatenate(bands))
            columns = [batch.column("doc_id"), pa.array(size, pa.int64())]
            columns += [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (key, other)] + [lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "k1", "k2", "bands"])

    return run


def joint_similarity(mine: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set with others, from all registers and the known set sizes."""
    above, below = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    share = (n / (n + sizes))[:, None]
    grid = np.minimum(np.linspace(0, 1, 51)[None, :], np.minimum(share, 1 - share) / np.maximum(share, 1 - share))
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, less = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    equal = np.clip(1 - more - less, 1e-9, 1)
    likelihood = above[:, None] * np.log(more) + below[:, None] * np.log(less) + (REGISTERS - above - below)[:, None] * np.log(equal)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def link_group(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets of a group; return each linked member with the smallest id of its connected part.

    A pair is skipped only if it is already connected, if the sizes rule it out, or if its
    estimated similarity is six standard errors too low.
    """
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    part = np.arange(len(ids))
    floor = percent / 100 - 6 * np.sqrt(0.25 / REGISTERS)
    ends = np.cumsum(sizes)
    flat = np.concatenate(sets)
    for x in np.argsort(-sizes, kind="stable"):
        rest = np.flatnonzero((part != part[x]) & (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])))
        if len(rest) > 8:
            rest = rest[joint_similarity(sketches[x], sketches[rest], sizes[x], sizes[rest]) >= floor]
        if not len(rest):
            continue
        if len(rest) == 1:
            both = np.array([len(np.intersect1d(sets[x], sets[rest[0]], assume_unique=True))])
        else:
            at = np.repeat(ends[rest] - np.cumsum(sizes[rest]), sizes[rest]) + np.arange(sizes[rest].sum())
            values = flat[at]
            found = sets[x][np.minimum(np.searchsorted(sets[x], values), sizes[x] - 1)] == values
            both = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
        for y in rest[100 * both >= percent * (sizes[x] + sizes[rest] - both)]:
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, part, ids)
    linked = np.bincount(part, minlength=len(ids))[part] > 1
    return ids[linked], smallest[part][linked]


def _compare(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, sketches = None, [], [], []

        def close() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                a, b = link_group(np.array(ids), sets, np.stack(sketches), percent)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in slices(batches, "text"):
            keys = zip(*(batch.column(name).to_pylist() for name in ("leader", "i", "j")))
            bands = np.asarray(batch.column("bands").flatten()).reshape(-1, BANDS)
            for key, doc, bits, shingles in zip(keys, batch.column("doc_id").to_pylist(), bands, shingle_sets(batch.column("text"), width)):
                if key != group:
                    yield from close()
                    group, ids, sets, sketches = key, [], [], []
                if len(shingles):
                    ids.append(doc)
                    sets.append(shingles)
                    sketches.append(bits.copy().view(np.uint16))
        yield from close()

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Class of near-duplicates of every document.

    Two documents are linked if ``100 * |intersection| >= percent * |union|`` of their sets of
    ``width``-word shingles (words split at ASCII white space, A-Z lower-cased).  A document with
    fewer words is one shingle.

    Args:
        docs: ``doc_id`` (integer) and ``text``; other columns are ignored.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by
        links, itself included) and ``kept`` (whether it is that id).  Null, empty and blank texts
        have no shingles and link with nothing.  Rows that repeat a doc_id count as one document with
        several texts.  A row without doc_id links with nothing, has a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(_sketch(width), "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>")
    sketches = materialize(found, "sketches")

    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "k1", "k2"]
    sets = materialize(usable.groupBy(same).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id")), "sets")
    copies = usable.join(sets.select(*same, F.col("doc_id").alias("b")), same).select(F.col("doc_id").alias("a"), "b")

    keys = sets.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    order: Column = F.struct(F.xxhash64("doc_id").alias("h"), F.col("doc_id").alias("id"))
    shared = keys.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.min(order)["id"].alias("leader")).where("n > 1")
    meets = materialize(keys.join(shared, ["band", "key"]).select("leader", "doc_id", "n_shingles").distinct(), "meets")
    tiles = F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    groups = meets.groupBy("leader").agg(tiles.alias("tiles"))
    tile, other = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("tiles")).cast("int"), F.col("other")
    placed = meets.join(groups, "leader").select("leader", "doc_id", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    placed = placed.select("leader", "doc_id", F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"))
    placed = placed.join(sets.select("doc_id", "bands"), "doc_id")
    rows = docs.join(placed, "doc_id").repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
    links = rows.mapInArrow(_compare(width, percent), "a long, b long")

    components = connected_components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return sketches.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each class of near-duplicate texts, the one with the smallest id.

    Texts are compared as in :func:`near_duplicates`, but every text stands for itself: different texts under
    one doc_id all stay.  Of near-duplicates under the smallest id, the smallest text stays.  Rows
    that repeat both doc_id and text become one.  Rows without doc_id all stay.
    """
    id_, key = F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null")
    classes = near_duplicates(known.select(key.alias("doc_id"), "text"), width, percent)
    classes = classes.select(F.col("doc_id").alias("__key"), F.col("component_id").alias("__class")).distinct()
    members = materialize(known.select(key.alias("__key"), id_.alias("__id")).distinct().join(classes, "__key"), "members")
    kept = members.join(members.groupBy("__class").agg(F.min("__id").alias("__id")), ["__class", "__id"])
    row, text = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct("text").alias("text")
    found = known.select(key.alias("__key"), id_.alias("__id"), row, text).join(kept, ["__key", "__id"])
    single = found.groupBy("__class").agg(F.min_by("row", "text").alias("row")).select("row.*")
    return single.union(docs.where("doc_id is null"))
