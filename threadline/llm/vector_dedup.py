"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors have a cosine of at least ``c`` exactly if their squared distance
is at most ``2 - 2c``.  A fixed rotation spreads every vector evenly, and its
dimensions are split into blocks.  If a pair is that close, then in at least one
block its squared distance is within the block's share of the budget.  So pairs
are candidates if any block passes, and candidates are verified in full.

The same rule prunes the join: vectors lie in cells around pivots, and two cells
meet only if, in some block, their balls come within the block's range.  Cells
are cut into tiles of bounded size.  A task holds one tile and streams its
partners past it; it returns sums and one link per vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.components import connected_components
from threadline.llm.vectors import finite, matrix
from threadline.sources.workspace import materialize, materialize_observed

BLOCKS = 4
#: Vectors that a task holds, and vectors compared with them together.
TILE, CHUNK = 8192, 1024


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps very large and small ones in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def block_distances(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each block of dimensions: its share of the budget, and the squared distances of all pairs."""
    for own in np.array_split(np.arange(a.shape[1]), min(BLOCKS, a.shape[1])):
        x, y = a[:, own], b[:, own]
        yield len(own) / a.shape[1], (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None, :] - 2 * (x @ y.T)


def parts(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _blocks(size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(size), min(BLOCKS, size))


def _cells(pivots: dict[int, tuple[int, np.ndarray]]):
    """Nearest pivot of each vector among those of its length, and its distance from it in each block.

    ``pivots`` has for each length the number of its first pivot, and the pivots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("x")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows, (first, own) = batch.filter(pa.array(sizes == size)), pivots[size]
                turned = unit(matrix(rows.column("x"))) @ rotation(size)
                cell = (turned @ own.T).argmax(axis=1)
                away = (turned - own[cell]) ** 2
                away = np.sqrt(np.stack([away[:, block].sum(axis=1) for block in _blocks(size)], axis=1))
                lists = pa.ListArray.from_arrays(np.arange(0, away.size + 1, away.shape[1], dtype=np.int32), away.ravel())
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("x"), rows.column("copies"), pa.array(cell + first), lists], ["vec_id", "x", "copies", "cell", "away"])

    return run


def _meetings(pivots: dict[int, tuple[int, np.ndarray]], cells: np.ndarray, reach: np.ndarray, least: float):
    """For each tile the tiles that it is compared with: itself as home, and those it visits as guest.

    ``cells`` has the cell of each tile and ``reach`` how far that cell reaches in each block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.column("tile").to_pylist():
                size, (first, own) = next(x for x in pivots.items() if x[1][0] <= cells[t] < x[1][0] + len(x[1][1]))
                alike = np.flatnonzero((cells >= first) & (cells < first + len(own)))
                meets = np.zeros(len(alike), bool)
                for b, (share, distance) in enumerate(block_distances(own[cells[t] - first][None], own[cells[alike] - first])):
                    meets |= np.sqrt(np.maximum(distance[0], 0)) - reach[t, b] - reach[alike, b] <= np.sqrt((2 - 2 * least) * share) + 1e-6
                # Of two tiles, the one that comes up to half a turn later visits the other, so that tasks get alike.
                ahead = (alike - t) % len(cells)
                visits = alike[meets & (ahead > 0) & ((2 * ahead < len(cells)) | ((2 * ahead == len(cells)) & (alike > t)))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(visits) + 1, t)), pa.array(np.append(t, visits)), pa.array(np.append(0, np.ones(len(visits), np.int64)))], ["tile", "home", "guest"])

    return run


def _link(least: float):
    budget = 2 - 2 * least

    def compare(home: tuple, guest: tuple, same: bool, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (_, x, tx, wx), (_, y, ty, wy) = home, guest
        close = np.zeros((len(x), len(y)), bool)
        for share, distance in block_distances(tx, ty):
            close |= distance <= budget * share + 1e-5
        a, b = np.nonzero(close)
        linked = np.concatenate([np.empty(0, bool), *(np.einsum("ij,ij->i", x[a[i : i + 65536]], y[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536))])
        a, b = a[linked], b[linked]
        sums += np.bincount(a, wy[b], len(x)).astype(np.int64)
        return a, b, np.zeros(len(y), np.int64) if same else np.bincount(b, wx[a], len(y)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, home, sums = None, [], None, None

        def out(ids: np.ndarray, links: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
            some = links > 0
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(to[some])], ["vec_id", "links", "to"])

        def ready() -> Iterator[pa.RecordBatch]:
            """The tile is complete: compare it with itself."""
            nonlocal home, sums
            home = tuple(np.concatenate(x) for x in zip(*held))
            sums = -home[3]  # each vector finds itself and its copies
            a, b = [], []
            for at in range(0, len(home[0]), CHUNK):
                own = compare(home, tuple(x[at : at + CHUNK] for x in home), True, sums)
                a.append(own[0])
                b.append(own[1] + at)
            label = parts(np.concatenate(a), np.concatenate(b), len(home[0]))
            yield out(home[0], sums, home[0][label])
            sums = np.zeros_like(sums)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("home", "guest")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(keys)]):
                rows = batch.slice(at, end - at)
                x = unit(matrix(rows.column("x")))
                part = rows.column("vec_id").to_numpy(), x, (x @ rotation(x.shape[1])).astype(np.float32), rows.column("copies").to_numpy()
                if keys[at, 0] != tile:
                    if held and home is None:
                        yield from ready()
                    tile, held, home = keys[at, 0], [], None
                if not keys[at, 1]:
                    held.append(part)
                    continue
                if held and home is None:
                    yield from ready()
                for a0 in range(0, len(x) if held else 0, CHUNK):
                    guest = tuple(v[a0 : a0 + CHUNK] for v in part)
                    sums[:] = 0
                    a, b, links = compare(home, guest, False, sums)
                    if len(a):
                        n = len(home[0])
                        ids = np.concatenate([home[0], guest[0]])
                        yield out(ids, np.concatenate([sums, links]), ids[parts(a, b + n, len(ids))])
        if held and home is None:
            yield from ready()

    return run


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links and connected component of every vector, by cosine.

    Args:
        vectors: ``vec_id`` (long) and ``embedding`` (array of numbers).  Only vectors of equal length link.
        least: smallest cosine of a link, compared in double precision.

    Returns:
        One row per input row: ``vec_id``, ``n_links`` (other rows linked directly, equal vectors
        included), ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether it is
        that id).  Vectors that are null, empty or zero or hold null or non-finite components have no
        links, and neither have rows without id, which are kept with a null component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("x"))
    usable = rows.where(F.col("vec_id").isNotNull() & finite(F.col("x"))).where(F.exists("x", lambda x: x != 0))
    classes = usable.groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    classes, seen = materialize_observed(classes, "classes", n=F.count(F.lit(1)))
    alone = ["vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if not seen["n"]:
        return rows.select(*alone)
    pivots, first = {}, 0
    for size, n in sorted(classes.groupBy(F.size("x")).count().collect()):
        some = classes.where(F.size("x") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-n // TILE)).select("x")
        pivots[size] = first, unit(matrix(some.toArrow().column("x"))) @ rotation(size)
        first += len(pivots[size][1])
    kind = dict(rows.dtypes)["x"]
    placed = materialize(classes.mapInArrow(_cells(pivots), f"vec_id long, x {kind}, copies long, cell long, away array<double>"), "cells")

    # One row per cell: how many tiles it needs and how far it reaches in each block.
    reaches = [F.coalesce(F.max(F.get("away", F.lit(b))), F.lit(0.0)).alias(f"r{b}") for b in range(BLOCKS)]
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *reaches).collect()
    tiles = [(c, part, -(-c["n"] // TILE)) for c in cells for part in range(-(-c["n"] // TILE))]
    reach = np.array([[c[f"r{b}"] for b in range(BLOCKS)] for c, _, _ in tiles])
    spark = vectors.sparkSession
    table = spark.createDataFrame([(t, c["cell"], part, parts) for t, (c, part, parts) in enumerate(tiles)], "tile long, cell long, part long, parts long")
    meetings = table.select("tile").repartition(min(len(tiles), 1000)).mapInArrow(
        _meetings(pivots, np.array([c["cell"] for c, _, _ in tiles]), reach, least), "tile long, home long, guest long"
    )
    homes = meetings.groupBy("tile").agg(F.collect_list(F.struct("home", "guest")).alias("homes"))
    routes = materialize(table.join(homes, "tile").drop("tile"), "routes")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    sent = placed.join(routes, "cell").where(part == F.col("part")).select(F.explode("homes").alias("to"), "vec_id", "x", "copies")
    sent = sent.select("to.home", "to.guest", "vec_id", "x", "copies").repartition(len(tiles), "home").sortWithinPartitions("home", "guest")
    links = materialize(sent.mapInArrow(_link(least), "vec_id long, links long, to long"), "links")

    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    known = known.select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    linked = usable.join(known, "x").select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("component") == F.col("vec_id")).alias("kept"))
    good = F.coalesce(F.col("vec_id").isNotNull() & finite(F.col("x")) & F.exists("x", lambda x: x != 0), F.lit(False))
    return linked.union(rows.where(~good).select(*alone))
