"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into ``BLOCKS`` blocks by a hash of its documents, which
also permutes them.  Its target says how many blocks the mix draws: whole
passes over the source, then further blocks in permuted order.  A binary tree
over the output shards splits these block quotas exactly: at each node the left
half gets as many blocks as the right half, and how many of each source is one
multivariate-hypergeometric draw.  Each shard then takes the next blocks of
each source's permutation, so no two shards draw the same block of a pass.

Everything is built-in expressions.  Per source there are ``BLOCKS`` rows, so
the tables joined to the documents do not grow with the documents; the
documents themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.sources.workspace import materialize

BLOCKS = 128
CELLS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Share ``share`` times all words among sources by repeating ``weights`` in code point order.

    No target exceeds ``most`` times its source; what is above goes to the others by weight.  Filling
    in the order of ``limit / weight`` gives that fixed point at once: the level is right at the first
    source whose limit is above its share of what is left, and highest there.

    Args:
        sizes: ``source`` and ``source_size``, one row per source.
    """
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    out = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - filled) / left
    out = out.withColumn("level", level).withColumn("open", F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
    target = F.least("limit", F.coalesce(F.max("open").over(every), F.lit(float("inf"))) * F.col("weight"))
    return out.select("source", "source_size", target.alias("target"))


def hypergeometric(wanted: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``wanted`` among ``total`` items are among ``drawn`` of them, for a uniform ``chance``."""
    others = total - wanted
    low, high = F.greatest(F.lit(0), drawn - others), F.least(wanted, drawn)

    def weight(k: Column, before: Column) -> Column:
        step = (wanted - k + 1) * (drawn - k + 1) / (k * (others - drawn + k))
        return F.when(k == low, F.lit(1.0)).otherwise(before * step)

    steps = F.sequence(low, high)
    start = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"), F.lit(0).alias("k"))

    def add(a: Column, k: Column) -> Column:
        w = weight(k, a["w"])
        return F.struct(w.alias("w"), (a["sum"] + w).alias("sum"), a["k"])

    whole = F.aggregate(steps, start, add, lambda a: a["sum"])

    def walk(a: Column, k: Column) -> Column:
        w = weight(k, a["w"])
        return F.struct(w.alias("w"), (a["sum"] + w).alias("sum"), F.when(a["sum"] <= a["goal"], k).otherwise(a["k"]).alias("k"), a["goal"].alias("goal"))

    begin = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"), low.alias("k"), (whole * chance).alias("goal"))
    return F.aggregate(steps, begin, walk, lambda a: a["k"])


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split ``quotas`` (one row per source: ``key``, ``quota`` int) among ``2 ** levels`` shards.

    Returns ``key``, ``shard`` and ``quota``; per shard the quotas add up to the same total, give or take one per level.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("key", "quota"))).alias("all")).select(F.lit(0).alias("shard"), "all")
    total = F.aggregate("all", F.lit(0), lambda a, x: a + x["quota"])
    for level in range(levels):
        nodes = nodes.withColumn("total", total)
        state = F.struct(F.col("total").alias("total"), F.floor((F.col("total") + F.pmod("shard", F.lit(2))) / 2).cast("int").alias("drawn"), F.expr("cast(array() as array<int>)").alias("got"))

        def draw(a: Column, x: Column) -> Column:
            chance = F.pmod(F.xxhash64(x["key"], F.col("shard"), F.lit(level), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
            got = hypergeometric(x["quota"], a["total"], a["drawn"], chance)
            return F.struct((a["total"] - x["quota"]).alias("total"), (a["drawn"] - got).alias("drawn"), F.concat(a["got"], F.array(got)).alias("got"))

        nodes = nodes.withColumn("left", F.aggregate("all", state, draw, lambda a: a["got"]))
        half = lambda side: F.zip_with("all", "left", lambda x, got: F.struct(x["key"].alias("key"), (got if side == 0 else x["quota"] - got).alias("quota")))
        children = F.array(*[F.struct((F.col("shard") * 2 + side).alias("shard"), half(side).alias("all")) for side in (0, 1)])
        nodes = nodes.select(F.explode(children).alias("node")).select("node.*")
    return materialize(nodes, "quotas").select("shard", F.explode("all").alias("x")).select("x.key", "shard", "x.quota")


def _prefix(rows: DataFrame, order: list[str]) -> DataFrame:
    """Take rows of each ``key`` in order until their ``size`` adds up to ``gap``; ``got`` is what each one gives."""
    before = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("gap") - F.coalesce(F.sum("size").over(before), F.lit(0))
    return rows.withColumn("left", left).withColumn("got", F.greatest(F.lit(0), F.least("size", "left")))


def mix(docs: DataFrame, shards: int = 64, seed: int = 7, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Say for every document how often and where the mix takes it.

    Args:
        docs: ``doc_id``, ``source`` and ``text``; all columns are kept, in one struct ``doc``.
        shards: output shards, a power of two.
        weights, share, most: see :func:`targets`.

    Returns:
        One row per input row: ``doc``, ``size`` in words (null text: 0), ``source_size``, ``target`` (of
        its source), ``taken`` (words the mix takes, repeats counted) and ``parts``: an array of
        ``shard``, ``words`` and ``place``, a random position within the shard.  Per source at most one
        document, or a set of rows that repeat it, is taken in part.  A null source is a source of its
        own, after all others.  Equal seeds give equal mixes; an empty table gives an empty mix.
    """
    source = F.col("doc.source")
    key = F.concat(F.when(source.isNull(), "-").otherwise("+"), F.coalesce(source, F.lit("")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    keyed = keyed.select("doc", key.alias("key"), word_count(F.col("doc.text")).alias("size"))
    keyed = keyed.withColumn("hash", F.xxhash64("doc.doc_id", "size", F.lit(seed)))
    keyed = keyed.withColumn("block", F.pmod("hash", F.lit(BLOCKS)).cast("int")).withColumn("cell", F.pmod(F.shiftright("hash", 7), F.lit(CELLS)).cast("int"))
    narrow = materialize(keyed.select("key", "size", "hash", "block", "cell", source.alias("source"), F.col("doc.doc_id").alias("doc_id")), "sizes")

    sizes = narrow.groupBy("source").agg(F.first("key").alias("key"), F.sum("size").alias("source_size"))
    plan = targets(sizes.select("source", "source_size"), weights, share, most)
    plan = plan.join(sizes.select("key", F.col("source").alias("name")), F.col("source").eqNullSafe(F.col("name")))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = plan.select("key", "source_size", "target", passes.cast("int").alias("passes"))
    plan = materialize(plan.withColumn("gap", F.floor(F.col("target") - F.col("passes") * F.col("source_size"))), "targets")

    # What the passes leave: whole blocks, then whole cells of the next block, then documents of the next cell.
    blocks = narrow.groupBy("key", "block").agg(F.sum("size").alias("size"))
    blocks = materialize(_prefix(blocks.join(plan, "key"), ["block"]), "blocks")
    cut = blocks.where("got > 0 and got < size").select("key", "block", F.col("left").alias("gap"))
    cells = narrow.join(F.broadcast(cut), ["key", "block"]).groupBy("key", "cell", "gap").agg(F.sum("size").alias("size"))
    cells = materialize(_prefix(cells, ["cell"]), "cells")
    last = cut.select("key", "block").join(cells.where("got > 0 and got < size").select("key", "cell", F.col("left").alias("gap")), "key")
    tail = narrow.join(F.broadcast(last), ["key", "block", "cell"]).groupBy("key", "hash", "doc_id", "gap", F.col("size").alias("words"))
    tail = _prefix(tail.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), ["hash", "doc_id", "words"])
    tail = materialize(tail.select("key", "hash", F.floor(F.col("got") / F.col("rows")).alias("tail")).groupBy("key", "hash").agg(F.max("tail").alias("tail")), "tail")

    # Which shard gets which draw of which block.
    rounds = F.sequence(F.lit(0), F.col("passes") - F.when(F.col("got") > 0, 0).otherwise(1))
    draws = blocks.where("passes > 0 or got > 0").select("key", "block", F.explode(rounds).alias("round"))
    permuted = Window.partitionBy("key").orderBy("round", F.xxhash64("key", "block", "round", F.lit(seed)), "block")
    draws = materialize(draws.withColumn("draw", F.row_number().over(permuted)), "draws")
    quotas = split_quotas(draws.groupBy("key").agg(F.count(F.lit(1)).cast("int").alias("quota")), shards.bit_length() - 1, seed)
    upto = F.sum("quota").over(Window.partitionBy("key").orderBy("shard")).cast("int")
    ranges = quotas.withColumn("upto", upto).where("quota > 0")
    ranges = ranges.select("key", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, F.col("upto"))).alias("draw"))
    homes = draws.join(ranges, ["key", "draw"]).groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("homes"))
    whole = blocks.select("key", "block", "passes", "source_size", "target", (F.col("got") > 0).alias("more"), (F.col("got") == F.col("size")).alias("whole"))
    table = materialize(whole.join(homes, ["key", "block"], "left"), "places")

    # Tables of at most BLOCKS, CELLS and one cell's rows per source; Spark picks the join by their written size.
    cells = cells.select("key", "cell", (F.col("got") == F.col("size")).alias("cell_whole"), (F.col("got") > 0).alias("cell_more"))
    out = keyed.join(table, ["key", "block"], "left").join(cells, ["key", "cell"], "left").join(tail, ["key", "hash"], "left")
    extra = (
        F.when(~F.col("more"), F.lit(0)).when(F.col("whole"), F.col("size")).when(~F.coalesce("cell_more", F.lit(False)), F.lit(0))
        .when(F.col("cell_whole"), F.col("size")).otherwise(F.coalesce("tail", F.lit(0)))
    )
    out = out.withColumn("extra", F.least(extra.cast("long"), "size"))
    words = lambda x: F.when(x["round"] < F.col("passes"), F.col("size")).otherwise(F.col("extra"))
    parts = F.transform(F.coalesce("homes", F.expr("cast(array() as array<struct<round:int,shard:int>>)")), lambda x: F.struct(x["shard"].alias("shard"), words(x).alias("words"), F.xxhash64("hash", x["round"]).alias("place")))
    taken = F.col("passes") * F.col("size") + F.col("extra")
    return out.select("doc", "size", "source_size", "target", taken.cast("long").alias("taken"), F.filter(parts, lambda x: x["words"] > 0).alias("parts"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per time that a document is taken, with its columns in ``doc``, and ``shard`` and ``place``.

    Ordering each shard by ``place`` shuffles it.  A document taken in part keeps its first words,
    joined by spaces.  Other columns are repeated as they are.  Documents without words carry nothing
    for the mix and are left out.
    """
    mixed = mix(docs, **options).select("doc", "size", F.explode("parts").alias("part"))
    start = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), 0), 1, F.col("part.words").cast("int")), " ")
    text = F.when(F.col("part.words") < F.col("size"), start).otherwise(F.col("doc.text"))
    columns = [text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return mixed.select(F.struct(*columns).alias("doc"), "part.shard", "part.place")
