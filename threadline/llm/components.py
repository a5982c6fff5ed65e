"""Connected components of an edge table, by repeated contraction.

Each round maps every node to the neighbour (or itself) that comes first in a
fixed pseudo-random order, moves the edges to those nodes and drops the ones
that closed.  A constant share of the nodes goes each round, so long chains and
stars alike need few rounds.  Every round is written to the shared work folder;
only the number of edges left reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.sources.workspace import materialize, materialize_observed


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of undirected ``edges`` (long columns ``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node that it reaches.
    Nodes without an edge to another node don't appear; edges with a null end are ignored.
    """
    first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))["id"]
    edges, seen = materialize_observed(edges.where("a != b").select("a", "b").distinct(), "edges", n=F.count(F.lit(1)))
    nodes = None
    while nodes is None or seen["n"]:
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        target = materialize(both.groupBy("a").agg(first.alias("to")), "contraction")
        ends = [target.select(F.col("a").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        if nodes is None:
            nodes = target.select(F.col("a").alias("node"), F.col("to").alias("at"))
        else:
            moved = target.select(F.col("a").alias("at"), "to")
            nodes = nodes.join(moved, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        edges = edges.join(ends[0], "a").join(ends[1], "b").where("a_to != b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        edges, seen = materialize_observed(edges.distinct(), "edges", n=F.count(F.lit(1)))
    nodes = materialize(nodes, "nodes")
    names = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(names, "at").select("node", "component")
