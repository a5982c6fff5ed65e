"""Show how filters interact: what each removes in every order in which they can be applied.

A document only matters by the set of filters that it fails.  So documents are
counted by that set first, a few cells per part of the corpus.  Each cell is then
folded over the array of all orders with higher-order functions: one weighted
struct per order and step.  The structs of a part's cells are added element by
element.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.sources.workspace import materialize

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _steps(cell: Column, orders: Column, filters: int) -> Column:
    """The structs of all orders and steps for the documents of one cell."""
    zero = F.lit(0).cast("long")
    # Of the orders, an equal share has each of the failed filters first.
    share = F.coalesce((cell["n"] * factorial(filters) / F.nullif(F.bit_count(cell["fails"]), F.lit(0))).cast("long"), zero)
    some = lambda condition, n: F.when(condition, n).otherwise(zero)

    def step(before: Column, own: Column) -> Column:
        """``before`` holds the filters already applied."""
        fails, gone = cell["fails"].bitwiseAND(own) != 0, cell["fails"].bitwiseAND(before) != 0
        removed = fails & ~gone
        values = [
            some(~fails & ~gone, cell["n"]), some(removed, cell["n"]), some(fails & gone, cell["n"]), some(cell["fails"] == own, cell["n"]),
            some(removed, cell["good"]), some(removed, cell["toxic"]), some(fails, share),
        ]
        return F.struct(*[v.alias(name) for name, v in zip(COUNTS, values)])

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(0).alias("before"), F.slice(F.transform(order, lambda f: step(f, f)), 1, 0).alias("steps"))
        add = lambda a, f: F.struct(a["before"].bitwiseOR(f).alias("before"), F.concat(a["steps"], F.array(step(a["before"], f))).alias("steps"))
        return F.aggregate(order, start, add, lambda a: a["steps"])

    return F.flatten(F.transform(orders, fold))


def audit_filters(flags: DataFrame, filters: str) -> DataFrame:
    """Report every order of the filters, step by step.

    Args:
        flags: ``part``, ``good`` and ``toxic`` (booleans), and for each letter of ``filters`` a boolean
            column that says whether the document fails it.  Nulls count as false, a null part as empty.
        filters: one letter per filter, at most six; the report has ``n! * n`` rows per part.

    Returns:
        One row per ``part``, ``filter_order`` and ``step`` (from 1), with document counts of the part:
        ``kept`` after this step, ``removed`` by it, ``redundant`` (fail it, but went earlier),
        ``unique_fails`` (fail nothing else), ``good_lost`` and ``toxic_lost`` among the removed, and
        ``shapley``: what the step's filter removes, added up over all orders.  An empty table gives no rows.
    """
    yes = lambda name: F.coalesce(F.col(name), F.lit(False))
    fails = F.lit(0)
    for k, name in enumerate(filters):
        fails = fails + F.when(yes(name), 1 << k).otherwise(0)
    cells = flags.groupBy(F.coalesce("part", F.lit("")).alias("part"), fails.alias("fails"))
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.count_if(yes("good")).alias("good"), F.count_if(yes("toxic")).alias("toxic"))

    names = ["".join(x) for x in permutations(filters)]
    orders = F.lit([[1 << filters.index(f) for f in order] for order in names])
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    zero = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]), len(names) * len(filters))
    both = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])
    total = F.aggregate("cells", zero, lambda a, cell: F.zip_with(a, _steps(cell, orders, len(filters)), both))
    rows = parts.select("part", F.posexplode(total).alias("at", "x"))
    order = F.element_at(F.lit(names), (F.floor(F.col("at") / len(filters)) + 1).cast("int"))
    return rows.select("part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).cast("int").alias("step"), "x.*")


def repeats_earlier(docs: DataFrame, text_key: str, name: str) -> DataFrame:
    """Add a boolean ``name``: whether a smaller ``doc_id`` has the same ``text_key``; false for rows without id.

    The join takes in the id, so a text with very many copies spreads over all tasks.
    """
    first = docs.groupBy(F.col(text_key).alias("_key")).agg(F.min("doc_id").alias("_first"))
    joined = docs.join(first, (F.col(text_key) == F.col("_key")) & (F.col("doc_id") == F.col("_first")), "left")
    return joined.withColumn(name, F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_key", "_first")


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five common filters on whole texts, by source.

    A document fails ``A`` with under 50 words, ``B`` if fewer than 65 % of its words are distinct, ``C``
    if over 5 % of its characters are capitals A-Z, ``D`` if it holds any of ``#$%&*|``, and ``E`` if its
    text is that of a smaller ``doc_id``, in whatever source and removed or not.

    Args:
        docs: ``doc_id``, ``source`` and ``text``; other columns are ignored.  Null texts are empty.
            Repeated rows count each; those of the smallest id don't repeat each other.
        labels: ``doc_id``, ``quality`` and ``toxic`` of some documents; 1 in any row of a document counts.

    Returns:
        See :func:`audit_filters`.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    size = F.size("words")
    rows = rows.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), (size < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * size).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("C"), F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    rows = repeats_earlier(materialize(rows, "filters"), "text_key", "E")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(rows.join(known, "doc_id", "left"), "ABCDE")
