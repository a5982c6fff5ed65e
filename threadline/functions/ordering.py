"""Global positions without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition key pulls every row into
one task.  ``global_positions`` instead range-partitions and sorts the data,
writes that once to the shared work folder (so both passes below see the same
rows and ids even if executors are lost), counts rows per partition, and adds
each partition's offset to the row index inside the partition.  Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.sources.workspace import materialize

_PID = "__pid"
_MID = "__mid"


def global_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "pos",
    base: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 0-based (plus ``base``) position of each row in the total ``order``.

    ``order`` must be a total order (ties broken by a unique key), otherwise the
    positions of tied rows are arbitrary.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(max(1, parts), *order).sortWithinPartitions(*order)
    stable = materialize(
        sorted_df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()),
        "positions",
    )
    counts = stable.groupBy(_PID).count().collect()
    offsets: dict[int, int] = {}
    running = base
    for row in sorted(counts, key=lambda r: r[_PID]):
        offsets[row[_PID]] = running
        running += row["count"]
    if offsets:
        items = []
        for pid, off in offsets.items():
            items += [F.lit(pid), F.lit(off)]
        offset = F.create_map(*items)[F.col(_PID)]
    else:
        offset = F.lit(base).cast("long")
    # monotonically_increasing_id = (partition index << 33) + row index in the partition.
    row_in_part = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return stable.withColumn(name, (offset + row_in_part).cast("long")).drop(_PID, _MID)


def positions_within(
    df: DataFrame,
    group: str,
    order: list[Column],
    name: str = "pos",
) -> DataFrame:
    """0-based position of each row inside its ``group`` under a total ``order``.

    Works for groups of any size: global positions over (group, order) minus the
    first position of the group, taken from a per-group minimum (one row per group).
    """
    ranked = global_positions(df, [F.col(group)] + order, name="__gpos")
    firsts = ranked.groupBy(group).agg(F.min("__gpos").alias("__first"))
    return (
        ranked.join(firsts, on=group, how="inner")
        .withColumn(name, F.col("__gpos") - F.col("__first"))
        .drop("__gpos", "__first")
    )
