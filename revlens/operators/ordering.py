"""Row numbering without sending a whole group to one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` makes Spark gather every
row of a group into one task. When a group can hold a large share of the
table (one year of reviews, or the whole table when there is no group),
that task becomes the bottleneck. The functions here number rows the way a
distributed sort does: range-partition on ``(g, o)``, sort each partition,
count rows per partition and group, and add the counts of earlier
partitions. Every step is a normal Spark stage whose tasks see one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, keys: Sequence[Column], n: int | None) -> DataFrame:
    """Range-partitioned, sorted copy of ``df`` with fixed positions.

    ``_part`` is the range partition and ``_pos`` a position that grows in
    sort order. The result is checkpointed, so positions and range bounds
    are computed once even if an executor is lost later.
    """
    ranged = (
        df.repartitionByRange(_partitions(df, n), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    return ranged.withColumn("_part", F.shiftright("_pos", _LOCAL_BITS))


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in the given order.

    Equal to ``row_number()`` over the same window, also on ties (which
    then get an arbitrary but fixed order). Group columns must not be NULL.
    """
    keys = [F.col(g) for g in group_cols] + list(order)
    ranged = _ranged(df, keys, num_partitions)
    # One row per (range partition, group): at most partitions + groups rows.
    blocks = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = ranged.join(blocks.drop("_n"), ["_part", *group_cols])
    rn = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return numbered.withColumn(name, rn.cast("int")).drop("_part", "_pos", "_first", "_before")


def first_rows(
    df: DataFrame, order: Sequence[Column], k=None, num_partitions: int | None = None
) -> DataFrame:
    """The first ``k`` rows of ``df`` in the given order, as a distributed filter.

    ``k`` is a number, or a function of the total row count (so no separate
    count pass is needed). Only one row per range partition reaches the
    driver (the partition's row count); the cut is then a filter on
    partition and position.
    """
    ranged = _ranged(df, list(order), num_partitions)
    blocks = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
        .orderBy("_part")
        .collect()
    )
    if callable(k):
        k = k(sum(b["n"] for b in blocks))
    keep = F.lit(True)
    seen = 0
    for b in blocks:
        if seen + b["n"] >= k:
            # Partitions before this one are kept whole; this one is cut.
            cut = b["first"] + (k - seen)
            keep = (F.col("_part") < b["_part"]) | (
                (F.col("_part") == b["_part"]) & (F.col("_pos") < cut)
            )
            break
        seen += b["n"]
    if k <= 0:
        keep = F.lit(False)
    return ranged.where(keep).drop("_part", "_pos")
