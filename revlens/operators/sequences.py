"""Orders in which many users come to like products.

Sequences grow by one product at a time, as in PrefixSpan (Pei et al., "Mining sequential
patterns by pattern-growth", 2004). For every user and frequent sequence only the earliest
time at which the user has completed it is kept: whatever can follow any of the user's
ways through the sequence can follow the earliest one. A step joins these times with the
user's later likes. Sequences that cannot be frequent, as leaving out their first product
gives one that is not, are dropped before users are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.itemsets import min_support_for
from revlens.session import cut_lineage


def frequent_like_sequences(
    current: DataFrame, share: float = 0.0005, max_size: int = 4, min_score: int = 4
) -> DataFrame:
    """``(products, n_products, n_users)``: sequences of 2 to ``max_size`` products that many users follow.

    Takes one row per review. A user follows a sequence with likes of its products at
    strictly rising times; likes without a time or user don't count. A sequence may name a
    product again. It is frequent from ``share`` of all users with a like, and two, on.
    """
    liked = current.where((F.col("score") >= min_score) & F.col("time_s").isNotNull())
    liked = liked.select("user_id", "product_id", "time_s").dropna().distinct()
    liked = cut_lineage(liked, "timed-likes")
    least = min_support_for(liked.select("user_id").distinct().count(), share)
    ends = liked.groupBy("user_id", F.array("product_id").alias("products")).agg(F.min("time_s").alias("end"))
    sequences, ends = _frequent(ends, least)
    liked = cut_lineage(liked.join(sequences.select(F.get("products", 0).alias("product_id")), "product_id", "left_semi"), "timed-likes")
    found = None
    for size in range(2, max_size + 1):
        longer = ends.join(liked, "user_id").where("time_s > end")
        longer = longer.select("user_id", F.concat("products", F.array("product_id")).alias("products"), "time_s")
        if size > 2:
            tail = F.slice("products", 2, size - 1).alias("_tail")
            longer = longer.select("*", tail).join(sequences.select(F.col("products").alias("_tail")), "_tail", "left_semi")
        sequences, ends = _frequent(longer.groupBy("user_id", "products").agg(F.min("time_s").alias("end")), least)
        found = sequences if found is None else found.unionByName(sequences)
    return found.select("products", F.size("products").cast("int").alias("n_products"), "n_users")


def _frequent(ends: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Sequences with at least ``least`` users, and the rows of their users."""
    ends = cut_lineage(ends, "sequence-ends")
    counts = ends.groupBy("products").agg(F.count(F.lit(1)).alias("n_users"))
    sequences = cut_lineage(counts.where(F.col("n_users") >= least), "sequences")
    return sequences, ends.join(sequences.select("products"), "products", "left_semi")
