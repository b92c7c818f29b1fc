"""Sets of two to four products that many users all liked.

A basket is the set of products one user liked. The support of a product set is
the number of baskets holding all of it. Sets are found level by level, on narrow
rows only: no step builds a list of a product's users.

* Pairs: a set with support ``s`` is held by at least one user outside any fixed
  group of fewer than ``s`` users. So the users with most likes, fewer than ``s`` of
  them, propose no pairs, and what the others propose must reach ``s`` together with
  the left-out users who could add to it.
* Triples and quadruples: candidates join frequent sets that differ in their last
  product (Agrawal and Srikant, "Fast algorithms for mining association rules", 1994).
* A candidate's users are those of its rarer part who also hold the other part, so
  checking it costs as many rows as the rarer part has users.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import affinity, overlaps
from revlens.session import cut_lineage

# Likes of one user that are paired under one key.
CELL = 1000


def min_support_for(n_baskets: int, share: float = 0.0005, floor: int = 2) -> int:
    """``max(floor, ceil(share * n_baskets))``, computed without float drift."""
    scaled = math.ceil(round(share * n_baskets, 9))
    return max(floor, scaled)


def frequent_sets(reviews: DataFrame, share: float = 0.0005, max_size: int = 4) -> DataFrame:
    """``(products, n_products, support)`` for frequent sets of 2 to ``max_size`` products."""
    likes = cut_lineage(affinity.likes(reviews), "likes")
    min_support = min_support_for(likes.select("user_id").distinct().count(), share)
    sets, held = frequent_pairs(likes, min_support)
    result = sets
    for _ in range(3, max_size + 1):
        sets, held = _supported(_extended(sets), held, min_support)
        result = result.unionByName(sets)
    return result.select(
        F.col("items").alias("products"), F.size("items").cast("int").alias("n_products"), "support"
    )


def frequent_pairs(likes: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of products with at least ``min_support`` common users, and who holds them.

    Takes distinct ``(user_id, product_id)``; returns ``(items, support)`` and
    ``(items, user_id)``, both staged, with each pair in code-point order.
    """
    n_users = likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support)
    kept = cut_lineage(likes.join(n_users, "product_id"), "common-likes")
    per_user = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_likes"))
    most = _most_likes(per_user, min_support)
    tagged = kept.join(per_user, "user_id").withColumn("busy", F.col("n_likes") > most)
    n_busy = tagged.groupBy("product_id").agg(F.count_if("busy").alias("n_busy"))
    quiet = tagged.where(~F.col("busy")).join(n_busy, "product_id")
    pairs = pairs_of_users(quiet, ("product_id", "n", "n_busy"))
    proposed = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("n_quiet"))
    proposed = proposed.where(F.col("n_quiet") + F.least("n_busy1", "n_busy2") >= min_support)
    first, second = F.array("product_id1"), F.array("product_id2")
    rarer = F.col("n1") <= F.col("n2")
    candidates = proposed.select(
        F.array("product_id1", "product_id2").alias("items"),
        F.when(rarer, first).otherwise(second).alias("few"),
        F.when(rarer, second).otherwise(first).alias("many"),
    )
    return _supported(candidates, kept.select(F.array("product_id").alias("items"), "user_id"), min_support)


def pairs_of_users(rows: DataFrame, columns: tuple[str, ...], cell: int = CELL) -> DataFrame:
    """``columns`` of both products, once for each user and pair of products that the user likes.

    The likes of a user with more than ``cell`` are dealt by product over the rows and
    columns of a grid, so no join key has more than about ``cell`` squared pairs.
    """
    cells = F.ceil(F.col("n_likes") / F.lit(cell)).cast("int")
    own = F.pmod(F.xxhash64("product_id"), cells.cast("bigint")).cast("int")
    every = F.explode(F.sequence(F.lit(0), cells - 1))
    one, other = (
        rows.select("user_id", *(F.col(c).alias(c + k) for c in columns), own.alias(at), every.alias(across))
        for k, at, across in (("1", "_row", "_column"), ("2", "_column", "_row"))
    )
    pairs = one.join(other, ["user_id", "_row", "_column"]).where(F.col("product_id1") < F.col("product_id2"))
    return pairs.select(*(c + k for k in "12" for c in columns))


def _most_likes(per_user: DataFrame, min_support: int) -> int:
    """The smallest number of likes that fewer than ``min_support`` users exceed."""
    by_likes = per_user.groupBy("n_likes").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct number of likes, which stays small.
    above = F.sum("n").over(Window.orderBy(F.desc("n_likes")))
    first = by_likes.withColumn("above", above).where(F.col("above") >= min_support)
    return first.agg(F.max("n_likes")).first()[0] or 0


def _supported(candidates: DataFrame, held: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """The candidates ``(items, few, many)`` with enough users, and the users of each.

    ``held`` has the users of the sets ``few`` and ``many`` that make up a candidate.
    """
    found = candidates.join(held.withColumnRenamed("items", "few"), "few")
    found = found.join(held.withColumnRenamed("items", "many"), ["many", "user_id"], "left_semi")
    found = cut_lineage(found.select("items", "user_id"), "set-users")
    support = found.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
    sets = cut_lineage(support.where(F.col("support") >= min_support), "frequent-sets")
    return sets, found.join(sets.select("items"), "items", "left_semi")


def _extended(sets: DataFrame) -> DataFrame:
    """Candidates with one product more, from sets that differ only in their last one."""
    head, last = F.slice("items", 1, F.size("items") - 1), F.element_at("items", -1)
    one, other = (
        sets.select(head.alias("head"), last.alias("last" + k), F.col("items").alias("items" + k), F.col("support").alias("n" + k))
        for k in "12"
    )
    rarer = F.col("n1") <= F.col("n2")
    return one.join(other, "head").where(F.col("last1") < F.col("last2")).select(
        F.concat("items1", F.array("last2")).alias("items"),
        F.when(rarer, F.col("items1")).otherwise(F.col("items2")).alias("few"),
        F.when(rarer, F.col("items2")).otherwise(F.col("items1")).alias("many"),
    )


def similar_products(reviews: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """``(product_id, similar_id, n_shared, similarity, similarity_rank)``: most alike products by their users.

    Similarity is the Jaccard index of the sets of users who like either product;
    pairs with fewer than ``min_shared`` common users don't count. Ties go to the
    larger id.
    """
    likers = affinity.likes(reviews).groupBy(F.col("product_id").alias("id")).agg(F.sort_array(F.collect_list("user_id")).alias("items"))
    likers = cut_lineage(likers.where(F.size("items") >= min_shared), "likers")
    pairs = overlaps.overlapping_sets(likers, min_shared, listed=False)
    # Each product of a pair ranks the other.
    both = pairs.select("n1", "n2", "n_shared", F.explode(F.array(F.struct("id1", "id2"), F.struct(F.col("id2").alias("id1"), F.col("id1").alias("id2")))).alias("p"))
    similarity = F.col("n_shared") / (F.col("n1") + F.col("n2") - F.col("n_shared"))
    both = both.select(F.col("p.id1").alias("product_id"), F.col("p.id2").alias("similar_id"), "n_shared", similarity.alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("similar_id"))
    ranked = both.withColumn("similarity_rank", F.row_number().over(best))
    return ranked.where(F.col("similarity_rank") <= k).select(
        "product_id", "similar_id", "n_shared", "similarity", "similarity_rank"
    )
