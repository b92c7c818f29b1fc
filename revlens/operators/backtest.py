"""How often simple recommendations find the product that a user came to like last.

Each user's latest liked product is hidden. Two lists then recommend products that the
user does not know: the most popular ones, and those most often liked together with a
product the user knows. A learned recommender should place the hidden product better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.itemsets import pairs_of_users
from revlens.session import cut_lineage


def hide_last_likes(reviews: DataFrame, min_score: int = 4) -> tuple[DataFrame, DataFrame]:
    """What users know, ``(user_id, product_id, n_likes)``, and what is hidden, ``(user_id, held_out, n_known)``.

    A user's products are ordered by their first like, by ``time_s`` and then ``review_id``.
    The last one is hidden if there are others. ``n_likes`` is the number of products the
    user still knows. Likes without a time, user or product don't count.
    """
    likes = reviews.where(F.col("score") >= min_score).dropna(subset=["user_id", "product_id", "time_s"])
    first = likes.groupBy("user_id", "product_id").agg(F.min(F.struct("time_s", "review_id")).alias("first"))
    last = first.groupBy("user_id").agg(
        F.max_by("product_id", "first").alias("held_out"), (F.count(F.lit(1)) - 1).alias("n_known")
    )
    last = cut_lineage(last, "last-likes")
    known = first.join(last, "user_id").where((F.col("n_known") == 0) | (F.col("product_id") != F.col("held_out")))
    known = known.select("user_id", "product_id", F.greatest("n_known", F.lit(1)).alias("n_likes"))
    return cut_lineage(known, "known"), last.where(F.col("n_known") > 0)


def popular_ranks(known: DataFrame, hidden: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, popular_rank)`` of the hidden products among the ``k`` most popular ones that the user doesn't know.

    At most ``n_known`` products of the overall order are skipped for a user, so the
    order is only needed that far beyond ``k``.
    """
    depth = k + (hidden.agg(F.max("n_known")).first()[0] or 0)
    users = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_users"))
    order = [F.desc("n_users"), F.desc("product_id")]
    # One window over as many products as the busiest user knows, and k.
    top = users.orderBy(*order).limit(depth).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    top = cut_lineage(top.select("product_id", "place"), "popular")
    at = hidden.join(top.withColumnRenamed("product_id", "held_out"), "held_out").select("user_id", F.col("place").alias("own"))
    ahead = known.join(top, "product_id").join(at, "user_id").where(F.col("place") < F.col("own"))
    skipped = ahead.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    rank = (F.col("own") - F.coalesce("n", F.lit(0))).cast("int").alias("popular_rank")
    return at.join(skipped, "user_id", "left").select("user_id", rank).where(F.col("popular_rank") <= k)


def co_liked_ranks(known: DataFrame, hidden: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, co_liked_rank)`` of the hidden products among the ``k`` most often known together with one the user knows.

    A product's value for a user is the largest number of users who know both it and a
    product that the user knows. A product among the user's best ``k`` is also among the
    first ``k + n_known`` partners of the product that gives it its value, as the user
    knows at most ``n_known`` of those before it. Later partners are not joined.
    """
    pairs = pairs_of_users(known, ("product_id",)).groupBy("product_id1", "product_id2").agg(F.count(F.lit(1)).alias("n_users"))
    both = F.array("product_id1", "product_id2")
    partners = pairs.select("n_users", F.explode(F.array(both, F.reverse(both))).alias("p")).select(
        F.get("p", 0).alias("product_id"), F.get("p", 1).alias("partner"), "n_users"
    )
    depth = k + (hidden.agg(F.max("n_known")).first()[0] or 0)
    nearest = Window.partitionBy("product_id").orderBy(F.desc("n_users"), F.desc("partner"))
    partners = partners.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= depth)
    tested = known.join(hidden.select("user_id", "n_known"), "user_id")
    offered = tested.join(partners, "product_id").where(F.col("place") <= F.col("n_known") + k)
    values = offered.groupBy("user_id", F.col("partner").alias("product_id")).agg(F.max("n_users").alias("value"))
    unknown = values.join(known, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("value"), F.desc("product_id"))
    listed = unknown.withColumn("co_liked_rank", F.row_number().over(best)).where(F.col("co_liked_rank") <= k)
    own = hidden.select("user_id", F.col("held_out").alias("product_id"))
    return listed.join(own, ["user_id", "product_id"]).select("user_id", "co_liked_rank")


def backtest(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, held_out, n_known, popular_rank, co_liked_rank)``: a row per user with two liked products or more.

    A rank is NULL if the list of ``k`` products does not hold the hidden one.
    """
    known, hidden = hide_last_likes(reviews)
    ranked = hidden.join(popular_ranks(known, hidden, k), "user_id", "left").join(co_liked_ranks(known, hidden, k), "user_id", "left")
    return ranked.select("user_id", "held_out", "n_known", "popular_rank", "co_liked_rank")
