"""User appreciation: the mean helpfulness ratio of a user's reviews.

Appreciation is a mean of per-review ratios, not a ratio of summed votes,
and a review without votes counts as 0 and stays in the divisor. The ratio
is computed before the shuffle, so the aggregation is a partial sum and
count per user on the map side and one small merge per user afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.values import (
    exact_mean,
    helpfulness_ratio,
    helpfulness_ratio_nullable,
)
from revlens.operators.feed import arrival_month

# How a review whose votes are missing takes part in the mean.
ON_INVALID = ("zero", "drop", "null")


def _ratio(reviews: DataFrame, on_invalid: str) -> DataFrame:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")
    users = reviews.where(F.col("user_id").isNotNull())
    if on_invalid == "drop":
        users = users.where(F.col("helpful_num").isNotNull() & F.col("helpful_den").isNotNull())
    ratio: Column = (
        helpfulness_ratio_nullable() if on_invalid == "null" else helpfulness_ratio()
    )
    return users.select("user_id", ratio.alias("ratio"))


def rank_order() -> list[Column]:
    """Appreciation descending with NULLs last, then user id ascending."""
    return [F.desc_nulls_last("appreciation"), F.asc("user_id")]


def user_appreciation(reviews: DataFrame, on_invalid: str = "zero", ordered: bool = True) -> DataFrame:
    """``(user_id, appreciation)``, highest first.

    ``on_invalid`` decides what a missing vote count means: ``'zero'``
    gives the review a ratio of 0; ``'drop'`` leaves the review out;
    ``'null'`` leaves it out of the mean unless a zero on the other side
    decides its ratio, and a user with no ratio gets NULL.
    """
    means = _ratio(reviews, on_invalid).groupBy("user_id").agg(exact_mean("ratio").alias("appreciation"))
    return means.orderBy(*rank_order()) if ordered else means


def trusted_ratings(reviews: DataFrame) -> DataFrame:
    """``(product_id, n_reviews, mean_score, trusted_score)``: scores weighted by their authors' appreciation.

    Users without appreciation have no weight; a product that only they rated has a
    NULL ``trusted_score``.
    """
    trust = reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.avg(helpfulness_ratio()).alias("_trust"))
    rated = reviews.where(F.col("product_id").isNotNull() & F.col("score").isNotNull()).select("user_id", "product_id", "score")
    weight = F.when(F.col("_trust") > 0, F.col("_trust"))
    trusted_only = F.when(F.col("_trust") > 0, F.col("score"))
    weighted = F.sum(weight * F.col("score")) / F.sum(weight)
    return rated.join(trust, "user_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("score").alias("mean_score"),
        # Rounding must not carry the mean past the scores that it comes from.
        F.when(F.sum(weight) > 0, F.greatest(F.least(weighted, F.max(trusted_only)), F.min(trusted_only)))
        .cast("double")
        .alias("trusted_score"),
    )


def appreciation_history(feed: DataFrame) -> DataFrame:
    """``(user_id, month, n_reviews, appreciation)``: every user's appreciation at the end of each month that changed it.

    A month is a UTC month of arrival. A user has a row for it if one of their reviews
    came in, got a newer version or went over to another user. Without reviews left,
    ``appreciation`` is NULL. Each month's last version of a review adds its ratio to its
    user and takes the version before it away from whoever had that. The sums are
    decimals, so taking a ratio away leaves no rounding error behind.
    """
    ratio = helpfulness_ratio().cast("decimal(38,18)").alias("ratio")
    arrivals = feed.select("review_id", "loaded_at", F.to_date(arrival_month("loaded_at")).alias("month"), "user_id", ratio)
    versions = arrivals.groupBy("review_id", "month").agg(F.max_by(F.struct("user_id", "ratio"), "loaded_at").alias("new"))
    before = F.lag("new").over(Window.partitionBy("review_id").orderBy("month"))
    signed = lambda row, sign: F.struct(row["user_id"].alias("user_id"), F.lit(sign).alias("n"), (row["ratio"] * sign).cast("decimal(38,18)").alias("ratio"))
    changes = versions.withColumn("old", before).select("month", F.inline(F.array(signed(F.col("new"), 1), signed(F.col("old"), -1))))
    by_month = changes.where(F.col("user_id").isNotNull()).groupBy("user_id", "month").agg(
        F.sum("n").alias("n"), F.sum("ratio").cast("decimal(38,18)").alias("ratio")
    )
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_reviews = F.sum("n").over(so_far)
    total = F.sum("ratio").over(so_far).cast("double")
    return by_month.select("user_id", "month", n_reviews.alias("n_reviews"), F.when(n_reviews > 0, total / n_reviews).alias("appreciation"))


def appreciation_at(history: DataFrame, month: str) -> DataFrame:
    """``(user_id, n_reviews, appreciation)`` as it stood at the end of a month (its first day, ``yyyy-MM-dd``).

    ``history`` is a table of :func:`appreciation_history`. Users without reviews by then are left out.
    """
    past = history.where(F.col("month") <= F.lit(month).cast("date"))
    last = past.groupBy("user_id").agg(F.max_by(F.struct("n_reviews", "appreciation"), "month").alias("last"))
    return last.select("user_id", "last.*").where(F.col("n_reviews") > 0)


def review_ratios(feed: DataFrame) -> DataFrame:
    """Ratio of every distinct ``(review_id, loaded_at)`` arrival of the raw feed."""
    return (
        feed.select("review_id", "loaded_at", helpfulness_ratio().alias("helpful_ratio"))
        .dropDuplicates(["review_id", "loaded_at"])
    )


def format_six_decimals(values: Column) -> Column:
    """Render doubles with exactly six decimals, exact value rounded half to even.

    Java's formatter rounds the shortest decimal form half up (1/128 would
    give 0.007813); Python's formatting rounds the exact binary value, which
    is what the text export promises (0.007812). Runs as a vectorised
    pandas function over Arrow batches.
    """
    @F.pandas_udf("string")
    def six(v: pd.Series) -> pd.Series:
        return v.map(lambda x: None if pd.isna(x) else f"{x:.6f}")

    return six(values)


def appreciation_lines(reviews: DataFrame) -> DataFrame:
    """``line``: user id, a tab and appreciation with six decimals, in rank order."""
    ranked = user_appreciation(reviews, ordered=False)
    return ranked.select(
        F.concat_ws("\t", "user_id", format_six_decimals(F.col("appreciation"))).alias("line"),
        "appreciation",
        "user_id",
    ).orderBy(*rank_order()).select("line")


def appreciation_quantiles(
    reviews: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of user appreciation, rank error about 1/accuracy.

    ``percentile_approx`` merges a small summary per partition, so the cost
    does not depend on the number of users held in one place.
    """
    per_user = user_appreciation(reviews, ordered=False)
    probs = list(probabilities)
    values = per_user.agg(
        F.percentile_approx("appreciation", probs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("values"))
    return values.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("values").cast("double").alias("value")
    )
