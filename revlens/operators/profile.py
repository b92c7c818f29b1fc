"""Profiles of the review tables: missing values, years, users and delimiters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, n_null)`` for every column, from one aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "n_null").select(
        "column_name", F.col("n_null").cast("bigint")
    )


def rows_missing(df: DataFrame, columns=("profile_name", "summary")) -> DataFrame:
    """``(review_id, loaded_at, missing_column)``: one row per missing value of the given columns."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select("review_id", "loaded_at", F.explode(flags).alias("missing_column"))


def count_containing(df: DataFrame, needle: str = "~") -> DataFrame:
    """Rows and distinct values of ``product_id``, and rows of ``user_id``, holding ``needle``."""
    in_product = F.col("product_id").contains(needle)
    return df.agg(
        F.count_if(in_product).cast("bigint").alias("n_product_rows"),
        F.count_distinct(F.when(in_product, F.col("product_id"))).cast("bigint").alias("n_products"),
        F.count_if(F.col("user_id").contains(needle)).cast("bigint").alias("n_user_rows"),
    )


def distinct_years(reviews: DataFrame) -> DataFrame:
    """``(review_year, n_reviews)``; NULL years form their own row."""
    return reviews.groupBy("review_year").agg(F.count(F.lit(1)).alias("n_reviews"))


def count_distinct_users(reviews: DataFrame) -> DataFrame:
    """``n_users``: distinct ``user_id`` values, NULL counting as one value."""
    return reviews.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))


def yearly_profile(reviews: DataFrame) -> DataFrame:
    """Per year: reviews, distinct users, distinct products and liked reviews."""
    return (
        reviews.where(F.col("review_year").isNotNull())
        .groupBy("review_year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_if(F.col("score") >= 4).alias("n_liked"),
        )
        .select(
            "review_year",
            *[F.col(c).cast("bigint") for c in ("n_reviews", "n_users", "n_products", "n_liked")],
        )
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """``(first_year, review_year, n_users, n_active, n_reviews, n_last)``: who still writes in later years.

    Users with the same first year are a cohort of ``n_users``. Each cohort has a row for
    every year from then to the last year of all: its users and reviews in that year, and
    its users whose last review is of that year. Repeated reviews count once; rows without
    a user or year don't count.
    """
    kept = reviews.select("user_id", "review_year", "review_id").dropna(subset=["user_id", "review_year"]).distinct()
    yearly = kept.groupBy("user_id", "review_year").agg(F.count(F.lit(1)).alias("n"))
    users = yearly.groupBy("user_id").agg(F.min("review_year").alias("first_year"), F.max("review_year").alias("last_year"))
    active = yearly.join(users, "user_id").groupBy("first_year", "review_year").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.sum("n").alias("n_reviews"),
        F.count_if(F.col("review_year") == F.col("last_year")).alias("n_last"),
    )
    cohorts = users.groupBy("first_year").agg(F.count(F.lit(1)).alias("n_users"))
    newest = users.agg(F.max("last_year").alias("newest"))  # a single row
    every = cohorts.crossJoin(F.broadcast(newest)).select(
        "first_year", F.explode(F.sequence("first_year", "newest")).alias("review_year"), "n_users"
    )
    return every.join(active, ["first_year", "review_year"], "left").fillna(0, ["n_active", "n_reviews", "n_last"])
