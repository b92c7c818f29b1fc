"""The raw review feed: current versions, preparation, validation and merges.

A review can arrive several times; each arrival has a later ``loaded_at``
and the newest one is the current version. Rows equal in ``review_id`` and
``loaded_at`` are copies of one arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import schema
from revlens.functions.text import clean_text
from revlens.functions.values import epoch_to_year


def current_reviews(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``review_id``: its arrival with the greatest ``loaded_at``.

    With ``columns``, only these are read and returned next to the id.

    ``max_by`` is an ordinary aggregate with a partial step, so a review
    that arrives many times is reduced on the map side before the shuffle.
    """
    cols = columns or [c for c in schema.RAW_FEED_COLUMNS if c != "review_id"]
    latest = feed.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row")
    )
    return latest.select("review_id", *[F.col("_row")[c].alias(c) for c in cols])


def prepare(raw: DataFrame) -> DataFrame:
    """Raw reviews in the prepared form: year instead of time, cleaned text.

    Profile name, summary and arrival time are dropped; every row is kept.
    """
    return raw.select(
        "review_id",
        "product_id",
        "user_id",
        "helpful_num",
        "helpful_den",
        "score",
        epoch_to_year("time_s").alias("review_year"),
        clean_text("review_text").alias("review_text"),
    )


def epoch_rows(raw: DataFrame) -> DataFrame:
    """``(review_year, product_id, review_text)`` for rows with a time; text as is."""
    return raw.where(F.col("time_s").isNotNull()).select(
        epoch_to_year("time_s").alias("review_year"), "product_id", "review_text"
    )


def problem() -> Column:
    """First rule an arrival breaks, or NULL when it is valid.

    Rules in order: a score from 1 to 5, a time, two non-negative vote
    counts, a text. An empty text, more helpful than total votes, and a
    missing name or summary are all valid.
    """
    score, time_s = F.col("score"), F.col("time_s")
    num, den = F.col("helpful_num"), F.col("helpful_den")
    return (
        F.when(score.isNull() | (score < 1) | (score > 5), F.lit("score"))
        .when(time_s.isNull(), F.lit("time"))
        .when(num.isNull() | den.isNull() | (num < 0) | (den < 0), F.lit("votes"))
        .when(F.col("review_text").isNull(), F.lit("text"))
    )


def validated(feed: DataFrame) -> DataFrame:
    """Distinct arrivals with a ``problem`` column (NULL when valid)."""
    return feed.dropDuplicates(["review_id", "loaded_at"]).withColumn("problem", problem())


def arrival_month(at: Column | str) -> Column:
    """The UTC calendar month of an arrival time, as its first moment."""
    return F.date_trunc("month", F.to_utc_timestamp(at, F.current_timezone()))


def merged_reviews(arrivals: DataFrame) -> DataFrame:
    """One row per review: its latest arrival, and what is known of the others.

    The feed's columns are followed by ``first_loaded_at``, ``n_arrivals``, the number of
    distinct arrival times, and ``n_months``, the number of UTC months among them. Repeated
    rows count once.
    """
    cols = [c for c in schema.RAW_FEED_COLUMNS if c != "review_id"]
    latest = arrivals.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row"), F.collect_set("loaded_at").alias("_times")
    )
    return latest.select(
        "review_id",
        *[F.col("_row")[c].alias(c) for c in cols],
        F.array_min("_times").alias("first_loaded_at"),
        F.size("_times").cast("bigint").alias("n_arrivals"),
        F.size(F.array_distinct(F.transform("_times", arrival_month))).cast("bigint").alias("n_months"),
    )


def month_changes(arrivals: DataFrame) -> DataFrame:
    """``(month, n_inserted, n_replaced)``: reviews that first arrived in a month, and those that came again."""
    months = arrivals.select("review_id", arrival_month("loaded_at").alias("month")).distinct()
    first = months.groupBy("review_id").agg(F.min("month").alias("first"))
    new = F.count_if(F.col("month") == F.col("first"))
    return months.join(first, "review_id").groupBy("month").agg(
        new.alias("n_inserted"), (F.count(F.lit(1)) - new).alias("n_replaced")
    )
