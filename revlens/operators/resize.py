"""Smaller and larger copies of a review set, for scaling runs.

Halving keeps a prefix by ``review_id``, not a sample. Growing appends
copies whose ids move past the original range and whose years move forward
by the number of one bits in the copy number, so appreciation, liked pairs
and affinity groups do not change while yearly rankings do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ordering import first_rows
from revlens.session import cut_lineage


def halve(reviews: DataFrame) -> DataFrame:
    """The first ``n - floor(n / 2)`` rows by ``review_id``.

    Only ids are sorted (see :mod:`revlens.operators.ordering`) to find the
    last one kept; the rows themselves are then filtered where they are read.
    Rows sharing an id are copies, so which of them falls on the cut does
    not matter.
    """
    ids = first_rows(reviews.select("review_id"), [F.col("review_id")], lambda n: n - n // 2)
    last = ids.groupBy("review_id").count().orderBy(F.desc("review_id")).first()
    if last is None:
        return reviews
    at_cut = reviews.where(F.col("review_id") == last["review_id"]).limit(last["count"])
    return reviews.where(F.col("review_id") < last["review_id"]).unionByName(at_cut)


def id_span(reviews: DataFrame) -> int:
    """``max(review_id) - min(review_id) + 1``; 0 for an empty set."""
    row = reviews.agg(F.min("review_id").alias("lo"), F.max("review_id").alias("hi")).first()
    if row["lo"] is None:
        return 0
    return row["hi"] - row["lo"] + 1


def replicate(reviews: DataFrame, doublings: int = 2, span: int | None = None) -> DataFrame:
    """Each row ``2**doublings`` times; copy ``c`` shifts the id by ``c * span``.

    The year moves forward by the number of one bits in ``c``; NULL years
    stay NULL. Copy 0 equals the input.
    """
    if span is None:
        span = id_span(reviews)
    copies = reviews.withColumn("_c", F.explode(F.sequence(F.lit(0), F.lit(2**doublings - 1))))
    return copies.select(
        (F.col("review_id") + F.col("_c").cast("long") * F.lit(span)).alias("review_id"),
        "product_id",
        "user_id",
        "helpful_num",
        "helpful_den",
        "score",
        (F.col("review_year") + F.bit_count("_c")).cast("int").alias("review_year"),
        "review_text",
    )


def resize_sets(reviews: DataFrame) -> DataFrame:
    """The half, double and quadruple sets, tagged by ``size_label``."""
    span = id_span(reviews)
    parts = [
        halve(reviews).withColumn("size_label", F.lit("half")),
        replicate(reviews, 1, span).withColumn("size_label", F.lit("double")),
        replicate(reviews, 2, span).withColumn("size_label", F.lit("quadruple")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("size_label", *[c for c in reviews.columns])


def sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``.

    A hash of the id, the number of the copy and the seed decides, so the same
    rows are kept however files are split over tasks. Rows sharing an id are copies.
    """
    copies = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("_n"))
    copies = copies.select("review_id", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    chance = F.pmod(F.xxhash64("review_id", "_copy", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    kept = copies.where(chance < fraction).select("review_id")
    kept = cut_lineage(kept, "sampled-ids")
    # Other rows leave before repeats are removed, which shuffles whole rows.
    few = reviews.join(kept.distinct(), "review_id", "left_semi").dropDuplicates(["review_id"])
    # Staged, so that the sample can be compared with the reviews it comes from.
    return cut_lineage(kept.join(few, "review_id").select(reviews.columns), "sample")
