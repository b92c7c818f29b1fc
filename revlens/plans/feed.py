"""Queries over the raw review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema
from revlens.functions.text import clean_text
from revlens.functions.values import epoch_to_year
from revlens.operators import affinity, appreciation, backtest, feed, profile, ranking, sequences, transform
from revlens.session import committed_folders, cut_lineage, scratch_path
from revlens.sources import arrivals
from revlens.sources.tables import read_raw_feed


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The latest arrival of every review."""
    return feed.current_reviews(read_raw_feed(spark, folder))


def validate_review_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct arrival with the first rule it breaks, or NULL."""
    # The text is only tested for NULL before repeats are removed, so it is not shuffled.
    checked = read_raw_feed(spark, folder).select("review_id", "loaded_at", feed.problem().alias("problem"))
    return checked.dropDuplicates(["review_id", "loaded_at"])


def review_helpfulness_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Helpfulness ratio of every distinct arrival."""
    return appreciation.review_ratios(read_raw_feed(spark, folder))


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row in the prepared form."""
    return feed.prepare(read_raw_feed(spark, folder))


def epoch_transform_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Year, product and raw text of rows that have a time."""
    return feed.epoch_rows(read_raw_feed(spark, folder))


def raw_top_products_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top products and words from the current version of each raw review.

    Products are ranked on narrow rows. Texts are read for the winning products only.
    """
    raw = read_raw_feed(spark, folder)
    arrival, keys = ["review_id", "loaded_at"], ranking.KEYS
    current = feed.current_reviews(raw, ["loaded_at", "product_id", "time_s"])
    current = cut_lineage(current.select(*arrival, "product_id", epoch_to_year("time_s").alias("review_year")), "current")
    products = cut_lineage(ranking.top_products(ranking.review_counts(current)).drop("year_rank"), "top-products")
    # Ten products a year, so they go to every task and no other text is shuffled.
    few = F.broadcast(products.select(*keys))
    texts = raw.select(*arrival, "product_id", epoch_to_year("time_s").alias("review_year"), "review_text").join(few, keys, "left_semi")
    texts = texts.join(current.join(few, keys, "left_semi").select(*arrival), arrival, "left_semi").dropDuplicates(["review_id"])
    return ranking.words_of_products(products, texts.withColumn("review_text", clean_text("review_text")))


def raw_user_appreciation(spark: SparkSession, folder: str) -> DataFrame:
    """User appreciation from the current version of each raw review."""
    current = feed.current_reviews(read_raw_feed(spark, folder), ["user_id", "helpful_num", "helpful_den"])
    return appreciation.user_appreciation(current, "zero")


def write_appreciation_history(spark: SparkSession, raw_feed: DataFrame, table_path: str) -> DataFrame:
    """Write every user's appreciation by month to a new table and return that table.

    :func:`revlens.operators.appreciation.appreciation_at` looks up any past month in it.
    """
    appreciation.appreciation_history(raw_feed).write.parquet(table_path)
    return spark.read.parquet(table_path)


def appreciation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's appreciation at the end of each month that changed it."""
    return write_appreciation_history(spark, read_raw_feed(spark, folder), scratch_path(spark, "appreciation-history"))


def backtest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Where simple recommendations place each user's latest liked product, which is hidden from them."""
    current = feed.current_reviews(read_raw_feed(spark, folder), ["user_id", "product_id", "score", "time_s"])
    return backtest.backtest(current)


def raw_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Affinity groups from the current version of each raw review."""
    current = feed.current_reviews(read_raw_feed(spark, folder), ["user_id", "product_id", "score"])
    return affinity.groups_of_users(current)


def user_like_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's liked products in order of review time, repeats kept."""
    current = feed.current_reviews(read_raw_feed(spark, folder), ["user_id", "product_id", "score", "time_s"])
    return affinity.like_history(current)


def frequent_like_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The orders in which at least one in 2,000 users, and two, come to like products."""
    current = feed.current_reviews(read_raw_feed(spark, folder), ["user_id", "product_id", "score", "time_s"])
    return sequences.frequent_like_sequences(current)


def scripted_top_words(spark: SparkSession, folder: str, code: transform.RowCode = transform.year_row) -> DataFrame:
    """Top words per year and product of the rows that user code makes of the raw feed.

    Rows on which the code fails are left out; :func:`revlens.operators.transform.run_row_code`
    returns them with their errors.
    """
    rows, _ = transform.run_row_code(read_raw_feed(spark, folder), code)
    return ranking.top_word_maps(rows)


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw feed."""
    return profile.null_profile(read_raw_feed(spark, folder))


def rows_missing_name_or_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows lacking a profile name or a summary, one row per missing column."""
    return profile.rows_missing(read_raw_feed(spark, folder))


def count_tilde_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and ids holding the tilde field separator."""
    return profile.count_containing(read_raw_feed(spark, folder), "~")


def upsert_by_month(spark: SparkSession, raw_feed: DataFrame, table_path: str, compact_every: int | None = None) -> DataFrame:
    """Merge the arrivals that are not yet stored into a review table.

    Every UTC month of arrival is a batch. ``merged`` under ``table_path`` records how many
    feed rows each month had when it was merged, and a digest of them. A month with other
    rows now is merged again: those of its arrivals that ``arrivals`` lacks are added. So a
    later run, or one after a stop, also finds rows that came late into an old month, and
    reads no text of the months that have not changed.

    ``compact_every`` has no effect: it is still taken so that older calls work, but months
    are stored as partitions, which are not compacted.
    """
    by_month = raw_feed.withColumn("batch", F.date_format(feed.arrival_month("loaded_at"), "yyyy-MM-dd"))
    key = ["review_id", "loaded_at"]
    months = by_month.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_xor(F.xxhash64(*key)).alias("digest"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    log, table = f"{table_path}/merged", f"{table_path}/arrivals"
    if committed_folders(spark, table_path, "merged"):
        months = months.join(spark.read.parquet(log), ["batch", "n_rows", "digest"], "left_anti")
    pending = months.collect()  # a row per month
    stored = arrivals.read(spark, table, schema.RAW_FEED)
    if pending:
        names = [m["batch"] for m in pending]
        span = F.col("loaded_at").between(min(m["first"] for m in pending), max(m["last"] for m in pending))
        rows = by_month.where(span & F.col("batch").isin(names))
        if stored is not None:
            rows = rows.join(stored.where(F.col("batch").isin(names)).select(key), key, "left_anti")
        arrivals.write_batch(rows, table, "review_id", F.col("batch"), "append")
        spark.createDataFrame(pending, months.schema).coalesce(1).write.mode("append").parquet(log)
        stored = arrivals.read(spark, table, schema.RAW_FEED)
    return feed.merged_reviews(raw_feed if stored is None else stored).drop("n_months")


def upsert_reviews_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The review table after merging the raw feed month by month of arrival."""
    return upsert_by_month(spark, read_raw_feed(spark, folder), scratch_path(spark, "reviews-upsert"))
