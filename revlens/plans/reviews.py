"""Queries over prepared reviews: top products and words, appreciation, affinity.

Each function takes a session and the folder holding the review tables and
returns a DataFrame; nothing is collected. The operators they call are in
:mod:`revlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    affinity,
    appreciation,
    approx,
    itemsets,
    learn,
    profile,
    ranking,
    resize,
)
from revlens.sources.tables import read_prepared


def review_counts_per_year_product(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per (year, product) and each product's rank within its year."""
    return ranking.review_counts_per_year_product(read_prepared(spark, folder))


def word_counts_per_year_product(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word in every (year, product)."""
    return ranking.word_counts(read_prepared(spark, folder))


def word_count_maps(spark: SparkSession, folder: str) -> DataFrame:
    """One word-to-count map per (year, product)."""
    return ranking.word_count_maps(read_prepared(spark, folder))


def concat_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts of each (year, product) joined in review id order."""
    return ranking.concat_review_texts(read_prepared(spark, folder))


def top_words_all_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent words of every (year, product)."""
    return ranking.top_words_all_products(read_prepared(spark, folder))


def top_products_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten most-reviewed products and their five most frequent words."""
    return ranking.top_products_top_words(read_prepared(spark, folder))


def top_products_top_words_with_empty(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`top_products_top_words`, counting empty text pieces as a word."""
    return ranking.top_products_top_words(read_prepared(spark, folder), keep_empty=True)


def top_products_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the top products with parallel lists of top words and counts."""
    return ranking.top_products_word_lists(read_prepared(spark, folder))


def distinctive_product_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that set each year's top products apart from all reviews of the year."""
    return ranking.distinctive_words(read_prepared(spark, folder))


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty word of each distinct review, with its 1-based piece position."""
    reviews = read_prepared(spark, folder).dropDuplicates(["review_id"])
    pieces = reviews.select(
        "review_id", F.posexplode(F.split("review_text", " ", -1)).alias("pos", "word")
    )
    return pieces.where(F.col("word") != "").select(
        "review_id", (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


def user_appreciation(spark: SparkSession, folder: str) -> DataFrame:
    """Users by mean helpfulness ratio; missing votes count as 0."""
    return appreciation.user_appreciation(read_prepared(spark, folder), "zero")


def user_appreciation_valid_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Appreciation over reviews whose two vote counts are present."""
    return appreciation.user_appreciation(read_prepared(spark, folder), "drop")


def user_appreciation_ignore_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Appreciation leaving out reviews with a missing count unless a zero decides."""
    return appreciation.user_appreciation(read_prepared(spark, folder), "null")


def approx_appreciation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of user appreciation, rank error 1e-4."""
    return appreciation.appreciation_quantiles(read_prepared(spark, folder))


def user_liked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sorted set of liked products, with counts."""
    return affinity.user_liked_products(read_prepared(spark, folder))


def liked_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users kept and removed by the three-likes rule."""
    return affinity.liked_threshold_counts(read_prepared(spark, folder))


def product_liker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, its likers and the pairs it alone would create."""
    return affinity.product_liker_counts(read_prepared(spark, folder))


def similar_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User pairs sharing at least three liked products, with the shared set."""
    return affinity.similar_user_pairs(read_prepared(spark, folder))


def affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One group per exact shared product set, with the users of its pairs."""
    return affinity.groups_of_users(read_prepared(spark, folder))


def affinity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of the similar-pairs graph."""
    return affinity.affinity_components(read_prepared(spark, folder))


def approx_similar_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User pairs with Jaccard at least 0.6 over liked products (exact set)."""
    return affinity.jaccard_user_pairs(read_prepared(spark, folder), (3, 5))


def distinct_review_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct review years with their row counts."""
    return profile.distinct_years(read_prepared(spark, folder))


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct users."""
    return profile.count_distinct_users(read_prepared(spark, folder))


def yearly_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: reviews, users, products and liked reviews."""
    return profile.yearly_profile(read_prepared(spark, folder))


def approx_distinct_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct reviewers per year."""
    return approx.distinct_users_per_year(read_prepared(spark, folder))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first year of reviewers, how many still write in each later year."""
    return profile.reviewer_retention(read_prepared(spark, folder))


def approx_top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's products holding about one percent of reviews or more."""
    return approx.heavy_products_per_year(read_prepared(spark, folder))


def approx_top_words_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words of each year."""
    return approx.top_words_per_year(read_prepared(spark, folder))


def halve_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The first half of the reviews by id."""
    return resize.halve(read_prepared(spark, folder))


def replicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews grown by two doublings."""
    return resize.replicate(read_prepared(spark, folder), 2)


def resize_review_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Half, double and quadruple review sets in one job."""
    return resize.resize_sets(read_prepared(spark, folder))


def sample_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of the reviews."""
    return resize.sample(read_prepared(spark, folder), 0.01, seed=20240501)


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the ten products whose likers overlap most with its own."""
    return itemsets.similar_products(read_prepared(spark, folder))


def product_praise_and_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the words that buyers praise it with and those they complain with."""
    return ranking.praise_and_complaints(read_prepared(spark, folder))


def trusted_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's plain mean score, and the mean weighted by its reviewers' appreciation."""
    return appreciation.trusted_ratings(read_prepared(spark, folder))


def frequent_liked_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets of two to four that at least 0.05% of likers (and two) all liked."""
    return itemsets.frequent_sets(read_prepared(spark, folder))


def predict_liked_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that held-out reviewers liked the product, learned from text."""
    return learn.predict_liked(read_prepared(spark, folder))


def predict_score_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Star rating of held-out reviews predicted from their text."""
    return learn.predict_score(read_prepared(spark, folder))


def predict_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that readers find a held-out review helpful, from text and rating."""
    return learn.predict_helpful(read_prepared(spark, folder))


def cluster_users_by_taste(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of users with similar liked products."""
    return learn.cluster_users(read_prepared(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per user they have not reviewed, from all users' ratings."""
    return learn.recommend(read_prepared(spark, folder))
