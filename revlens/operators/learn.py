"""Models learned from reviews with Spark ML.

Text features are hashed term frequencies weighted by inverse document
frequency: hashing needs no vocabulary on the driver, and both steps are
distributed. Held-out reviews are those whose id is a multiple of five;
they are never used for training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import affinity, factors
from revlens.operators.ordering import row_numbers
from revlens.session import cut_lineage

HASH_FEATURES = 1 << 16


def held_out():
    """Reviews kept out of training: ids that are multiples of five."""
    return F.col("review_id") % 5 == 0


def _text_stages(out: str = "text_features"):
    return [
        RegexTokenizer(inputCol="_text_in", outputCol="_words", pattern=" ", toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol=out, minDocFreq=2),
    ]


def _usable(reviews: DataFrame, extra=None) -> DataFrame:
    rows = reviews.dropDuplicates(["review_id"]).where(
        F.col("review_id").isNotNull() & F.col("review_text").isNotNull()
    )
    rows = rows.where(extra) if extra is not None else rows
    # Filters over model outputs may be evaluated before the NULL filter
    # above, so the tokenizer reads a column that is never NULL.
    return rows.withColumn("_text_in", F.coalesce("review_text", F.lit("")))


def predict_liked(reviews: DataFrame) -> DataFrame:
    """``(review_id, p_liked, liked_pred)`` for held-out reviews, from text alone."""
    rows = _usable(reviews, F.col("score").isNotNull()).withColumn(
        "label", (F.col("score") >= 4).cast("double")
    )
    model = Pipeline(
        stages=_text_stages("features")
        + [LogisticRegression(maxIter=30, regParam=0.02, elasticNetParam=0.0)]
    ).fit(rows.where(~held_out()))
    scored = model.transform(rows.where(held_out()))
    p = vector_to_array("probability")[1]
    return scored.select("review_id", p.alias("p_liked"), (p >= 0.5).alias("liked_pred"))


def predict_score(reviews: DataFrame) -> DataFrame:
    """``(review_id, predicted_score)`` for held-out reviews, from text alone.

    A multinomial logistic model gives a distribution over the five
    ratings; the prediction is its median, which minimises absolute error.
    """
    rows = _usable(reviews, F.col("score").between(1, 5)).withColumn(
        "label", (F.col("score") - 1).cast("double")
    )
    model = Pipeline(
        stages=_text_stages("features")
        + [LogisticRegression(maxIter=30, regParam=0.02, family="multinomial")]
    ).fit(rows.where(~held_out()))
    scored = model.transform(rows.where(held_out()))
    probs = vector_to_array("probability")
    # Cumulative probability up to each rating; the median is the first reaching 0.5.
    cum = F.transform(
        F.sequence(F.lit(0), F.size(probs) - 1),
        lambda i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x),
    )
    median = F.array_position(F.transform(cum, lambda c: c >= 0.5), True)
    return scored.select("review_id", median.cast("double").alias("predicted_score"))


def predict_helpful(reviews: DataFrame, min_votes: int = 1) -> DataFrame:
    """``(review_id, p_helpful, helpful_pred)`` for held-out reviews with votes.

    A review is helpful when at least half of its voters found it so.
    Features are the text and the star rating.
    """
    rows = _usable(
        reviews,
        F.col("score").between(1, 5)
        & (F.col("helpful_den") >= min_votes)
        & F.col("helpful_num").isNotNull(),
    ).withColumn(
        "label", (F.col("helpful_num") * 2 >= F.col("helpful_den")).cast("double")
    ).withColumn("_score", (F.col("score") - 1).cast("double"))
    stages = _text_stages("_text") + [
        OneHotEncoder(inputCol="_score", outputCol="_score_vec", dropLast=False),
        VectorAssembler(inputCols=["_text", "_score_vec"], outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.02),
    ]
    model = Pipeline(stages=stages).fit(rows.where(~held_out()))
    scored = model.transform(rows.where(held_out()))
    p = vector_to_array("probability")[1]
    return scored.select("review_id", p.alias("p_helpful"), (p >= 0.5).alias("helpful_pred"))


def _dense_ids(values: DataFrame, col: str, name: str) -> DataFrame:
    """``(col, name)``: consecutive integers for the distinct values, numbered by range."""
    return row_numbers(values.select(col).distinct(), [], [F.col(col)], name=name)


def cluster_users(reviews: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """``(user_id, cluster, n_products)``: users clustered by their liked products.

    Each user's liked products are hashed into a sparse 0/1 vector (no
    product index on the driver); k-means with cosine distance groups users
    whose liked sets point the same way.
    """
    liked = affinity.user_liked_products(reviews)
    vectors = HashingTF(inputCol="products", outputCol="features", numFeatures=HASH_FEATURES, binary=True)
    data = vectors.transform(liked)
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=30).fit(data)
    return model.transform(data).select(
        "user_id", F.col("prediction").cast("int").alias("cluster"), "n_products"
    )


def recommend(reviews: DataFrame, n: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """``(user_id, product_id, rec_rank, predicted_score)``: products a user has not reviewed.

    Alternating least squares on the star ratings; ids are mapped to
    consecutive integers by a distributed numbering, not a driver-side index.
    Every product that a user has not reviewed is scored (:mod:`revlens.operators.factors`).
    """
    rated = reviews.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("score").between(1, 5)
    )
    users = _dense_ids(rated, "user_id", "_u")
    products = _dense_ids(rated, "product_id", "_p")
    ratings = (
        rated.join(users, "user_id")
        .join(products, "product_id")
        .groupBy("_u", "_p")
        .agg(F.avg("score").alias("rating"))
    )
    model = ALS(
        userCol="_u", itemCol="_p", ratingCol="rating", rank=rank, maxIter=10, regParam=0.1,
        coldStartStrategy="drop", seed=seed,
    ).fit(ratings)
    reviewed = ratings.groupBy(F.col("_u").cast("int").alias("id")).agg(F.collect_list(F.col("_p").cast("int")).alias("known"))
    asking = cut_lineage(model.userFactors.join(reviewed, "id"), "asking")
    top = factors.best_items(asking, cut_lineage(model.itemFactors, "products"), n).select(
        F.col("user").alias("_u"), F.col("item").alias("_p"), F.col("place").alias("rec_rank"), F.col("score").alias("predicted_score")
    )
    return top.join(users, "_u").join(products, "_p").select(
        "user_id", "product_id", F.col("rec_rank").cast("int"), F.col("predicted_score").cast("double")
    )
