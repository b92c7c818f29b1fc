"""Approximate and learned queries meet their stated bounds."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from revlens.operators import appreciation, itemsets, learn, ordering, resize
from revlens.plans import reviews as plans
from revlens.sources.tables import read_prepared


def test_quantile_rank_error(spark, data_root):
    reviews = read_prepared(spark, os.path.join(data_root, "sf0.1"))
    values = sorted(r.appreciation for r in appreciation.user_appreciation(reviews, ordered=False).collect())
    n = len(values)
    for r in appreciation.appreciation_quantiles(reviews).collect():
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert r.value in values
        assert below <= (r.p + 0.001) * n and at_or_below >= (r.p - 0.001) * n


def test_sample_size_and_repeatability(spark, data_root):
    reviews = read_prepared(spark, os.path.join(data_root, "sf0.1"))
    n = reviews.count()
    a = resize.sample(reviews, 0.01, 11)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, resize.sample(reviews, 0.01, 11).collect()))
    assert a.exceptAll(reviews).count() == 0


def test_row_numbers_equal_window(spark, data_root):
    from pyspark.sql import Window

    counts = plans.ranking.review_counts(read_prepared(spark, os.path.join(data_root, "sf0.01")))
    order = [F.desc("n_reviews"), F.desc("product_id")]
    got = ordering.row_numbers(counts, ["review_year"], order, "rn", num_partitions=5)
    want = counts.withColumn("rn", F.row_number().over(Window.partitionBy("review_year").orderBy(*order)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count()


def test_liked_model_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pred = plans.predict_liked_from_text(spark, folder)
    truth = read_prepared(spark, folder).dropDuplicates(["review_id"]).select(
        "review_id", (F.col("score") >= 4).cast("double").alias("y")
    )
    j = pred.join(truth, "review_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_liked", labelCol="y").evaluate(j)
    acc = j.select(F.avg((F.col("liked_pred").cast("double") == F.col("y")).cast("double"))).first()[0]
    share = j.select(F.avg("y")).first()[0]
    assert auc >= 0.80 and acc >= max(share, 1 - share) + 0.03
    assert pred.where(F.col("review_id") % 5 != 0).count() == 0


def test_score_model_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pred = plans.predict_score_from_text(spark, folder)
    prep = read_prepared(spark, folder).dropDuplicates(["review_id"])
    train = prep.where((F.col("review_id") % 5 != 0) & F.col("score").between(1, 5) & F.col("review_text").isNotNull())
    median = train.approxQuantile("score", [0.5], 0.0)[0]
    j = pred.join(prep.select("review_id", "score"), "review_id")
    mae = j.select(F.avg(F.abs(F.col("predicted_score") - F.col("score")))).first()[0]
    base = j.select(F.avg(F.abs(F.lit(median) - F.col("score")))).first()[0]
    assert mae <= 0.85 * base
    assert j.where(~F.col("predicted_score").between(1, 5)).count() == 0


def test_helpful_model_learns_which_words_help(spark):
    # Made-up reviews: detailed ones were found helpful nine times in ten, others once in ten.
    made = []
    for k in range(600):
        detailed, usual = k % 2 == 0, k % 20 not in (4, 15)
        text = f"{'measured compared tested' if detailed else 'nice good fine'} thing{k % 7}"
        made.append((k, text, 1 + k % 5, 8 if detailed == usual else 1, 10))
    made += [(600, None, 5, 1, 1), (605, "", 5, 1, 1), (610, "nice", None, 1, 1), (615, "nice", 5, None, None)]
    reviews = spark.createDataFrame(made, "review_id bigint, review_text string, score int, helpful_num int, helpful_den int")
    found = {r.review_id: r.helpful_pred for r in learn.predict_helpful(reviews).collect()}
    assert set(found) == {*range(0, 600, 5), 605}
    assert all(found[k] == (k % 2 == 0) for k in range(0, 600, 5))


def test_taste_clusters_share_more_likes_than_chance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = plans.cluster_users_by_taste(spark, folder)
    users = {r[0]: r[1] for r in found.select("user_id", found.columns[1]).collect()}
    assert len(users) == found.count() and len(set(users.values())) > 1
    likes = plans.affinity.likes(read_prepared(spark, folder)).collect()
    assert {r.user_id for r in likes} >= set(users)
    n_by_product, n_by_both, sizes = Counter(), Counter(), Counter(users.values())
    for r in likes:
        if r.user_id in users:
            n_by_product[r.product_id] += 1
            n_by_both[r.product_id, users[r.user_id]] += 1
    pairs = sum(n * (n - 1) for n in n_by_product.values())
    together = sum(n * (n - 1) for n in n_by_both.values())
    by_chance = sum(n * (n - 1) for n in sizes.values()) / (len(users) * (len(users) - 1))
    assert together / pairs > 1.1 * by_chance


def test_min_support_rule():
    assert itemsets.min_support_for(100) == 2
    assert itemsets.min_support_for(10_000) == 5
    assert itemsets.min_support_for(10_001) == 6
