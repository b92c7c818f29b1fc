"""Results stay whole: late arrivals, any split of the input, strict numbers, narrow reads."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from revlens import schema
from revlens.functions.values import parse_int
from revlens.operators import affinity, factors, itemsets, learn, resize
from revlens.plans import files, reference_sql
from revlens.plans.feed import raw_user_appreciation, upsert_by_month
from revlens.sources.tables import read_prepared
from tests.compare import assert_same


def _arrival(spark, *rows):
    """Made-up arrivals of (review_id, day of May 2001, score)."""
    made = [
        (i, "p", "u", None, 0, 0, score, 0, None, "text", dt.datetime(2001, 5, day, tzinfo=dt.timezone.utc))
        for i, day, score in rows
    ]
    return spark.createDataFrame(made, schema.RAW_FEED)


def test_upsert_takes_later_arrivals_of_a_merged_month(spark, tmp_path):
    table = str(tmp_path / "reviews")
    for compact_every in (1, 12):
        path = f"{table}-{compact_every}"
        upsert_by_month(spark, _arrival(spark, (1, 3, 5)), path, compact_every)
        whole = _arrival(spark, (1, 3, 5), (2, 9, 4), (1, 20, 1))
        for _ in range(2):
            found = upsert_by_month(spark, whole, path, compact_every)
            assert sorted((r.review_id, r.score, r.n_arrivals) for r in found.collect()) == [(1, 1, 2), (2, 4, 1)]


def test_sample_does_not_depend_on_partitions(spark, data_root):
    reviews = read_prepared(spark, f"{data_root}/sf0.01")
    ids = [sorted(r[0] for r in resize.sample(reviews.repartition(n), 0.05, 3).select("review_id").collect()) for n in (1, 7)]
    assert ids[0] == ids[1] and ids[0]


def test_halving_keeps_the_smaller_ids_with_repeats(spark, data_root):
    reviews = read_prepared(spark, f"{data_root}/sf0.001")
    every = sorted(r[0] for r in reviews.select("review_id").collect())
    half = sorted(r[0] for r in resize.halve(reviews).select("review_id").collect())
    assert half == every[: len(every) - len(every) // 2]


def test_integers_end_with_their_last_digit(spark):
    made = spark.createDataFrame([("5",), ("5\n",), ("-7",), ("5\r",), ("",)], "s string")
    assert [r[0] for r in made.select(parse_int("s")).collect()] == [5, None, -7, None, None]


def test_long_chains_are_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = affinity.connected_components(edges).collect()
    assert len(found) == 301 and {r.component_id for r in found} == {0}


def test_every_user_gets_all_recommendations(spark):
    # Made-up ratings: user 0 reviewed 40 of 60 products, the others a few each.
    made = [("u0", f"p{k:02}", 5 - k % 2) for k in range(40)]
    made += [(f"u{u}", f"p{(7 * u + k) % 60:02}", 1 + (u + k) % 5) for u in range(1, 40) for k in range(6)]
    found = learn.recommend(spark.createDataFrame(made, "user_id string, product_id string, score int"), n=10)
    counts = {r.user_id: r["count"] for r in found.groupBy("user_id").count().collect()}
    assert len(counts) == 40 and set(counts.values()) == {10}
    assert found.join(spark.createDataFrame(made, "user_id string, product_id string, s int"), ["user_id", "product_id"]).count() == 0


def test_best_items_do_not_depend_on_parts(spark, monkeypatch):
    draw = np.random.default_rng(4)
    users, items = (draw.normal(0, 1, (n, 4)).round(1).astype(np.float32) for n in (30, 90))
    known = [sorted(draw.choice(90, k % 7, replace=False).tolist()) for k in range(29)] + [list(range(85))]
    scores = users @ items.T
    want = {}
    for user, left_out in enumerate(known):
        every = sorted((-scores[user, i], i) for i in range(90) if i not in left_out)
        want[user] = [-s for s, _ in every[:10]]
    ours = spark.createDataFrame([(k, users[k].tolist(), known[k]) for k in range(30)], "id int, features array<float>, known array<int>")
    theirs = spark.createDataFrame([(k, items[k].tolist()) for k in range(90)], "id int, features array<float>")

    def check(rows):
        found = {}
        for user, item, score in rows:
            assert item not in known[user] and abs(scores[user, item] - score) < 1e-5
            found.setdefault(user, []).append(score)
        assert found.keys() == want.keys() and all(np.allclose(found[u], want[u], atol=1e-5) for u in want)

    for part, at_once in ((1 << 17, 2048), (25, 7)):
        for name, value in (("PART_USERS", part), ("PART_ITEMS", part), ("USERS_AT_ONCE", at_once), ("ITEMS_AT_ONCE", at_once), ("FIRST_ITEMS", 3)):
            monkeypatch.setattr(factors, name, value)
        check(tuple(r)[:3] for r in factors.best_items(ours, theirs, 10).orderBy("user", "place").collect())
        cell = factors._best_of_cell(ours.toArrow(), theirs.toArrow(), 10)
        check(zip(*cell.to_pydict().values(), strict=True))


def test_recommendations_come_from_one_search(spark):
    made = [(f"u{u}", f"p{(u + k) % 9}", 1 + (u + k) % 5) for u in range(12) for k in range(3)]
    found = learn.recommend(spark.createDataFrame(made, "user_id string, product_id string, score int"), n=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Recommend" not in plan and "Union" not in plan and "LeftAnti" not in plan
    assert found.count() == 12 * 6


def test_appreciation_of_the_raw_feed_reads_no_text(spark, data_root):
    plan = raw_user_appreciation(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "review_text" not in plan


def test_exports_keep_their_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = [r.line.rsplit("\t", 1) for r in files.export_appreciation_text(spark, folder).collect()]
    values = [float(value) for _, value in lines]
    assert values == sorted(values, reverse=True)
    without_votes = [user for user, value in lines if value == "0.000000"]
    assert len(without_votes) > 1 and without_votes == sorted(without_votes)
    groups = f"""SELECT array_to_string(users, ',') || chr(9) || array_to_string(products, ',') AS line
        FROM ({reference_sql.AFFINITY_GROUPS}) ORDER BY users[1], products"""
    assert_same(files.export_affinity_groups_text(spark, folder), folder, groups, ordered=True)


def test_frequent_sets_with_users_who_like_everything(spark):
    # Made-up likes: u0 and u1 like all products, u2 to u9 a few each.
    likes = {f"u{u}": {f"p{(u * 3 + k) % 12:02}" for k in range(12 if u < 2 else 4)} for u in range(10)}
    made = [(u, p, 5) for u, own in likes.items() for p in own]
    reviews = spark.createDataFrame(made, "user_id string, product_id string, score int")
    for share in (0.2, 0.3, 0.5):
        found = {tuple(r.products): r.support for r in itemsets.frequent_sets(reviews, share).collect()}
        want = {}
        for size in (2, 3, 4):
            for items in combinations([f"p{k:02}" for k in range(12)], size):
                support = sum(own.issuperset(items) for own in likes.values())
                if support >= itemsets.min_support_for(10, share):
                    want[items] = support
        assert found == want
