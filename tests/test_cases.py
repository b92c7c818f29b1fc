"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens import schema
from revlens.functions.text import clean_text
from revlens.functions.values import epoch_to_year
from revlens.operators import affinity, appreciation, ranking, resize


def prepared(spark, rows):
    return spark.createDataFrame(rows, schema.PREPARED)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("This is the BEST tea, ever!", "this best ever"),
        ("don't over-brew", "dont overbrew"),
        ("good.<br />Nice", "goodbr nice"),
        ("a an the", ""),
        ("café été über größe naïve", "café über größe naïve"),
        ("2012 was 100% fine", "2012 fine"),
        ("good\nthe coffee\n", "good\n coffee"),
        ("good—tea", "good—"),
        ("  spaced   words  here\t", "spaced words here"),
        (None, None),
    ],
)
def test_clean_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_text("t")).first()[0] == expected


def test_epoch_year_is_utc(spark):
    df = spark.createDataFrame([(1303862400,), (1325374200,), (None,), (-1,)], "t bigint")
    assert [r[0] for r in df.select(epoch_to_year("t")).collect()] == [2011, 2011, None, 1969]


def test_top_products_ties_and_empty_texts(spark):
    rows, rid = [], 0
    for i, n in enumerate(range(12, 4, -1), start=1):
        for _ in range(n):
            rid += 1
            rows.append((rid, f"P{i:02d}", "U", 0, 0, 5, 2010, "plain"))
    for _ in range(4):
        rid += 1
        rows.append((rid, "P09", "U", 0, 0, 5, 2010, ""))
    for _ in range(2):
        rid += 1
        rows.append((rid, "P10", "U", 0, 0, 5, 2010, "plain"))
    rows.append((rid + 1, "P11", "U", 0, 0, 5, 2010, "alpha alpha beta gamma"))
    rows.append((rid + 2, "P11", "U", 0, 0, 5, 2010, "alpha beta delta omega zeta"))
    rows.append((rid + 3, "P12", "U", 0, 0, 5, 2010, "plain"))
    out = ranking.top_products_top_words(prepared(spark, rows)).collect()
    products = {r.product_id for r in out}
    assert products == {f"P{i:02d}" for i in range(1, 10)} | {"P11"}
    p09 = [r for r in out if r.product_id == "P09"]
    assert len(p09) == 1 and p09[0].word is None and p09[0].word_rank is None
    p11 = sorted((r.word_rank, r.word, r.word_count) for r in out if r.product_id == "P11")
    assert p11 == [(1, "alpha", 3), (2, "beta", 2), (3, "zeta", 1), (4, "omega", 1), (5, "gamma", 1)]
    with_empty = ranking.top_products_top_words(prepared(spark, rows), keep_empty=True).collect()
    assert [(r.word, r.word_count) for r in with_empty if r.product_id == "P09"] == [("", 4)]


@pytest.mark.parametrize(
    "mode,expected",
    [
        ("zero", {"U1": 0.25, "U2": 1.5, "U3": 0.0, "U4": 0.5, "U5": 0.0, "U6": 0.5}),
        ("drop", {"U1": 0.25, "U2": 1.5, "U3": 0.0, "U4": 1.0, "U6": 1.0}),
        ("null", {"U1": 0.25, "U2": 1.5, "U3": 0.0, "U4": 1.0, "U5": None, "U6": 0.5}),
    ],
)
def test_appreciation_modes(spark, mode, expected):
    votes = {
        "U1": [(1, 2), (0, 0)],
        "U2": [(3, 2)],
        "U3": [(5, 0)],
        "U4": [(None, 2), (1, 1)],
        "U5": [(None, None)],
        "U6": [(0, None), (1, 1)],
    }
    rows = [
        (i, "P", u, n, d, 5, 2010, "x")
        for i, (u, n, d) in enumerate((u, n, d) for u, vs in votes.items() for n, d in vs)
    ]
    got = appreciation.user_appreciation(prepared(spark, rows), mode).collect()
    assert {r.user_id: r.appreciation for r in got} == expected
    values = [r.appreciation for r in got if r.appreciation is not None]
    assert values == sorted(values, reverse=True)


def _affinity_rows():
    likes = {
        "U1": "ABCD", "U2": "ABCD", "U3": "ABC", "U4": "AAB", "U5": "AB",
        "U6": "EFGH", "U7": "EFGI", "U8": "EFGHI",
    }
    rows, i = [], 0
    for u, ps in likes.items():
        for p in ps:
            i += 1
            rows.append((i, p, u, 0, 0, 4, 2010, "x"))
    rows.append((i + 1, "C", "U5", 0, 0, 3, 2010, "x"))
    rows.append((i + 2, "Z", None, 0, 0, 5, 2010, "x"))
    rows.append((i + 3, None, "U1", 0, 0, 5, 2010, "x"))
    return rows


def test_affinity_groups_exact_intersections(spark):
    pairs = affinity.similar_user_pairs(prepared(spark, _affinity_rows()))
    groups = {
        (tuple(r.users), tuple(r.products)) for r in affinity.affinity_groups(pairs).collect()
    }
    assert groups == {
        (("U1", "U2", "U3"), ("A", "B", "C")),
        (("U1", "U2"), ("A", "B", "C", "D")),
        (("U6", "U7"), ("E", "F", "G")),
        (("U6", "U8"), ("E", "F", "G", "H")),
        (("U7", "U8"), ("E", "F", "G", "I")),
    }


def test_salted_pairs_equal_unsalted(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    plain = affinity.similar_user_pairs(reviews)
    salted = affinity.similar_user_pairs(reviews, max_pairs_per_cell=3)

    def key(r):
        return (r.user1, r.user2, tuple(r.products))

    assert sorted(map(key, plain.collect())) == sorted(map(key, salted.collect()))


def test_pairs_equal_cross_join_definition(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/odd/review_prepared.parquet")
    got = {(r.user1, r.user2, tuple(r.products)) for r in affinity.similar_user_pairs(reviews).collect()}
    baskets = {}
    for r in affinity.likes(reviews).collect():
        baskets.setdefault(r.user_id, set()).add(r.product_id)
    users = sorted(baskets)
    want = set()
    for i, u in enumerate(users):
        for v in users[i + 1:]:
            common = baskets[u] & baskets[v]
            if len(common) >= 3:
                want.add((u, v, tuple(sorted(common))))
    assert got == want


def test_jaccard_pairs_exact(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    got = {(r.user1, r.user2): r.jaccard for r in affinity.jaccard_user_pairs(reviews).collect()}
    baskets = {}
    for r in affinity.likes(reviews).collect():
        baskets.setdefault(r.user_id, set()).add(r.product_id)
    users = sorted(u for u, b in baskets.items() if len(b) >= 3)
    want = {}
    for i, u in enumerate(users):
        for v in users[i + 1:]:
            j = len(baskets[u] & baskets[v]) / len(baskets[u] | baskets[v])
            if j >= 0.6:
                want[(u, v)] = j
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_components_equal_union_find(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    got = {r.user_id: (r.component_id, r.component_size) for r in affinity.affinity_components(reviews).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in affinity.similar_user_pairs(reviews).collect():
        a, b = find(r.user1), find(r.user2)
        parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: (min(ms), len(ms)) for ms in members.values() for u in ms}
    assert got == want


def test_no_cartesian_product_in_pair_plans(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    plan = affinity.similar_user_pairs(reviews)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_products_uses_window_group_limit(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    counts = ranking.review_counts(reviews)
    plan = ranking.top_products(counts)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_resizing_hand_case(spark):
    rows = [(i, "P", "U", 0, 0, 5, 2010, "x") for i in (1, 2, 3)]
    df = prepared(spark, rows)
    assert sorted(r.review_id for r in resize.halve(df).collect()) == [1, 2]
    grown = sorted((r.review_id, r.review_year) for r in resize.replicate(df, 2).collect())
    assert grown == [(1, 2010), (2, 2010), (3, 2010), (4, 2011), (5, 2011), (6, 2011),
                     (7, 2011), (8, 2011), (9, 2011), (10, 2012), (11, 2012), (12, 2012)]
    one = prepared(spark, rows[:1])
    assert resize.halve(one).count() == 1


def test_replication_leaves_user_results_unchanged(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.01/review_prepared.parquet")
    grown = resize.replicate(reviews, 2)
    a = {(r.user_id, round(r.appreciation, 12)) for r in appreciation.user_appreciation(reviews).collect()}
    b = {(r.user_id, round(r.appreciation, 12)) for r in appreciation.user_appreciation(grown).collect()}
    assert a == b

    def key(r):
        return (tuple(r.users), tuple(r.products))

    g1 = set(map(key, affinity.affinity_groups(affinity.similar_user_pairs(reviews)).collect()))
    g2 = set(map(key, affinity.affinity_groups(affinity.similar_user_pairs(grown)).collect()))
    assert g1 == g2


def test_six_decimal_text_rounds_exact_value(spark):
    df = spark.createDataFrame([(1 / 128,), (2.5e-6,), (None,)], "v double")
    got = [r[0] for r in df.select(appreciation.format_six_decimals(F.col("v"))).collect()]
    assert got == ["0.007812", "0.000003", None]


def test_top_products_without_words_can_be_left_out(spark):
    rows = [(2010, "silent", ""), (2010, "silent", None), (2010, "praised", "good good tea")]
    reviews = spark.createDataFrame(rows, "review_year int, product_id string, review_text string")
    found = lambda **how: {(r.product_id, r.word) for r in ranking.top_products_top_words(reviews, n_products=2, **how).collect()}
    spoken = {("praised", "good"), ("praised", "tea")}
    assert found() == spoken | {("silent", None)}
    assert found(keep_wordless=False) == spoken
