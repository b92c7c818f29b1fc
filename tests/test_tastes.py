"""Like sequences, pairs of likes, components of star graphs and user code in SQL, on small made-up tables."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.operators import affinity, itemsets, overlaps, sequences, transform
from revlens.plans import files
from revlens.sources.tables import read_lines
from tests.csv_reference import parse_files


def test_like_sequences_match_brute_force(spark):
    draw = np.random.default_rng(12)
    rows = [(k, f"u{draw.integers(0, 14)}", "ABCD"[draw.integers(0, 4)], int(draw.integers(2, 6)), int(draw.integers(0, 12))) for k in range(420)]
    rows += [(900, None, "A", 5, 1), (901, "u1", "A", 5, None), (902, "u1", "A", None, 1)]
    table = spark.createDataFrame(rows, "review_id bigint, user_id string, product_id string, score int, time_s bigint")
    likes = {}
    for _, user, product, score, time_s in rows:
        if user and score and score >= 4 and time_s is not None:
            likes.setdefault(user, set()).add((time_s, product))
    followers = {}
    for user, own in likes.items():
        for size in (2, 3, 4):
            for chosen in combinations(sorted(own), size):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:], strict=False)):
                    followers.setdefault(tuple(p for _, p in chosen), set()).add(user)
    least = -(-len(likes) * 3 // 10)
    want = {s: len(u) for s, u in followers.items() if len(u) >= least}
    found = {tuple(r.products): r.n_users for r in sequences.frequent_like_sequences(table, 0.3).collect()}
    assert found == want and {len(s) for s in want} == {2, 3, 4}
    assert sequences.frequent_like_sequences(table.where("false")).count() == 0


def test_pairs_of_a_busy_user_are_spread(spark):
    made = [("busy", f"p{k:02}", 40) for k in range(40)] + [("calm", "p01", 2), ("calm", "p07", 2)]
    rows = spark.createDataFrame(made, "user_id string, product_id string, n_likes bigint")
    pairs = itemsets.pairs_of_users(rows, ("product_id",), cell=5)
    found = sorted(map(tuple, pairs.collect()))
    assert found == sorted([*combinations([p for _, p, _ in made[:40]], 2), ("p01", "p07")])


def test_components_of_a_star(spark, monkeypatch):
    edges = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("src"), F.when(F.col("id") % 5 < 4, "hub").otherwise("other").alias("dst"))
    found = affinity.connected_components(edges).groupBy("component_id").count().collect()
    assert {r.component_id: r["count"] for r in found} == {"hub": 4001, "other": 1001}
    joined = affinity._with_minimum(edges.selectExpr("dst AS u", "src AS v"), 5000)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and joined.count() == 5000
    assert {tuple(r) for r in joined.select("u", "m").distinct().collect()} == {("hub", "u0"), ("other", "u1004")}


def test_pairs_of_changed_users(spark):
    draw = np.random.default_rng(2)
    likes = {(f"u{draw.integers(0, 25)}", f"p{min(draw.integers(0, 12), draw.integers(0, 12))}") for _ in range(170)}
    table = spark.createDataFrame(sorted(likes), "user_id string, product_id string")
    every = {(r.user1, r.user2): tuple(r.products) for r in affinity.pairs_by_likes(table).collect()}
    some = spark.createDataFrame([("u3",), ("u7",), ("u7",), ("none",)], "user_id string")
    found = {(r.user1, r.user2): tuple(r.products) for r in affinity.pairs_of_users(table, some).collect()}
    assert found == {pair: shared for pair, shared in every.items() if {"u3", "u7"} & set(pair)} and found


def test_pairs_and_groups_join_no_liked_lists(spark):
    made = [(f"u{k}", f"p{k // 4}{j}", 5) for k in range(12) for j in range(4)]
    reviews = spark.createDataFrame(made, "user_id string, product_id string, score int")
    pairs = affinity.similar_user_pairs(reviews)
    groups = affinity.affinity_groups(pairs)
    lines = affinity.affinity_group_lines(groups)
    for found, n in ((pairs, 18), (groups, 3), (lines, 3)):
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == n


def test_overlaps_do_not_depend_on_blocks(spark, monkeypatch):
    draw = np.random.default_rng(5)
    sets = {f"s{k}": sorted({f"i{min(draw.integers(0, 30, 2))}" for _ in range(draw.integers(1, 12))}) for k in range(60)}
    new = {s: bool(draw.integers(0, 2)) for s in sets}
    table = spark.createDataFrame([(s, i, new[s]) for s, i in sets.items()], "id string, items array<string>, new boolean")
    want = {}
    for a, b in combinations(sorted(sets), 2):
        shared = sorted(set(sets[a]) & set(sets[b]))
        if len(shared) >= 3 and (new[a] or new[b]):
            want[a, b] = (len(sets[a]), len(sets[b]), len(shared), shared)
    for block_items, at_once in ((20_000, 1 << 21), (20, 100), (5, 1)):
        monkeypatch.setattr(overlaps, "BLOCK_ITEMS", block_items)
        found = overlaps.overlapping_sets(table, 3, pairs_at_once=at_once).collect()
        assert len(found) == len(want) and {(r.id1, r.id2): tuple(r)[2:] for r in found} == want


def test_dense_edges_become_stars():
    ends = [(f"u{a}", f"u{b}") for a, b in combinations(range(40), 2) if a % 4 == b % 4] + [("v1", "v2"), ("v3", "v2")]
    batch = pa.RecordBatch.from_arrays([pa.array(e) for e in zip(*ends, strict=True)], ["src", "dst"])
    (stars,) = affinity._stars(iter([batch]))
    found = {}
    for src, dst in zip(*stars.to_pydict().values(), strict=True):
        found.setdefault(dst, {dst}).add(src)
    want = [{f"u{k}" for k in range(r, 40, 4)} for r in range(4)] + [{"v1", "v2", "v3"}]
    assert stars.num_rows == 38 and all(w in found.values() for w in want) and len(found) == 5


def test_links_that_are_stars_need_no_round(spark, monkeypatch):
    def no_round(*_):
        raise AssertionError("nothing is left to do")

    monkeypatch.setattr(affinity, "_large_star", no_round)
    edges = spark.range(1, 400).select((F.col("id") % 7).alias("src"), (F.col("id") + 6).alias("dst")).repartition(5)
    found = affinity.connected_components(edges).collect()
    assert {r.user_id: r.component_id for r in found} == {k: k if k < 7 else (k - 6) % 7 for k in range(406)}


def test_components_of_edges_in_many_tasks(spark):
    draw = np.random.default_rng(3)
    ends = [(int(a), int(a + 7 * draw.integers(1, 4))) for a in draw.permutation(150)]
    edges = spark.createDataFrame(ends, "src long, dst long").repartition(40)
    root = {k: k for pair in ends for k in pair}
    for _ in root:
        before = dict(root)
        for a, b in ends:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = affinity.connected_components(edges).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len(found) == len(root) and {r.user_id: r.component_id for r in found} == root


def test_similar_products_join_no_users(spark):
    made = [(f"u{k}", p, 5) for k in range(5) for p in "abc"] + [("u9", "a", 4), ("u1", "d", 5)]
    reviews = spark.createDataFrame(made, "user_id string, product_id string, score int")
    found = itemsets.similar_products(reviews)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {
        ("a", "c", 5, 5 / 6, 1), ("a", "b", 5, 5 / 6, 2), ("b", "c", 5, 1.0, 1), ("b", "a", 5, 5 / 6, 2), ("c", "b", 5, 1.0, 1), ("c", "a", 5, 5 / 6, 2)
    }


def test_row_code_as_a_table_function(spark):
    def code(time_s, product_id, text):
        if product_id == "bad":
            return [("no year", product_id, text)]
        return [(10 // time_s, product_id, text)] * 2

    made = [(1, 5, "one", "a"), (2, 0, "zero", "b"), (3, 5, "bad", "c")]
    raw = spark.createDataFrame(made, "review_id bigint, time_s bigint, product_id string, review_text string")
    raw.createOrReplaceTempView("made_reviews")
    transform.register_row_code(spark, "made_code", code)
    found = spark.sql(
        "SELECT r.review_id, t.* FROM made_reviews r, LATERAL made_code(r.time_s, r.product_id, r.review_text) t"
    ).collect()
    rows, failures = transform.run_row_code(raw, code)
    assert sorted(tuple(r[1:4]) for r in found if not r.error) == sorted(map(tuple, rows.collect()))
    assert {(r.review_id, r.error) for r in found if r.error} == set(map(tuple, failures.collect()))


def test_loading_accounts_for_every_record(spark, data_root, tmp_path):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    header = lines.where("line_no = 1").first()
    empty = spark.createDataFrame([(10**9, "no-records.csv", 1, header["line"])], lines.schema)
    lines = lines.unionByName(empty)
    valid, bad = parse_files([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    for _ in range(2):  # loading again replaces the table
        found = {r.file_name: tuple(r)[1:] for r in files.load_reviews(spark, lines, str(tmp_path / "t"), str(tmp_path / "q")).collect()}
        for name, counts in found.items():
            own = [r for r in valid if r[0] == name]
            n_bad = sum(r[0] == name for r in bad)
            times = [r[9] for r in own if r[9] is not None]
            want = (len(own) + n_bad, len(own), n_bad, len({r[2] for r in own}), min(times, default=None), max(times, default=None))
            assert counts == want
    assert found["no-records.csv"][0] == 0 and spark.read.parquet(str(tmp_path / "t")).count() == len(valid)


def test_texts_of_other_rows_are_not_shuffled(spark, data_root):
    from revlens.plans import feed

    folder = os.path.join(data_root, "sf0.001")
    checked = feed.validate_review_raw(spark, folder)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in checked.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert shuffles and not any("review_text" in line for line in shuffles)
    ranked = feed.raw_top_products_top_words(spark, folder)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in ranked.splitlines() if "Scan parquet" in line and "review_text" in line]
    assert len(scans) == 1 and "summary" not in scans[0] and "BroadcastHashJoin" in ranked


def test_items_in_every_set_meet_no_pairs():
    # Made-up sets of two items that all hold and one of their own: only the last two share three.
    sizes = np.full(5000, 3)
    items = np.stack([np.zeros(5000, int), np.ones(5000, int), np.minimum(np.arange(2, 5002), 5000)], 1).ravel()
    rare, _, left = overlaps._rarest(items, np.arange(5000) * 3, sizes, 3)
    assert (left == 1).all() and (rare == items[2::3]).all()
    ids = [f"s{k:04}" for k in range(5000)]
    cell = pa.table({"id": ids, "items": [[f"i{i:04}" for i in own] for own in items.reshape(-1, 3)], "row": [0] * 5000, "column": [0] * 5000, "new": [True] * 5000, "first": [True] * 5000})
    (found,) = overlaps._pairs_of_cell(cell, 3, (0, 1), True, 1000)
    assert found.to_pylist() == [{"id1": "s4998", "id2": "s4999", "n1": 3, "n2": 3, "n_shared": 3, "shared": ["i0000", "i0001", "i5000"]}]


def test_groups_equal_their_definition_in_any_blocks(spark, monkeypatch):
    draw = np.random.default_rng(8)
    sets = {f"s{k}": sorted({f"i{min(draw.integers(0, 30, 2))}" for _ in range(draw.integers(1, 14))}) for k in range(60)}
    table = spark.createDataFrame(list(sets.items()), "id string, items array<string>")
    want = {}
    for a, b in combinations(sorted(sets), 2):
        shared = tuple(sorted(set(sets[a]) & set(sets[b])))
        if len(shared) >= 3:
            want.setdefault(shared, set()).update((a, b))
    for block_items in (20, 20_000):
        monkeypatch.setattr(overlaps, "BLOCK_ITEMS", block_items)
        found = overlaps.overlap_groups(table, 3, grouped_pairs=40).collect()
        assert {tuple(r.shared): r.ids for r in found} == {s: sorted(ids) for s, ids in want.items()} and len(found) == len(want)


def test_users_leave_a_cell_once_for_all_pairs_that_share_the_same():
    ids = [f"u{k:03}" for k in range(200)]
    column = lambda value: [value] * len(ids)
    cell = pa.table({"id": ids, "items": column(["a", "b", "c"]), "new": column(True), "first": column(True), "row": column(0), "column": column(0)})
    (found,) = overlaps._groups_of_cell(cell, 3, 1 << 20)
    assert found.to_pylist() == [{"shared": ["a", "b", "c"], "ids": ids}]
