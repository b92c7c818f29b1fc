"""Users with similar tastes, from the products they like.

A user likes a product when one of their reviews of it scores 4 or more.
``L(u)`` is the set of distinct products ``u`` likes.

*Similar pairs* are users ``u < v`` whose sets share at least three
products; *affinity groups* collect, for each exact shared set ``S``, every
user in a pair whose intersection is exactly ``S``.

Finding pairs compares the liked sets of all users, block by block
(:mod:`revlens.operators.overlaps`). A product that a tenth of all users like makes no
table of its pairs of likers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import overlaps
from revlens.session import cut_lineage


def like_rows(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Review rows that are likes, with a user and a product."""
    return reviews.where(
        (F.col("score") >= min_score) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("user_id", "product_id")


def likes(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Distinct ``(user_id, product_id)`` likes."""
    return like_rows(reviews, min_score).distinct()


def user_liked_products(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Per user with a like: sorted distinct products, their number, and like rows."""
    per_user = like_rows(reviews, min_score).groupBy("user_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products"),
        F.count(F.lit(1)).alias("n_liked_rows"),
    )
    return per_user.select(
        "user_id", "products", F.size("products").cast("bigint").alias("n_products"), "n_liked_rows"
    )


def like_history(current: DataFrame, min_score: int = 4) -> DataFrame:
    """``(user_id, products, times_s, n_likes)``: every liked review of a user in order of time.

    Takes one row per review. Missing times come last and ties go by review id; a
    product liked in several reviews appears once for each.
    """
    liked = current.where((F.col("score") >= min_score) & F.col("user_id").isNotNull())
    entry = F.struct(F.col("time_s").isNull().alias("untimed"), "time_s", "review_id", "product_id")
    per_user = liked.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return per_user.select(
        "user_id",
        F.col("_e.product_id").alias("products"),
        F.col("_e.time_s").alias("times_s"),
        F.size("_e").cast("bigint").alias("n_likes"),
    )


def liked_threshold_counts(reviews: DataFrame, min_likes: int = 3, min_score: int = 4) -> DataFrame:
    """How many users the minimum-likes rule keeps, by distinct products and by rows."""
    per_user = like_rows(reviews, min_score).groupBy("user_id").agg(
        F.count_distinct("product_id").alias("n_products"), F.count(F.lit(1)).alias("n_rows")
    )
    out = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("n_products") >= min_likes).alias("kept_by_products"),
        F.count_if(F.col("n_rows") >= min_likes).alias("kept_by_rows"),
    )
    return out.select(
        F.col("n_users").cast("bigint"),
        F.col("kept_by_products").cast("bigint"),
        (F.col("n_users") - F.col("kept_by_products")).cast("bigint").alias("removed_by_products"),
        F.col("kept_by_rows").cast("bigint"),
    )


def product_liker_counts(reviews: DataFrame, min_likes: int = 3, min_score: int = 4) -> DataFrame:
    """Per liked product: distinct likers, the pairs it alone would make, and likers kept by the rule."""
    pairs = likes(reviews, min_score)
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    tagged = pairs.join(per_user, "user_id")
    out = tagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_likers"),
        F.count_if(F.col("_n") >= min_likes).alias("n_likers_3"),
    )
    return out.select(
        "product_id",
        F.col("n_likers").cast("bigint"),
        F.shiftright(F.col("n_likers") * (F.col("n_likers") - 1), 1).alias("n_pairs"),
        F.col("n_likers_3").cast("bigint"),
    )


def baskets(liked: DataFrame, min_items: int) -> DataFrame:
    """``(id, items)``: the sorted liked products of each user with at least ``min_items``."""
    sets = liked.groupBy(F.col("user_id").alias("id")).agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    return cut_lineage(sets.where(F.size("items") >= min_items), "baskets")


def similar_user_pairs(
    reviews: DataFrame,
    min_score: int = 4,
    min_shared: int = 3,
    max_pairs_per_cell: int = overlaps.PAIRS_AT_ONCE,
) -> DataFrame:
    """``(user1, user2, products, n_shared)`` for users sharing at least ``min_shared`` likes."""
    return pairs_by_likes(likes(reviews, min_score), min_shared, max_pairs_per_cell)


def pairs_by_likes(
    liked: DataFrame, min_shared: int = 3, max_pairs_per_cell: int = overlaps.PAIRS_AT_ONCE
) -> DataFrame:
    """:func:`similar_user_pairs` from distinct ``(user_id, product_id)`` likes."""
    found = overlaps.overlapping_sets(baskets(liked, min_shared), min_shared, pairs_at_once=max_pairs_per_cell)
    return found.select(F.col("id1").alias("user1"), F.col("id2").alias("user2"), F.col("shared").alias("products"), "n_shared")


def pairs_of_users(liked: DataFrame, users: DataFrame, min_shared: int = 3) -> DataFrame:
    """``(user1, user2, products)``: the pairs of :func:`pairs_by_likes` with one of ``users``.

    ``liked`` has all distinct likes of the products that these users like; other rows do
    no harm.
    """
    changed = users.select(F.col("user_id").alias("id"), F.lit(True).alias("new")).distinct()
    sets = baskets(liked, min_shared).join(changed, "id", "left").withColumn("new", F.col("new").isNotNull())
    found = overlaps.overlapping_sets(cut_lineage(sets, "changed-baskets"), min_shared)
    return found.select(F.col("id1").alias("user1"), F.col("id2").alias("user2"), F.col("shared").alias("products"))


def jaccard_user_pairs(
    reviews: DataFrame,
    threshold: tuple[int, int] = (3, 5),
    min_items: int = 3,
    min_score: int = 4,
    max_pairs_per_cell: int = overlaps.PAIRS_AT_ONCE,
) -> DataFrame:
    """``(user1, user2, jaccard)`` for users whose liked sets have Jaccard at least a/b.

    ``threshold`` is the fraction ``(a, b)``, kept as integers so that
    comparing is exact. Only users with ``min_items`` likes take part. The
    result is exact: every pair at or above the threshold, each once.
    """
    a, b = threshold
    # Sets of n items or more with Jaccard >= a/b share at least a*n/b items.
    least = max(1, -(-min_items * a // b))
    sets = baskets(likes(reviews, min_score), min_items)
    found = overlaps.overlapping_sets(sets, least, threshold, listed=False, pairs_at_once=max_pairs_per_cell)
    jaccard = F.col("n_shared") / (F.col("n1") + F.col("n2") - F.col("n_shared"))
    return found.select(F.col("id1").alias("user1"), F.col("id2").alias("user2"), jaccard.alias("jaccard"))


def affinity_groups(pairs: DataFrame) -> DataFrame:
    """``(users, products)``: one row per distinct shared set, users sorted.

    Takes the output of :func:`similar_user_pairs`. ``collect_set`` is
    aggregated partially on the map side, so a set shared by many pairs is
    deduplicated before the one shuffle on the set.
    """
    members = pairs.groupBy("products").agg(F.collect_set("user1").alias("_u1"), F.collect_set("user2").alias("_u2"))
    return members.select(F.sort_array(F.array_union("_u1", "_u2")).alias("users"), "products")


def groups_of_users(reviews: DataFrame, min_score: int = 4, min_shared: int = 3) -> DataFrame:
    """:func:`affinity_groups` of all similar pairs, without a table of the pairs.

    Where many users like the same few products, pairs grow with the square of the users,
    but members of groups do not.
    """
    found = overlaps.overlap_groups(baskets(likes(reviews, min_score), min_shared), min_shared)
    return found.select(F.col("ids").alias("users"), F.col("shared").alias("products"))


def group_order() -> list[Column]:
    """Groups ordered by their first user, then their products."""
    return [F.get("users", 0), F.col("products")]


def affinity_group_lines(groups: DataFrame) -> DataFrame:
    """``line``: users joined by commas, a tab, products joined by commas, in group order."""
    # Sorted as lines, which are smaller than lists of users.
    line = F.concat_ws("\t", F.array_join("users", ","), F.array_join("products", ",")).alias("line")
    first, products = group_order()
    return groups.select(line, first.alias("_first"), products).orderBy("_first", "products").select("line")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: smallest user id of each connected component.

    Alternates the large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) on an edge DataFrame
    ``(src, dst)`` until every edge leads to the smallest node of its component. Each step
    is one aggregation and one join; rounds grow with the log of the graph size,
    not with its diameter. Edges are checkpointed every round. Edges of a node that
    has very many stay where they are (:func:`_with_minimum`). Before the first round and after
    each, every task replaces its edges by stars. So dense graphs shuffle little more than their
    nodes, and edges that are few or nearly stars need no round or one.
    """
    # Both ends get one type, and edges without an end are dropped.
    edges = edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    e = cut_lineage(_starred(edges.mapInArrow(_stars, edges.schema)))
    while not _all_stars(e):
        n_edges = e.count()
        e = cut_lineage(_starred(_small_star(_large_star(e, n_edges), n_edges)))
    # Now every edge points from a node to its component's minimum.
    labels = e.select(F.col("u").alias("user_id"), F.col("v").alias("component_id"))
    roots = e.select(F.col("v").alias("user_id"), F.col("v").alias("component_id"))
    return labels.unionByName(roots).distinct()


def _starred(edges: DataFrame) -> DataFrame:
    """The edges, each once, dealt anew and replaced by the stars of each task."""
    return edges.distinct().mapInArrow(_stars, edges.schema)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v`` only, which is no other edge's ``u``."""
    ends = edges.select(F.col("u").alias("node"), "v").unionByName(edges.select(F.col("v").alias("node"), "v"))
    # A root meets itself only; a node of a star meets one root.
    return ends.groupBy("node").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where("lo < hi").isEmpty()


# Edges that a task replaces by stars at once.
EDGES_AT_ONCE = 1_000_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges with the same components: from each node to the smallest of its component."""
    waiting, n_waiting = [], 0
    for batch in batches:
        waiting.append(batch)
        n_waiting += batch.num_rows
        if n_waiting >= EDGES_AT_ONCE:
            yield _star_edges(pa.Table.from_batches(waiting))
            waiting, n_waiting = [], 0
    if n_waiting:
        yield _star_edges(pa.Table.from_batches(waiting))


def _star_edges(edges: pa.Table) -> pa.RecordBatch:
    ends = pa.concat_arrays(edges.column(0).chunks + edges.column(1).chunks).dictionary_encode()
    # Nodes are numbered in order, so that a smaller number is a smaller node.
    order = pc.sort_indices(ends.dictionary)
    nodes, number = ends.dictionary.take(order), np.argsort(order.to_numpy())
    one, other = number[ends.indices.to_numpy()].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        low = np.minimum(root[one], root[other])
        # The root of either end joins the lower root; then every node looks up its root's root.
        np.minimum.at(root, root[one], low)
        np.minimum.at(root, root[other], low)
        while (root[root] != root).any():
            root = root[root]
    led = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(led)), nodes.take(pa.array(root[led]))], edges.column_names)


# A node is heavy if it has more than this share of all edges.
HEAVY_SHARE = 0.001


def _with_minimum(edges: DataFrame, n_edges: int) -> DataFrame:
    """``(u, v, m)``: every edge with the smallest ``v`` of all edges of its ``u``.

    The minimum of a heavy node is sent to all tasks, so its edges are not gathered in
    one. Each edge is here at most twice, so at most ``2 / HEAVY_SHARE`` nodes are heavy.
    """
    nodes = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_n"))
    heavy = F.col("_n") > max(HEAVY_SHARE * n_edges, 1000)
    few = F.broadcast(nodes.where(heavy).select("u", F.col("m").alias("_m")))
    marked = edges.join(few, "u", "left")
    light = marked.where("_m is null").drop("_m").join(nodes.where(~heavy).drop("_n"), "u")
    return marked.where("_m is not null").withColumnRenamed("_m", "m").unionByName(light)


def _large_star(e: DataFrame, n_edges: int) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    out = _with_minimum(both, n_edges).where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(e: DataFrame, n_edges: int) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    )
    found = _with_minimum(oriented, n_edges)
    out = found.select(F.col("v").alias("u"), "m").unionByName(found.select("u", "m"))
    return out.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def affinity_components(reviews: DataFrame, min_score: int = 4, min_shared: int = 3) -> DataFrame:
    """``(user_id, component_id, component_size)`` over the similar-pairs graph."""
    pairs = similar_user_pairs(reviews, min_score, min_shared)
    comp = connected_components(pairs.select(F.col("user1").alias("src"), F.col("user2").alias("dst")))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component_id").select("user_id", "component_id", "component_size")
