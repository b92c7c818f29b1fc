"""The best items for every user under a model of factors, where a score is an inner product.

Users and items are dealt into parts, and every two parts meet in one cell, which holds a
bounded number of both. A cell multiplies blocks of factors and keeps the best scores only;
the best of all cells are merged by a window. Every item that a user does not know yet is
considered: one is left out early only if the lengths of the factors rule it out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most users and items of a part, but for the unevenness of hashing.
PART_USERS, PART_ITEMS = 1 << 15, 1 << 17
# Users and items whose scores are held at once.
USERS_AT_ONCE, ITEMS_AT_ONCE = 512, 2048
# Items that give a first bound of the best scores.
FIRST_ITEMS = 512


def best_items(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``(user, item, score, place)``: the ``n`` best items that each user does not know, ties by item.

    Takes ``(id, features, known)`` for users, ``known`` being the items to leave out, and
    ``(id, features)`` for items; ids are integers.
    """
    rows, columns = (max(1, math.ceil(t.count() / most)) for t, most in ((users, PART_USERS), (items, PART_ITEMS)))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        placed = table.select("*", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), every)
        # As many partitions as cells at least, as the work of a cell is more than its size tells.
        return placed.repartition(2 * rows * columns, "row", "column")

    def meet(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return _best_of_cell(ours, theirs, n)

    left, right = dealt(users, "row", rows, "column", columns), dealt(items, "column", columns, "row", rows)
    cells = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    found = cells.applyInArrow(meet, "user int, item int, score float")
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(features), -1)


def _best_of_cell(users: pa.Table, items: pa.Table, n: int) -> pa.Table:
    found = []
    if len(users) and len(items):
        factors = _matrix(items["features"])
        lengths = np.linalg.norm(factors, axis=1)
        # Items with long factors come first, as they can score highest.
        order = np.argsort(-lengths, kind="stable")
        ids = items["id"].to_numpy()[order]
        by_id = np.argsort(ids)
        for low in range(0, len(users), USERS_AT_ONCE):
            some = users.slice(low, USERS_AT_ONCE)
            known = some["known"].combine_chunks()
            owner = np.repeat(np.arange(len(some)), known.value_lengths().fill_null(0).to_numpy())
            wanted = known.flatten().to_numpy()
            place = by_id[np.minimum(np.searchsorted(ids, wanted, sorter=by_id), len(ids) - 1)]
            here = ids[place] == wanted
            row, at, score = _best(_matrix(some["features"]), factors[order], lengths[order], ids, owner[here], place[here], n)
            found.append((some["id"].to_numpy()[row], ids[at], score))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
    types = (pa.int32(), pa.int32(), pa.float32())
    return pa.table({name: pa.array(c, t) for name, c, t in zip(("user", "item", "score"), columns, types, strict=True)})


def _best(users, items, lengths, ids, owner, known, n) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Users, items and scores of the ``n`` best items of each user but ``known[i]`` of ``owner[i]``."""
    least = np.full(len(users), np.finfo(np.float32).min)  # the score that an item must reach
    # Lengths are rounded, so a little more is allowed.
    reach = np.linalg.norm(users, axis=1) * 1.0001 + 1e-6
    row, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    for low in range(0, len(items), ITEMS_AT_ONCE):
        some = items[low : low + ITEMS_AT_ONCE]
        open_ = np.flatnonzero(reach * lengths[low] >= least)
        if not len(open_):
            break
        scores = users[open_] @ some.T
        number = np.full(len(users), -1)
        number[open_] = np.arange(len(open_))
        mine = (known >= low) & (known < low + len(some)) & (number[owner] >= 0)
        scores[number[owner[mine]], known[mine] - low] = -np.inf
        if not low and len(some) > n:
            first = scores[:, : max(FIRST_ITEMS, n + 1)]
            least = np.maximum(least, np.partition(first, first.shape[1] - n, axis=1)[:, first.shape[1] - n])
        # Later on, few users find a better item in a block.
        hit = np.flatnonzero(scores.max(axis=1) >= least[open_])
        one, other = np.divmod(np.flatnonzero(scores[hit] >= least[open_[hit], None]), len(some))
        one = hit[one]
        row, at, score = (np.concatenate(x) for x in ((row, open_[one]), (at, other + low), (score, scores[one, other])))
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, at, score = (x[rank < n] for x in (row, at, score))
        last = rank[rank < n] == n - 1
        least[row[last]] = score[last]
    return row, at, score
