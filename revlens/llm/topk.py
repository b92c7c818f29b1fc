"""Exact top-k inner products by no-random-access aggregation.

Every vector component is a sorted list over the candidates (Fagin, Lotem and
Naor, "Optimal aggregation algorithms for middleware", 2003). A query reads each list
from the end that raises its score, a part at a time. An entry that it has read counts
in full; one that it has not lies between the last value read and the end of the list.
So every candidate's score has an upper and a lower bound, kept as sums to which each
part adds what it narrows. A candidate whose upper bound is below the query's k-th best
lower bound cannot qualify and leaves this query. When few are left, the query stops
reading and their final scores are resolved.

Queries meet all candidates in blocks (:mod:`revlens.llm.vectorblocks`); a query's best
of every block are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vectorblocks import best, exact_type, matrix, meet
from revlens.session import cut_lineage

# How far the lists are read after each part.
PARTS = (0.5, 0.75, 0.875, 0.9375)
# Queries that read their lists side by side.
TOGETHER = 128


def _known(rows: np.ndarray, lists: np.ndarray, part: float) -> tuple[np.ndarray, np.ndarray]:
    """The most and the least that each entry can be, for readers from the top and from the bottom."""
    depth = int(part * (len(lists) - 1))
    high, low = lists[len(lists) - 1 - depth], lists[depth]
    most = np.hstack([np.maximum(rows, high), np.minimum(rows, low)])
    least = np.hstack([np.where(rows >= high, rows, lists[0]), np.where(rows <= low, rows, lists[-1])])
    return most, least


def search(queries: np.ndarray, rows: np.ndarray, lists: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Which candidates each query still has to resolve, and the share of its lists that it has read.

    ``lists`` are the sorted columns of ``rows``; ``alive`` marks the candidates of each query.
    """
    # Positive weights read from the top, negative ones from the bottom.
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    alive, read = alive.copy(), np.zeros(len(queries))
    columns = np.arange(len(rows))
    before, bounds = None, np.zeros((2, len(queries), len(rows)), rows.dtype)
    for part in PARTS:
        reading = alive.sum(1) > 8 * k
        if not reading.any():
            break
        read[reading] = part
        left = alive[:, columns][reading].any(0)
        columns, bounds = columns[left], bounds[:, :, left]
        known = _known(rows[columns], lists, part)
        for side in (0, 1):
            news = known[side] if before is None else known[side] - before[side][left]
            bounds[side] += weights @ news.T
        before = known
        own = alive[:, columns]
        least = np.where(own, bounds[1], -np.inf if bounds.dtype.kind == "f" else np.iinfo(bounds.dtype).min)
        enough = np.partition(least, -k, 1)[:, -k] if len(columns) > k else least.min(1, initial=0)
        alive[np.ix_(reading, columns)] &= (bounds[0] >= enough[:, None])[reading]
    read[alive.sum(1) > 8 * k] = 1.0
    return alive, read


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score, read_share)``: each query's ``k`` largest inner products.

    Both tables hold ``vec_id`` and an integer ``vector``, as from
    :func:`revlens.llm.vectorblocks.integer_vectors`. A query's own id is no candidate; ties go to the smaller
    id; there are fewer rows if there are fewer candidates. Repeated rows count once.
    ``read_share`` is the largest share of the lists that the query read in any block.
    """
    vectors = cut_lineage(vectors.dropDuplicates(["vec_id"]), "vectors")
    queries = cut_lineage(queries.dropDuplicates(["vec_id"]), "queries")

    def best_of_block(asked: pa.Table, given: pa.Table, width: int) -> pa.Table:
        given = given.sort_by("vec_id")
        query_ids, ids = (t["vec_id"].to_numpy() for t in (asked, given))
        own, rows = matrix(asked["vector"], width), matrix(given["vector"], width)
        exact = exact_type(2 * own, rows)  # differences of two entries are summed as well
        own, rows = own.astype(exact), rows.astype(exact)
        lists = np.sort(rows, 0)
        found = [[np.zeros(0)] for _ in range(4)]
        for low in range(0, len(own) if len(rows) else 0, TOGETHER):
            part = slice(low, low + TOGETHER)
            alive, read = search(own[part], rows, lists, query_ids[part, None] != ids, k)
            columns = np.flatnonzero(alive.any(0))
            scores = own[part] @ rows[columns].T
            row, column = best(scores, alive[:, columns], k)
            for out, values in zip(found, (query_ids[part][row], ids[columns[column]], scores[row, column], read[row]), strict=True):
                out.append(values)
        types = {"query_id": np.int64, "vec_id": np.int64, "score": np.int64, "read_share": float}
        return pa.table({name: np.concatenate([v.astype(t) for v in values]) for (name, t), values in zip(types.items(), found, strict=True)})

    found = meet(queries, vectors, best_of_block, "query_id bigint, vec_id bigint, score bigint, read_share double")
    falling = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(falling))
    ranked = ranked.withColumn("read_share", F.max("read_share").over(Window.partitionBy("query_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "read_share")
