"""A stated set of query vectors against all rows, in blocks that fit one task.

Queries and rows are each dealt into blocks by a hash of their ids, and every pair of
blocks is one group. A block's size is set by its numbers, so memory does not depend on
the tables or on the length of the vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most vector components of one block; a smaller table still gives work to every core.
BLOCK_ENTRIES, LEAST_ENTRIES = 1 << 21, 1 << 18


def integer_vectors(vectors: DataFrame, scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(vec_id, *keep, vector)`` with components ``floor(scale * x)`` of ``embedding``.

    Vectors that are null or hold a null or non-finite component are left out, and
    so are rows without an id.
    """
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return kept.select(F.col("vec_id").cast("bigint"), *keep, F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"))


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """The union of ``search(queries, rows, width)`` over all pairs of blocks.

    Both tables have ``vec_id`` and a list ``vector``; ``width`` is the longest list of all.
    Read both from storage, as they are counted first. ``search`` must accept an empty side.
    """
    n_queries, n_rows = (
        table.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
        for table in (queries, rows)
    )
    width = max(n_queries["width"], n_rows["width"], 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    down = -(-n_queries["n"] * width // BLOCK_ENTRIES) or 1
    entries = n_rows["n"] * width
    across = max(-(-entries // BLOCK_ENTRIES), min(cores, entries // LEAST_ENTRIES), 1)

    def deal(table: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        dealt = table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
        return dealt.groupBy("_queries", "_rows")

    asked = deal(queries, "_queries", down, "_rows", across)
    given = deal(rows, "_rows", across, "_queries", down)
    return asked.cogroup(given).applyInArrow(lambda few, many: search(few, many, width), schema)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; missing last components count as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    if len(vectors):
        vectors = vectors.combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type in which all inner products of two integer matrices are exact."""
    most = np.abs(queries.astype(float)).sum(1).max(initial=0) * np.abs(rows.astype(float)).max(initial=0)
    return np.float32 if most < 2.0**24 else np.float64 if most < 2.0**53 else np.int64


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(row, column)`` of each row's ``k`` largest allowed scores, best first and ties by column."""
    n = scores.shape[1]
    if n > k:
        lowest = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
        least = np.partition(np.where(allowed, scores, lowest), n - k, 1)[:, n - k, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]
