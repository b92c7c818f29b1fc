"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores of pairs are packed into keys of anchor, falling score and id. One shuffle
deals the keys by anchor and sorts them, so a task reads each anchor's pairs from the
best down as a stream. A positive opens a window of scores below its own; negatives that
fall into open windows are emitted at once, and a window closes when it has enough or
the scores have fallen below it. No anchor's pairs are ever held together.

Anchors meet all rows in blocks of a set size. A first pass finds each anchor's
positives. With their windows known, the second keeps, per block, only the few pairs
that can be in the result, so the sorted shuffle grows with anchors and blocks and not
with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.vectorblocks import best, exact_type, matrix, meet
from revlens.session import cut_lineage

# Anchors scored at once, so that a task holds few scores.
SCORED = 128
PAIR = "anchor_id bigint, vec_id bigint, score bigint"


def _pairs(anchor: list[np.ndarray], row: list[np.ndarray], score: list[np.ndarray]) -> pa.Table:
    none = np.zeros(0, np.int64)
    columns = (np.concatenate([none, *values]).astype(np.int64) for values in (anchor, row, score))
    return pa.table(dict(zip(("anchor_id", "vec_id", "score"), columns, strict=True)))


def _scored(anchors: pa.Table, rows: pa.Table, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Some anchors at a time: which ones, their scores, and which rows share their label and their id."""
    left, right = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    exact = exact_type(left, right)
    left, right = left.astype(exact), right.astype(exact).T
    ids, labels = ([t[name].to_numpy() for t in (anchors, rows)] for name in ("vec_id", "label"))
    for low in range(0, len(left), SCORED):
        part = slice(low, low + SCORED)
        yield part, left[part] @ right, labels[0][part, None] == labels[1], ids[0][part, None] == ids[1]


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables hold ``vec_id``, a whole number as ``label`` and a list of integers as
    ``vector``; scores are inner products, ties go to the smaller id. An anchor's positives are
    its ``positives`` best other rows of its label. For each of them, its ``negatives`` best
    rows of other labels are returned whose score is ``least`` to ``most`` percent of the
    positive's; ``rank`` counts them from 1. There are fewer rows if fewer qualify, and none
    for a positive with a score below 0. Rows without an id, label or vector take no part, and
    rows with the same id count once, by their largest label and vector.
    """

    def staged(table: DataFrame) -> DataFrame:
        whole = table.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector").dropna()
        one = whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("own"))
        return cut_lineage(one.select("vec_id", "own.label", "own.vector"), "labelled-vectors")

    def find_positives(own: pa.Table, others: pa.Table, width: int) -> pa.Table:
        found = [], [], []
        others = others.sort_by("vec_id")
        ids = [t["vec_id"].to_numpy() for t in (own, others)]
        for part, scores, alike, itself in _scored(own, others, width):
            row, column = best(scores, alike & ~itself, positives)
            for out, values in zip(found, (ids[0][part][row], ids[1][column], scores[row, column]), strict=True):
                out.append(values)
        return _pairs(*found)

    def find_negatives(own: pa.Table, others: pa.Table, width: int) -> pa.Table:
        """Of one block, every pair that is among the first in some window of its anchor."""
        found = [], [], []
        others = others.sort_by("vec_id")
        ids = [t["vec_id"].to_numpy() for t in (own, others)]
        windows = [[(-(-p * least // 100), p * most // 100) for p in given] for given in own["scores"].to_pylist()]
        for part, scores, alike, _ in _scored(own, others, width):
            low, high = (np.array([f(w[side] for w in given) for given in windows[part]]) for f, side in ((min, 0), (max, 1)))
            row, column = np.nonzero(~alike & (scores >= low[:, None]) & (scores <= high[:, None]))
            falling = -scores[row, column]
            order = np.lexsort((column, falling, row))
            column, falling = column[order], falling[order]
            ends = np.searchsorted(row, np.arange(len(low) + 1))  # already in order of their anchors
            for k, given in enumerate(windows[part]):
                own_scores, kept = falling[ends[k] : ends[k + 1]], set()
                for a, b in given:
                    at = int(np.searchsorted(own_scores, -b))
                    kept.update(range(at, min(at + negatives, int(np.searchsorted(own_scores, -a, "right")))))
                places = ends[k] + np.array(sorted(kept), np.int64)
                for out, values in zip(
                    found, (np.full(len(places), ids[0][part][k]), ids[1][column[places]], -falling[places]), strict=True
                ):
                    out.append(values)
        return _pairs(*found)

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of each open window: positive, its score, negatives so far
        for batch in batches:
            found = []
            for own, score, is_negative, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not is_negative:
                    windows.append([other, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]
                for window in windows:
                    if 100 * score <= most * window[1]:
                        window[2] += 1
                        found.append((own, window[0], window[2], other, window[1], score))
            columns = zip(*found, strict=True) if found else [()] * len(out_schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, out_schema.types, strict=True)], schema=out_schema)

    names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    out_schema = pa.schema([(name, pa.int32() if name == "rank" else pa.int64()) for name in names])
    rows, anchors = staged(rows), staged(anchors)
    falling = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    first = meet(anchors, rows, find_positives, PAIR).withColumn("place", F.row_number().over(falling))
    first = cut_lineage(first.where(F.col("place") <= positives).drop("place"), "positives")
    windows = first.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    others = meet(cut_lineage(anchors.join(windows, "vec_id"), "anchors"), rows, find_negatives, PAIR)
    pairs = first.withColumn("is_negative", F.lit(False)).union(others.withColumn("is_negative", F.lit(True)))
    # A positive stands before negatives of its score, as one of score 0 has them in its window.
    key = ["anchor_id", F.desc("score"), "is_negative", "vec_id"]
    sorted_pairs = pairs.repartition("anchor_id").sortWithinPartitions(*key).select("anchor_id", "score", "is_negative", "vec_id")
    return sorted_pairs.mapInArrow(open_windows, ", ".join(f"{n} {'int' if n == 'rank' else 'bigint'}" for n in names))
