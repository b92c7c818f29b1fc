"""Pairs of sets that share many items, such as users who like the same products.

Sets are dealt into blocks, and every two blocks meet in one cell, where their sets are
compared with arrays. So a set is shuffled once per block, however many others it meets,
and no candidate pair is ever shuffled: besides the sets, only found pairs leave a cell.
The number of blocks grows with the square root of all items, and so do the items of a cell.

Two sets that share ``least`` items also share one that is not among the ``least - 1`` most
frequent of either. So in a cell only the lists of sets for such rarer items are read, a few sets
at a time, and the pairs met there are compared in full. This is exact, and an item in
very many sets costs little, as it is among the most frequent of nearly all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# A table of n items is dealt into the square root of n / BLOCK_ITEMS blocks.
BLOCK_ITEMS = 20_000
# Pairs of sets that are met at once, once for each rarer item that they share.
PAIRS_AT_ONCE = 1 << 21
# Slots that tell which items a set may hold, for all sets of a cell.
HELD_SLOTS = 1 << 23
# Found pairs that leave a cell as one batch.
BATCH_PAIRS = 50_000
# Found pairs of a cell that are grouped by what they share at once.
GROUPED_PAIRS = 1 << 20


def overlapping_sets(
    sets: DataFrame,
    least: int,
    jaccard: tuple[int, int] = (0, 1),
    listed: bool = True,
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """``(id1, id2, n1, n2, n_shared, shared)`` for sets sharing ``least`` items, each pair once with ``id1 < id2``.

    Takes ``(id, items)`` with distinct sorted strings, stored so that reading them twice is
    cheap. ``n1`` and ``n2`` are the sizes of the sets. ``jaccard`` is the fraction ``(a, b)`` that
    the Jaccard index of a pair must reach. Without ``listed``, ``shared`` is left out. If there is
    a column ``new``, only pairs with a new set are found.
    """
    schema = "id1 string, id2 string, n1 int, n2 int, n_shared bigint" + (", shared array<string>" if listed else "")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pairs_of_cell(pa.Table.from_batches(batches), least, jaccard, listed, pairs_at_once)

    return _cells(sets).applyInArrow(meet, schema)


def overlap_groups(sets: DataFrame, least: int, grouped_pairs: int = GROUPED_PAIRS) -> DataFrame:
    """``(shared, ids)``: what sets share, if ``least`` items or more, and all sets of a pair that shares exactly that.

    Takes the same sets as :func:`overlapping_sets`. Pairs are grouped in the cell that finds
    them, so a set leaves it once for all its pairs that share the same. Both lists are sorted.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _groups_of_cell(pa.Table.from_batches(batches), least, grouped_pairs)

    # Dealt by what is shared first, so that no task gathers lists that it then has to pass on.
    parts = _cells(sets).applyInArrow(meet, "shared array<string>, ids array<string>").repartition("shared")
    return parts.groupBy("shared").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))


def _cells(sets: DataFrame) -> GroupedData:
    """The sets of every two blocks, grouped by cell."""
    n_items = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    n_blocks = max(1, math.ceil(math.sqrt(n_items / BLOCK_ITEMS)))
    new = F.col("new") if "new" in sets.columns else F.lit(True)
    own = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    dealt = sets.select("id", "items", new.alias("new"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"))
    dealt = dealt.select(
        F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "id", "items", "new", (F.col("own") <= F.col("other")).alias("first")
    )
    # As many partitions as cells, as the work of a cell is more than its size tells.
    cells = dealt.repartition(n_blocks * (n_blocks + 1) // 2, "row", "column")
    return cells.groupBy("row", "column")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class _Cell:
    """The sets of two blocks, with their items as numbers."""

    def __init__(self, rows: pa.Table):
        # In order of their ids, so that a smaller number is a smaller id.
        self.rows = rows = rows.take(pc.sort_indices(rows["id"])).combine_chunks()
        self.ids, lists = (pa.concat_arrays(rows[c].chunks) for c in ("id", "items"))
        coded = lists.flatten().dictionary_encode()
        self.items, self.names = coded.indices.to_numpy(), coded.dictionary
        self.sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)

    def overlaps(self, least: int, jaccard: tuple[int, int], at_once: int) -> Iterator[tuple[np.ndarray, ...]]:
        """``(one, other, n_shared, items)`` for some pairs at a time, with ``one < other``."""
        items, sizes, n_names = self.items, self.sizes, len(self.names)
        starts = np.cumsum(sizes) - sizes
        new, first = (self.rows[c].to_numpy() for c in ("new", "first"))
        same_block = self.rows["row"][0] == self.rows["column"][0]
        if same_block:
            meetings = [(new, np.ones(len(sizes), bool))]
        else:
            meetings = [(first & new, ~first), (first & ~new, ~first & new)]
        rarest = _rarest(items, starts, sizes, least)
        keys = np.sort(np.repeat(np.arange(len(sizes)) * n_names, sizes) + items)
        # Most items that a set does not hold are told by one look here.
        held = np.zeros(HELD_SLOTS, bool)
        held[keys % HELD_SLOTS] = True
        for ones, others in meetings:
            for one, other, shared, item in _overlaps(items, starts, sizes, rarest, keys, held, np.flatnonzero(ones), np.flatnonzero(others), new if same_block else None, n_names, least, jaccard, at_once):
                yield np.minimum(one, other), np.maximum(one, other), shared, item


def _pairs_of_cell(rows: pa.Table, least: int, jaccard: tuple[int, int], listed: bool, at_once: int) -> Iterator[pa.RecordBatch]:
    cell = _Cell(rows)
    for found in _together(cell.overlaps(least, jaccard, at_once), BATCH_PAIRS):
        yield _batch(found, cell, listed)


def _groups_of_cell(rows: pa.Table, least: int, grouped_pairs: int) -> Iterator[pa.RecordBatch]:
    cell = _Cell(rows)
    for found in _together(cell.overlaps(least, (0, 1), PAIRS_AT_ONCE), grouped_pairs):
        yield from _groups(found, cell)


def _together(found: Iterator[tuple[np.ndarray, ...]], n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The found pairs, joined until there are ``n`` or more."""
    held, n_held = [], 0
    for part in found:
        held.append(part)
        n_held += len(part[0])
        if n_held >= n:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, n_held = [], 0
    if n_held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _groups(found: tuple[np.ndarray, ...], cell: _Cell) -> Iterator[pa.RecordBatch]:
    """Found pairs by what they share, one batch for each number of shared items."""
    one, other, shared, item = found
    starts = np.cumsum(shared) - shared
    n_sets, n_names = len(cell.sizes), len(cell.names)
    for size in np.unique(shared):
        own = np.flatnonzero(shared == size)
        number, below = np.zeros(len(own), np.int64), 1
        for k in range(size):
            # Numbers are made small again before they could overflow.
            if below > (1 << 62) // n_names:
                number = np.unique(number, return_inverse=True)[1]
                below = len(own)
            number = number * n_names + item[starts[own] + k]
            below *= n_names
        first, number = np.unique(number, return_index=True, return_inverse=True)[1:]
        member = np.sort(np.concatenate([number * n_sets + one[own], number * n_sets + other[own]]))
        group, member = np.divmod(member[np.diff(member, prepend=-1) > 0], n_sets)
        products = item[(starts[own[first]][:, None] + np.arange(size)).ravel()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * size, pa.int32()), cell.names.take(pa.array(products))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(group, np.arange(len(first) + 1)), pa.int32()), cell.ids.take(pa.array(member))),
            ],
            names=["shared", "ids"],
        )


def _rarest(items: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set without its ``least - 1`` most frequent items: items, starts and sizes.

    Of ``least`` items that two sets share, the rarest is left in both.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    by_count = np.lexsort((items, np.bincount(items)[items], owner))
    place = np.arange(len(items)) - np.repeat(starts, sizes)
    left = np.maximum(sizes - least + 1, 0)
    return items[by_count[place < np.repeat(left, sizes)]], np.cumsum(left) - left, left


def _overlaps(items, starts, sizes, rarest, keys, held, ones, others, twice, n_names, least, jaccard, at_once):
    """``(one, other, n_shared, items)`` for a few of ``ones`` at a time; ``items`` holds the shared ones, pair after pair.

    ``twice`` marks the sets that are in ``ones`` and ``others``, if any are.
    """
    if not len(ones) or not len(others):
        return
    rare, rare_starts, rare_sizes = rarest
    # The sets of ``others`` that hold each item among their rarest, item after item.
    listed = rare[_ranges(rare_starts[others], rare_sizes[others])]
    holders = np.repeat(others, rare_sizes[others])[np.argsort(listed, kind="stable")]
    n_holders = np.bincount(listed, minlength=n_names)
    first_holder = np.cumsum(n_holders) - n_holders
    own = rare[_ranges(rare_starts[ones], rare_sizes[ones])]
    owner = np.repeat(ones, rare_sizes[ones])
    met = np.cumsum(n_holders[own])
    a, b = jaccard
    begin = 0
    while begin < len(own):
        # Items of one set stay together, so that a pair is met in one step only.
        before = met[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(met, before + at_once, "right")))
        end = int(np.searchsorted(owner, owner[end - 1], "right")) if end < len(own) else end
        n = n_holders[own[begin:end]]
        one, other = np.repeat(owner[begin:end], n), holders[_ranges(first_holder[own[begin:end]], n)]
        begin = end
        if twice is not None:
            # Two such sets meet twice, and each meets itself.
            once = (one < other) | ((one > other) & ~twice[other])
            one, other = one[once], other[once]
        pair = np.sort(one * len(sizes) + other)
        pair = pair[np.diff(pair, prepend=-1) > 0]
        for low in range(0, len(pair), max(1, at_once // 8)):
            one, other = np.divmod(pair[low : low + max(1, at_once // 8)], len(sizes))
            # The items of the smaller set are looked up in the larger.
            small, large = np.where(sizes[one] <= sizes[other], (one, other), (other, one))
            item = items[_ranges(starts[small], sizes[small])]
            wanted = np.repeat(large * n_names, sizes[small]) + item
            at = np.repeat(np.arange(len(one)), sizes[small])
            maybe = np.flatnonzero(held[wanted % HELD_SLOTS])
            maybe = maybe[np.bincount(at[maybe], minlength=len(one))[at[maybe]] >= least]
            place = np.minimum(np.searchsorted(keys, wanted[maybe]), len(keys) - 1)
            hit = maybe[keys[place] == wanted[maybe]]
            shared = np.bincount(at[hit], minlength=len(one))
            enough = (shared >= least) & (shared * (a + b) >= (sizes[one] + sizes[other]) * a)
            yield one[enough], other[enough], shared[enough], item[hit[enough[at[hit]]]]


def _batch(found: tuple[np.ndarray, ...], cell: _Cell, listed: bool) -> pa.RecordBatch:
    one, other, shared, item = found
    ids, sizes = cell.ids, cell.sizes
    columns = {
        "id1": ids.take(pa.array(one)), "id2": ids.take(pa.array(other)),
        "n1": pa.array(sizes[one].astype(np.int32)), "n2": pa.array(sizes[other].astype(np.int32)), "n_shared": pa.array(shared.astype(np.int64)),
    }
    if listed:
        offsets = np.concatenate(([0], np.cumsum(shared))).astype(np.int32)
        columns["shared"] = pa.ListArray.from_arrays(pa.array(offsets), cell.names.take(pa.array(item)))
    return pa.RecordBatch.from_pydict(columns)
