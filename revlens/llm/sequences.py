"""Training files of packed token ids, by best-fit decreasing.

Each output row is one row of an id matrix: ``capacity`` ids, the cumulative
lengths of the segments in it, and position ids that start again at 0 with each
segment. Documents longer than a row are cut and none of their ids is lost.

Texts are encoded and packed by the task that reads them, so nothing is
shuffled. A task holds a window of a set number of tokens. When it is full, its
pieces are packed longest first, each into the fullest row that still has room
for it, found by descending a segment tree over the residual capacities. Rows
then leave the task, except the emptiest few, whose pieces join the next window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.encoder import encoder
from revlens.llm.packing import cut_lengths
from revlens.llm.textblocks import blocks

ROWS = (
    "sequence_id bigint, n_tokens int, ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)
WINDOW_TOKENS = 1 << 22
# Rows of a full window that wait for more pieces.
KEPT_ROWS = 64


class CapacityTree:
    """Open rows by residual capacity, with a count per subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, gap: int, row: int) -> None:
        self.rows[gap].append(row)
        node = self.leaves + gap
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the smallest gap of at least ``size``, and its gap."""
        node = self.leaves + size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        gap = node - self.leaves
        while node:
            self.counts[node] -= 1
            node >>= 1
        return self.rows[gap].pop(), gap


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each size, all between 1 and ``capacity``."""
    tree = CapacityTree(capacity)
    place = np.zeros(len(sizes), np.int64)
    n = 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        row, gap = tree.take(size) or (n, capacity)
        n += row == n
        place[k] = row
        if gap > size:
            tree.add(gap - size, row)
    return place


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions ``starts[k]`` to ``starts[k] + lengths[k]``, one stretch after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def packed_sequences(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 2,
    pad_id: int = 0,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """One row per packed sequence, ready to be written as training files.

    ``ids`` and ``position_ids`` hold ``capacity`` little-endian unsigned
    numbers of 16 bits, or of 32 if the vocabulary or the capacity needs
    them; after ``n_tokens`` they are padded with ``pad_id`` and 0. Segment
    ``k`` takes positions ``cu_seqlens[k]`` to ``cu_seqlens[k + 1]``, comes from
    document ``doc_ids[k]`` and begins at that document's token
    ``doc_starts[k]``. Each text ends with ``end_id``; a null text counts as
    empty and is that id alone. Repeated rows are documents of their own, other
    columns are not read, and a table without rows gives none.
    """

    def width(most: int) -> str:
        return "<u2" if most < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        id_type = width(max(own.tokenizer.get_vocab_size(), end_id, pad_id))
        number = TaskContext.get().partitionId() << 33
        # The window: ids of all pieces, and for each its document, start there and length.
        ids: list[np.ndarray] = []
        docs: list[pa.Array] = []
        starts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, docs, starts, sizes, held, number
            if not sizes:
                return
            every, size, start = np.concatenate(ids), np.concatenate(sizes), np.concatenate(starts)
            doc, begin = pa.concat_arrays(docs), np.cumsum(size) - size
            row = best_fit_decreasing(size, capacity)
            fill = np.bincount(row, size).astype(np.int64)
            leaving = np.ones(len(fill), bool)
            if not last and len(fill) > KEPT_ROWS:
                leaving[np.argsort(fill, kind="stable")[:KEPT_ROWS]] = False
            order = np.argsort(row, kind="stable")
            order = order[leaving[row[order]]]
            rows = np.flatnonzero(leaving)
            cuts = np.searchsorted(row[order], rows)
            for low in range(0, len(rows), 512):
                high = min(low + 512, len(rows))
                own_pieces = order[cuts[low] : cuts[high] if high < len(rows) else len(order)]
                n = np.bincount(np.searchsorted(rows[low:high], row[own_pieces]), minlength=high - low)
                yield batch_of(every, begin, size, start, doc, own_pieces, n, fill[rows[low:high]], number + low)
            number += len(rows)
            stay = np.flatnonzero(~leaving[row])
            ids = [every[ragged(begin[stay], size[stay])]]
            docs, starts, sizes = [doc.take(pa.array(stay))], [start[stay]], [size[stay]]
            held = len(ids[0])

        def batch_of(every, begin, size, start, doc, pieces, n, fill, number) -> pa.RecordBatch:
            rows = len(n)
            length = size[pieces]
            own_ids = np.full((rows, capacity), pad_id, id_type)
            positions = np.zeros((rows, capacity), width(capacity))
            inside = np.arange(capacity) < fill[:, None]
            own_ids[inside] = every[ragged(begin[pieces], length)]
            positions[inside] = ragged(np.zeros(len(pieces), np.int64), length)
            heads = np.concatenate([[0], np.cumsum(n)])
            # One more boundary than segments in each row: a 0 in front of the running lengths.
            ends = np.cumsum(length) - np.repeat(np.cumsum(fill) - fill, n)
            bounds = np.insert(ends, heads[:-1], 0).astype(np.int32)
            fixed = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
            at = lambda x: pa.array(x.astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(number, number + rows)),
                    pa.array(fill.astype(np.int32)),
                    fixed(own_ids),
                    fixed(positions),
                    pa.ListArray.from_arrays(at(heads + np.arange(rows + 1)), pa.array(bounds)),
                    pa.ListArray.from_arrays(at(heads), doc.take(pa.array(pieces))),
                    pa.ListArray.from_arrays(at(heads), pa.array(start[pieces])),
                ],
                names=["sequence_id", "n_tokens", "ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"],
            )

        for batch in batches:
            for block in blocks(batch.column(1)):
                got, at = own.encode(block)
                got = np.insert(got, at[1:], end_id)
                at = at + np.arange(len(at))
                size, n = cut_lengths(np.diff(at), capacity)
                doc = np.repeat(np.arange(block.n), n)
                ids.append(got)
                docs.append(batch.column(0).take(pa.array(block.first + doc)))
                starts.append(np.cumsum(size) - size - at[doc])
                sizes.append(size)
                held += len(got)
                if held >= window_tokens:
                    yield from flush(False)
        yield from flush(True)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ROWS)
