"""Best-fit packing of documents into training sequences by the sum of squares.

Documents of mixed lengths go into sequences of a fixed capacity. A document is
placed where the sum, over all residual gaps, of the squared number of open
sequences with that gap grows least (Csirik, Johnson, Kenyon, Orlin, Shor and
Weber, "On the sum-of-squares algorithm for bin packing", 2006). This keeps
gaps of every size in stock, so most sequences end up exactly full. Documents
are taken longest first; those in sequences that stayed open are then packed
once more, each into the tightest gap.

Lengths are tiny next to texts, so texts are encoded where they are read and
only one narrow row per piece moves. Pieces are dealt by a hash over groups of
a set size: more data means more groups, not larger ones.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.encoder import encoder
from revlens.llm.textblocks import blocks
from revlens.session import cut_lineage

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Pieces packed together by one task.
GROUP_PIECES = 1 << 17


def cut_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut lengths into pieces of ``capacity``; only a first piece may be shorter.

    Returns the piece lengths and the number of pieces of each length.
    """
    n = np.maximum(-(-lengths // capacity), 1)
    out = np.full(int(n.sum()), capacity, np.int64)
    out[np.cumsum(n) - n] = lengths - (n - 1) * capacity
    return out, n


def token_pieces(
    documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int | None = 2
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every text's token ids, cut to ``capacity``.

    ``vocabulary`` is the content of a ``tokenizers`` file. ``ids`` holds
    little-endian unsigned 32-bit ids and ends, in a text's last piece, with
    ``end_id``. Joining a document's pieces in order gives all its ids back. A
    null text counts as empty and gives one piece, empty if there is no end id.
    Repeated rows are documents of their own; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, at = own.encode(block)
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                length, n = cut_lengths(np.diff(at), capacity)
                place = np.concatenate([[0], np.cumsum(length)])
                doc = np.repeat(np.arange(block.n), n)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                made = pa.Array.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer((place * 4).tobytes()), data]
                )
                first = np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + doc)),
                        pa.array((np.arange(len(length)) - np.repeat(first, n)).astype(np.int32)),
                        pa.array(place[:-1] - at[doc]),
                        pa.array(length),
                        made.cast(pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size, all between 1 and ``capacity``."""
    count = np.zeros(capacity + 1, np.int64)  # open bins by gap
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    place = np.zeros(len(sizes), np.int64)
    gaps: list[int] = []
    unused = np.iinfo(np.int64).max
    for k in np.argsort(-sizes, kind="stable"):
        size = int(sizes[k])
        gap = capacity - size
        if gap:
            # Half of what each gap in stock adds to the sum; filling a gap only takes away.
            cost = np.where(count[size:capacity] > 0, count[:gap] - count[size:capacity] + 1, unused)
            if count[size]:
                cost[0] = -count[size]
            left = int(cost.argmin())
            if cost[left] <= count[gap]:
                count[size + left] -= 1
                place[k] = stock[size + left].pop()
                gap = left
            else:
                place[k] = len(gaps)
                gaps.append(0)
        else:
            place[k] = len(gaps)
            gaps.append(0)
        gaps[place[k]] = gap
        if gap:
            count[gap] += 1
            stock[gap].append(int(place[k]))
    still_open = np.flatnonzero(np.array(gaps)[place] > 0) if gaps else np.zeros(0, np.int64)
    room: list[tuple[int, int]] = []
    n = len(gaps)
    for k in still_open[np.argsort(-sizes[still_open], kind="stable")]:
        size = int(sizes[k])
        i = bisect_left(room, (size, -1))
        if i < len(room):
            gap, place[k] = room.pop(i)
        else:
            gap, place[k] = capacity, n
            n += 1
        if gap > size:
            insort(room, (gap - size, int(place[k])))
    return place


def pack(items: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Rows of a sequence stand without gaps from offset 0 and never exceed
    ``capacity``; a row that alone is longer has a sequence of its own. A row
    whose length is null or under 1 takes no part and gets nulls. All other
    columns are kept, but for a clashing ``sequence_id`` or ``offset``, which
    are replaced. Rows are packed in groups of about ``group_pieces``.
    """
    items = cut_lineage(items.drop("sequence_id", "offset"))
    n_groups = max(1, round(items.count() / group_pieces))
    schema = T.StructType(
        [*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows["length"].fill_null(0).to_numpy().astype(np.int64)
        real = np.flatnonzero(size > 0)
        bins = sum_of_squares(np.minimum(size[real], capacity), capacity)
        order = np.argsort(bins, kind="stable")
        begins = np.cumsum(size[real][order]) - size[real][order]
        new = np.diff(bins[order], prepend=-1) > 0
        sequence, offset = np.zeros((2, len(size)), np.int64)
        sequence[real] = bins + (key[0].as_py() << 40)
        offset[real[order]] = begins - np.maximum.accumulate(np.where(new, begins, 0))
        rows = rows.drop_columns("_group")
        for name, values in (("sequence_id", sequence), ("offset", offset)):
            rows = rows.append_column(name, pa.array(values, mask=size <= 0))
        return rows

    dealt = items.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)
