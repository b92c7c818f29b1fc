"""Benchmark passages inside documents, found by the q-gram lemma.

A benchmark item is cut into overlapping segments: long ones, which find an item whose
edits are unevenly spread, and short ones, of which every quote of at least ``QUOTE``
characters holds a whole one. If a stretch of a document is within ``k``
edits of a segment of ``m`` characters, both share at least ``m - q + 1 - k * q``
q-grams, and their offsets differ by at most ``k`` (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length",
2006). So shared q-grams are counted in overlapping bands of diagonals, and only
bands that reach the bound are aligned, within their band. Items too short for edits
are looked up as whole words.

Case, punctuation and white space are ignored: letters and digits are compared,
with one space between runs of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.sequences import ragged
from revlens.llm.textblocks import Block, blocks

Q = 8
SEGMENT = 160
# Length of segments, and from one's start to the next's.
SHAPES = ((SEGMENT, 80), (64, 16))
# Every quote of so many characters holds a segment.
QUOTE = sum(SHAPES[-1]) - 1
# Items with fewer letters and digits are found without edits only.
SHORTEST = 24
# Bytes of items that are searched for in one pass over the documents.
ITEM_BYTES = 16 << 20

_FOLD = np.full(256, 32, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def fold(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compared bytes, each one's place in the block, and each text's first compared byte."""
    data = _FOLD[block.data]
    if len(data):
        # Upper-case letters of Latin-1, two bytes long in UTF-8.
        latin = np.flatnonzero((block.data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        data[latin] += np.uint8(32)
    space = data == 32
    kept = ~space
    kept[1:] |= ~space[:-1]
    heads = block.offsets[:-1][np.diff(block.offsets) > 0]
    kept[heads] = ~space[heads]
    place = np.flatnonzero(kept)
    return data[place], place, np.searchsorted(place, block.offsets)


def _grams(chars: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from every place on as one number."""
    if len(chars) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(chars) - Q + 1, "<u8", np.ascontiguousarray(chars), strides=(1,)).astype(np.uint64)


class LeakFinder:
    """Finds segments of the given items in blocks of documents."""

    def __init__(self, texts: pa.Array, share: float):
        chars, item, begin, size, before = [], [], [], [], 0
        short: dict[int, list[tuple[bytes, int]]] = {}
        for block in blocks(texts):
            own, _, at = fold(block)
            for k in range(block.n):
                text = own[at[k] : at[k + 1]].tobytes().rstrip()
                if len(text) >= SHORTEST:
                    item.append(block.first + k)
                    begin.append(before + at[k])
                    size.append(len(text))
                elif text:
                    short.setdefault(len(text), []).append((text, block.first + k))
            chars.append(own)
            before += len(own)
        self.short = {n: tuple(np.array(x) for x in zip(*sorted(found), strict=True)) for n, found in short.items()}
        self.chars = np.concatenate([*chars, np.zeros(SEGMENT, np.uint8)])
        item, begin, size = (np.array(x, np.int64) for x in (item, begin, size))
        items, starts, lengths = [], [], []
        for longest, step in SHAPES:
            cut = (size > longest) | (longest == SEGMENT)  # the long shape has the shorter items whole
            last = np.maximum(size[cut] - longest, 0)
            n = -(-last // step) + 1
            items.append(np.repeat(item[cut], n))
            starts.append(np.repeat(begin[cut], n) + np.minimum(ragged(np.zeros(len(n), np.int64), n) * step, np.repeat(last, n)))
            lengths.append(np.repeat(np.minimum(size[cut], longest), n))
        shapes = np.cumsum([0, *map(len, items)])  # each shape's first segment
        self.item, self.start, self.length = (np.concatenate(x) for x in (items, starts, lengths))
        self.edits = np.minimum((self.length * share).astype(np.int64), (self.length - Q) // Q)
        self.bound = self.length - Q + 1 - self.edits * Q
        self.band = self.edits + 1
        place = ragged(begin, size - Q + 1)
        grams = _grams(self.chars)[place]
        order = np.argsort(grams, kind="stable")
        self.place = place = place[order]
        # The segments of a shape that hold a whole q-gram follow each other: the first one and how many.
        self.holders = []
        for a, b in zip(shapes, shapes[1:], strict=False):
            low = np.searchsorted(self.start[a:b] + self.length[a:b], place + Q)
            n = np.searchsorted(self.start[a:b], place, "right") - low
            self.holders.append(((a + low).astype(np.int32), n.astype(np.int8)))
        self.grams, self.first, self.times = np.unique(grams[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, len(self.grams).bit_length() + 5))
        self.known = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, block: Block) -> tuple[np.ndarray, ...]:
        """Text, item, first byte, end byte and edits of the best match of each pair that has one.

        The best is the longest segment, then the one with fewest edits.
        """
        chars, place, at = fold(block)
        found = [*self._passages(chars, at), *self._whole_words(chars, at)]
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        text, item, length, first, last, edits = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((first, edits, -length, item, text))
        text, item, first, last, edits = (x[order] for x in (text, item, first, last, edits))
        best = np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])])[: len(text)]
        begin = block.offsets[text[best]]
        return text[best], item[best], place[first[best]] - begin, place[last[best] - 1] + 1 - begin, edits[best]

    def _whole_words(self, chars: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Where the short items stand between white space or punctuation."""
        if not self.short or not len(chars):
            return
        edge = np.ones(len(chars) + 1, bool)
        edge[1:-1] = (chars[1:] == 32) | (chars[:-1] == 32)
        edge[at] = True
        # Scripts written without spaces, and typographic quotes, have characters of three bytes or more.
        for lead, size in ((0xE0, 3), (0xF0, 4)):
            wide = np.flatnonzero((chars >= lead) & (chars < lead + 16))
            edge[wide] = edge[np.minimum(wide + size, len(chars))] = True
        begins = np.flatnonzero(edge[:-1] & (chars != 32))
        ends = at[np.searchsorted(at, begins, "right")]  # of the text
        for size, (words, items) in self.short.items():
            here = begins[begins + size <= ends]
            here = here[edge[here + size]]
            own = np.ascontiguousarray(chars[here[:, None] + np.arange(size)]).view(f"S{size}").ravel()
            low = np.searchsorted(words, own)
            n = np.searchsorted(words, own, "right") - low
            first = np.repeat(here, n)
            text = np.searchsorted(at, first, "right") - 1
            yield text, items[ragged(low, n)], np.full(len(first), size), first, first + size, np.zeros(len(first), np.int64)

    def _passages(self, chars: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Segments that stand in the texts with few enough edits."""
        if not len(self.grams) or len(chars) < Q:
            return
        grams = _grams(chars)
        hit = self.known[self._slot(grams)]
        # A match has its shared q-grams in one stretch; places without that many near are left out.
        reach = SEGMENT + int(self.band.max())
        total = np.concatenate([[0], np.cumsum(hit, dtype=np.int32)])
        near = np.minimum(np.arange(0, len(grams) + reach, reach), len(grams))
        dense = np.diff(total[near]) > 0
        few = total[near[np.minimum(np.arange(len(dense)) + 2, len(near) - 1)]] - total[near[np.maximum(np.arange(len(dense)) - 1, 0)]]
        dense &= few >= self.bound.min()
        here = np.flatnonzero(hit & np.repeat(dense, np.diff(near)))
        if not len(here):
            return
        known = np.minimum(np.searchsorted(self.grams, grams[here]), len(self.grams) - 1)
        real = self.grams[known] == grams[here]
        here, known = here[real], known[real]
        times = self.times[known]
        there = ragged(self.first[known], times)
        diagonal = np.repeat(here, times) - self.place[there] + SEGMENT
        n_bands = (len(chars) + 2 * SEGMENT) // int(self.band.min()) + 3
        for first, times in self.holders:
            n = times[there]
            segment = ragged(first[there], n)
            key = segment * n_bands + (np.repeat(diagonal, n) + self.start[segment]) // self.band[segment]  # never negative
            key, count = np.unique(key, return_counts=True)
            # Each band is counted with the next one.
            count[:-1] += np.where(key[1:] == key[:-1] + 1, count[1:], 0)
            key = key[count >= self.bound[key // n_bands]]
            segment = key // n_bands
            low = key % n_bands * self.band[segment] - SEGMENT
            for k in range(0, len(key), 4096):
                yield self._align(chars, at, segment[k : k + 4096], low[k : k + 4096])

    def _align(self, chars: np.ndarray, at: np.ndarray, segment: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fewest edits between each segment and a stretch of one text on diagonals from ``low`` on."""
        # The text is the one that holds the middle of the stretch.
        middle = np.clip(low + self.band[segment] + self.length[segment] // 2, 0, len(chars) - 1)
        most = int(self.edits[segment].max())
        width = 4 * most + 3
        low = low - most
        text = np.searchsorted(at, middle, "right") - 1
        across = np.arange(width)
        step = 1 << 40  # one edit; below it, the place where the stretch begins
        begin = low[:, None] + across
        cost = np.where((begin >= at[text][:, None]) & (begin <= at[text + 1][:, None]), begin, 1000 * step)
        for k in range(int(self.length[segment].max())):
            here = low[:, None] + across + k
            inside = (here >= at[text][:, None]) & (here < at[text + 1][:, None])
            other = chars[np.clip(here, 0, len(chars) - 1)] != self.chars[self.start[segment] + k][:, None]
            new = cost + np.where(inside, other * step, 1000 * step)
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + step)
            new = np.minimum.accumulate(new - across * step, 1) + across * step
            cost = np.where((k < self.length[segment])[:, None], new, cost)
        end = cost.argmin(1)
        best = cost[np.arange(len(cost)), end]
        edits, first = best // step, best % step
        last = low + end + self.length[segment]
        good = (edits <= self.edits[segment]) & (last > first) & (last <= len(chars))
        found = (text, self.item[segment], self.length[segment], first, last, edits)
        return tuple(x[good] for x in found)


def _passes(benchmark: DataFrame, share: float) -> Iterator[tuple[pa.Array, LeakFinder]]:
    """Ids and a finder for each part of the benchmark, none much over ``ITEM_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).dropDuplicates().orderBy("item_id", "text").toArrow()
        yield part["item_id"].combine_chunks(), LeakFinder(part["text"].combine_chunks(), share)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.08) -> DataFrame:
    """``(doc_id, item_id, first_byte, end_byte, edits)``: items that stand in documents.

    One row for each pair of a document and an item that it holds or quotes with at
    most ``share`` edits per character. A quote counts from ``QUOTE`` letters, digits
    and spaces on, a shorter item if it stands there whole, and one of fewer than
    ``SHORTEST`` only as whole words without edits. The span, in bytes of the text, is
    that of the longest segment found, of at most ``SEGMENT`` characters.
    Items without letters or digits match nothing.
    Documents without a match have no row. Null texts match nothing, repeated
    document rows give repeated results, repeated items one; other columns are
    not read.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, item_id bigint, first_byte bigint, end_byte bigint, edits int"
    out = None
    for ids, finder in _passes(benchmark, share):
        shared = documents.sparkSession.sparkContext.broadcast((ids, finder))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, finder = shared.value
            for batch in batches:
                for block in blocks(batch.column(1), 2 << 20):
                    text, item, first, last, edits = finder.find(block)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(block.first + text)),
                            ids.take(pa.array(item)),
                            pa.array(first),
                            pa.array(last),
                            pa.array(edits.astype(np.int32)),
                        ],
                        names=["doc_id", "item_id", "first_byte", "end_byte", "edits"],
                    )

        found = rows.mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.08) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; see :func:`benchmark_leaks`."""
    text = documents.columns.index("text")
    for _, finder in _passes(benchmark, share):
        shared = documents.sparkSession.sparkContext.broadcast(finder)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(text), 1 << 20):
                    clean = np.ones(block.n, bool)
                    clean[shared.value.find(block)[0]] = False
                    yield batch.slice(block.first, block.n).filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
