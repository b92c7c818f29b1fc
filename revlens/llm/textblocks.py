"""Words, segments and their hashes for whole batches of texts.

A batch's texts stay one flat array of UTF-8 bytes with one offset per text.
All functions here are array passes over those bytes. Hashes are 64 bits wide:
two different words share one with a chance of about 1 in 10^19, and every
user of these hashes says so where it matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Most texts of a block, so that a text's place in it fits 16 bits.
BLOCK_TEXTS = (1 << 16) - 1
# Bytes hashed at once, so temporary arrays stay small even for one huge text.
HASH_BYTES = 1 << 20

_MULT = 0x9E3779B97F4A7C15
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send whole texts to Python by ``rows`` at a time, unless the session has its own setting.

    Spark's default of 10,000 rows suits numbers; with texts, one batch and its
    copies on both sides take hundreds of megabytes.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, str(rows))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_weights(separators: bytes = b"", fold_case: bool = False) -> np.ndarray:
    """A random 64-bit weight per byte value; 0 for separators, A-Z as a-z if folded."""
    table = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULT))
    if fold_case:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_WEIGHTS = byte_weights(WHITE_SPACE, fold_case=True)


@dataclass
class Block:
    """Some consecutive texts of a batch: rows ``first`` to ``first + n``."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than texts

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``block_bytes``, or one text if longer.

    No block has more than ``BLOCK_TEXTS`` texts.
    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(at, at[low] + block_bytes, "right")) - 1
        high = min(max(high, low + 1), low + BLOCK_TEXTS, len(texts))
        yield Block(low, data[at[low] : at[high]], at[low : high + 1] - at[low])
        low = high


def hash_segments(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``starts[k]:starts[k + 1]`` (the last ends with the data).

    Bytes of weight 0 at the end of a stretch do not change its hash.
    """
    out = np.empty(len(starts), np.uint64)
    powers = np.ones(1, np.uint64)
    low = 0
    while low < len(starts):
        high = max(int(np.searchsorted(starts, starts[low] + HASH_BYTES)), low + 1)
        begin, end = starts[low], starts[high] if high < len(starts) else len(data)
        own = starts[low:high] - begin
        lengths = np.diff(own, append=end - begin)
        if (longest := int(lengths.max())) > len(powers):
            powers = np.full(longest, _MULT, np.uint64)
            powers[0] = 1
            powers = np.cumprod(powers, dtype=np.uint64)
        place = np.arange(end - begin) - np.repeat(own, lengths)
        out[low:high] = np.add.reduceat(weights[data[begin:end]] * powers[place], own)
        low = high
    return mix64(out)


@dataclass
class Words:
    """The words of a block: where each begins, its hash, and each text's first word."""

    starts: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray  # words texts[i]:texts[i + 1] belong to text i

    def counts(self) -> np.ndarray:
        return np.diff(self.texts)


def words(block: Block, weights: np.ndarray = WORD_WEIGHTS) -> Words:
    """The runs of bytes with a weight; a text's end also ends a word."""
    inside = (weights != 0)[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    hashes = hash_segments(block.data, starts, weights) if len(starts) else np.zeros(0, np.uint64)
    return Words(starts, hashes, np.searchsorted(starts, block.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first position in them.

    A text with fewer words gives one shingle, its whole sequence; a text
    without words gives none.
    """
    n = found.counts()
    made = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(at[-1], np.uint64)
    first = np.repeat(found.texts[:-1] - at[:-1], made) + np.arange(at[-1])
    length = np.repeat(np.minimum(n, size), made)
    for k in range(size):
        has = length > k
        here = found.hashes[np.where(has, first + k, 0)] if len(found.hashes) else out
        out += np.where(has, (here + np.uint64(k + 1)) * np.uint64((_MULT * (2 * k + 3)) % (1 << 64) | 1), 0)
    return mix64(out), at
