"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are folded to lower-case letters, with everything else as a space, and
every run of one to three characters is counted in one of a fixed number of
buckets. Counts per language are summed over the whole corpus by Spark. Only the
finished matrix of log probabilities, buckets times languages, goes to the tasks
that score texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textblocks import Block, blocks

BUCKETS = 1 << 14
ORDERS = 3
BLOCK_BYTES = 1 << 20
# Most languages of one model: bounds the matrix at 512 MB, and real label sets at far less.
MAX_LANGUAGES = 4096


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _letters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of a block, and each text's first position in them."""
    text = block.data.tobytes().decode("utf-8", "replace")
    heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    at = heads[block.offsets]
    if len(text) != at[-1]:  # bytes that aren't UTF-8: count characters text by text
        ends = block.offsets
        texts = [block.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]
        text, at = "".join(texts), np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    return _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)], at


def _grams(chars: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For each order the bucket of the n-gram at every character; BUCKETS where a text ends first."""
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    value = np.zeros(len(chars), np.uint32)
    over = np.zeros(len(chars), bool)
    ends = at[1:][np.diff(at) > 0]
    for k in range(ORDERS):
        value[: len(chars) - k] += (chars[k:] + np.uint32(1)) * np.uint32((0x9E3779B1 * (2 * k + 1)) & 0xFFFFFFFF)
        if k:
            over[np.maximum(ends - k, 0)] = True  # a shorter text's positions all are over already
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        bucket = (mixed >> shift).astype(np.int64)
        bucket[over] = BUCKETS
        yield bucket


@dataclass
class LanguageModel:
    """``scores[k]`` has the log probability of every bucket in ``languages[k]``, last a 0."""

    languages: list[str]
    prior: np.ndarray
    scores: np.ndarray

    def classify(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's best language, -1 without letters, and its posterior."""
        best, score = np.full(block.n, -1), np.zeros(block.n)
        chars, at = _letters(block)
        full = np.flatnonzero(np.diff(at) > 0)
        if not len(full) or not self.languages:
            return best, score
        total = np.zeros((len(self.languages), len(full)))
        for bucket in _grams(chars, at):
            for k, row in enumerate(self.scores):
                total[k] += np.add.reduceat(row[bucket], at[full])
        # Overlapping n-grams tell the same thing up to ORDERS times.
        total = total / ORDERS + self.prior[:, None]
        chance = np.exp(total - total.max(0))
        chance /= chance.sum(0)
        seen = np.add.reduceat((chars != 32).astype(np.int64), at[full]) > 0
        best[full[seen]] = total.argmax(0)[seen]
        score[full[seen]] = chance.max(0)[seen]
        return best, score


def learn_languages(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to ``text`` and ``lang`` of all given documents.

    Rows without a text, a letter or a language teach nothing. Without any
    labelled row the model knows no language and calls every text ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def leave() -> Iterator[pa.RecordBatch]:
            for lang, n in sums.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at])],
                    names=["lang", "bucket", "n"],
                )
            sums.clear()

        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0), BLOCK_BYTES):
                chars, at = _letters(block)
                own, lang = np.unique(codes[block.first : block.first + block.n], return_inverse=True)
                which = np.repeat(lang, np.diff(at)) * (BUCKETS + 2)
                n = sum(np.bincount(which + g, minlength=len(own) * (BUCKETS + 2)) for g in _grams(chars, at))
                n = n.reshape(len(own), BUCKETS + 2)
                n[:, BUCKETS] = 0
                n[:, BUCKETS + 1] = np.bincount(lang, minlength=len(own))  # texts
                for k, row in zip(own, n, strict=True):
                    sums[names[k]] = sums.get(names[k], 0) + row
                if len(sums) > 256:
                    yield from leave()
        yield from leave()

    labelled = documents.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counts = labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
    rows = counts.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} values of lang; they can't all be languages")
    table = np.zeros((len(rows), BUCKETS + 2))
    for k, own in enumerate(rows["counts"]):
        pairs = own.values
        table[k, pairs.field("bucket").to_numpy()] = pairs.field("n").to_numpy()
    texts = table[:, BUCKETS + 1]
    scores = np.zeros((len(rows), BUCKETS + 1))
    grams = table[:, :BUCKETS] + smoothing
    scores[:, :BUCKETS] = np.log(grams / grams.sum(1, keepdims=True))
    return LanguageModel(rows["lang"].to_pylist(), np.log(texts / max(texts.sum(), 1)), scores)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the likeliest language of each text and its probability.

    ``und`` with score 0 where the text is null or has no letter. Repeated rows
    stay, and only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                best, score = model.classify(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents whose text is in a known language with at least ``min_score``, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text), BLOCK_BYTES):
                best, score = shared.value.classify(block)
                yield batch.slice(block.first, block.n).filter(pa.array((best >= 0) & (score >= min_score)))

    return documents.mapInArrow(keep, documents.schema)
