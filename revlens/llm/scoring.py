"""Log-likelihood of whole documents under a recurrent language model of the corpus.

Spark counts every word of the training documents. The counts give the unigram
baseline, the model's vocabulary and the chances of rare words within their class.
The network (:mod:`revlens.llm.gru`) is trained by many tasks at once, each on its
own documents from the same start, and their parameters are averaged after each
round. Every training document takes part in one round.

Words are handled as 64-bit keys whose last six bits are a class given by the word's
last two bytes. That is the class of a rare word: word endings tell languages and
kinds of text apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.gru import RARE_TOKENS, TOKENS, WORDS, GatedModel
from revlens.llm.textblocks import WORD_WEIGHTS, Block, blocks, mix64, words
from revlens.session import cut_lineage

# Most words whose counts go to every task (4 MB); the counts of all others are joined.
FREQUENT = 1 << 18
ROUNDS = 3
LANES, STEPS = 256, 12
END = np.uint64(0xE0D0F7E87)  # the key of the token that ends a text
SCORED_TOKENS = 1 << 21
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def token_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every text's words and end, and each text's first position in them."""
    found = words(block)
    keys = found.hashes
    if len(keys):
        size = np.add.reduceat((WORD_WEIGHTS != 0)[block.data], found.starts, dtype=np.int64)
        last = found.starts + size - 1
        ending = _LOWER[block.data[last]] * np.uint64(256) + _LOWER[block.data[last - (size > 1)]]
        keys = (keys & ~np.uint64(RARE_TOKENS - 1)) | (mix64(ending) & np.uint64(RARE_TOKENS - 1))
    return np.insert(keys, found.texts[1:], END), found.texts + np.arange(block.n + 1)


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def token_counts(documents: DataFrame) -> DataFrame:
    """``(key, c)``: how often every token occurs in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys, c = np.unique(token_keys(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(c)], names=["key", "c"])

    return _rows(documents).mapInArrow(count, "key bigint, c bigint").groupBy("key").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Frequent tokens by key, and the sums that turn counts into chances."""

    keys: np.ndarray  # sorted
    counts: np.ndarray
    token: np.ndarray  # the model's token, or -1 for words that it knows by class only
    rare_total: np.ndarray  # per class: smoothed count of all rare words
    total: float  # smoothed count of all tokens

    def __post_init__(self) -> None:
        # Finds most keys in one step; two keys may share a slot.
        self.slots = np.zeros(1 << 20, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(self.keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(44)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places in ``self.keys``, -1 for others."""
        place = self.slots[self._slot(keys)].astype(np.int64)
        other = np.flatnonzero(self.keys[place] != keys)
        near = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        place[other] = np.where(self.keys[near] == keys[other], near, -1)
        return place

    def tokens(self, keys: np.ndarray, place: np.ndarray) -> np.ndarray:
        own = np.where(place >= 0, self.token[place], -1)
        return np.where(own >= 0, own, WORDS + (keys & np.uint64(RARE_TOKENS - 1)).astype(np.int64))


def read_vocabulary(counts: DataFrame) -> tuple[Vocabulary, GatedModel, int]:
    """The vocabulary of a counts table, an untrained model of it and the number of tokens."""
    # The lowest count that at most FREQUENT words reach, from a histogram of a few hundred rows.
    steps = counts.groupBy(F.floor(F.log2("c") * 8).cast("int").alias("step")).agg(F.count(F.lit(1)).alias("n"))
    n, least = 0, 1 << 10
    for row in sorted(steps.collect(), reverse=True):
        n += row["n"]
        if n > FREQUENT:
            break
        least = row["step"]
    own_step = F.floor(F.log2("c") * 8) >= least
    end = int(END)
    frequent = counts.where(own_step | (F.col("key") == end)).orderBy(F.desc("c"), "key").toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    c = frequent["c"].to_numpy()
    if END not in keys:
        keys, c = np.append(keys, END), np.append(c, 0)
    rank = np.arange(len(keys))
    place = int(np.flatnonzero(keys == END)[0])
    if place >= WORDS:  # the model always knows the end
        rank[place], rank[WORDS - 1] = WORDS - 1, place
    token = np.where(rank < WORDS, rank, -1)
    by_class = F.col("key").bitwiseAND(RARE_TOKENS - 1).alias("group")
    sums = np.zeros((2, RARE_TOKENS))
    for row in counts.groupBy(by_class).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("n")).collect():
        sums[:, row["group"]] = row["c"], row["n"]
    n_tokens, n_distinct = int(sums[0].sum()), int(sums[1].sum())
    known = token >= 0
    group = (keys[known] & np.uint64(RARE_TOKENS - 1)).astype(np.int64)
    sums -= [np.bincount(group, c[known], RARE_TOKENS), np.bincount(group, c[known] > 0, RARE_TOKENS)]
    of_tokens = np.concatenate([np.zeros(WORDS), sums[0]])
    of_tokens[token[known]] = c[known]
    order = np.argsort(keys)
    vocabulary = Vocabulary(keys[order], c[order], token[order], sums[0] + 0.1 * (sums[1] + 1), n_tokens + 0.1 * (n_distinct + 1))
    return vocabulary, GatedModel(of_tokens), n_tokens


def _windows(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a stream of texts into ``LANES`` lanes and read them side by side.

    Each lane reaches at least the first token of the next, so every token is read.
    """
    lanes = max(min(LANES, len(tokens) // (2 * STEPS)), 1)
    width = min(-(-len(tokens) // lanes) + 1, len(tokens))
    stream = tokens[np.linspace(0, len(tokens) - width, lanes).astype(np.int64)[:, None] + np.arange(width)]
    for low in range(0, width - 1, STEPS):
        yield stream[:, low : low + STEPS + 1], np.full(lanes, low > 0, np.float32)


def train(documents: DataFrame, vocabulary: Vocabulary, model: GatedModel) -> GatedModel:
    """Train on all documents, in rounds of parallel training and averaging."""
    context = documents.sparkSession.sparkContext
    words_ = context.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys, at = token_keys(block)
                tokens = words_.value.tokens(keys, words_.value.find(keys)).astype(np.uint16)
                parts = [tokens[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["tokens"])

    encoded = cut_lineage(_rows(documents).mapInArrow(encode, "tokens binary"), "training-tokens")
    encoded = encoded.withColumn("turn", F.pmod(F.xxhash64("tokens"), F.lit(ROUNDS)))
    size = len(model.flat())
    chunk = 1 << 14
    for turn in range(ROUNDS):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = None, 0
            for batch in batches:
                tokens = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16).astype(np.int64)
                if len(tokens) > 1:
                    if own is None:
                        own = GatedModel(np.zeros(TOKENS))
                        own.load(start.value.flat())
                    own.train(_windows(tokens))
                    seen += len(tokens)
            if own is not None:
                values = own.flat()
                parts = [values[k : k + chunk].tobytes() for k in range(0, size, chunk)]
                weight = pa.array([float(seen)] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(parts), dtype=np.int32)), weight, pa.array(parts, pa.binary())],
                    names=["part", "weight", "parameters"],
                )

        def average(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            weight: dict[int, float] = {}
            for batch in rows:
                for part, w, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    total[part] = total.get(part, 0) + w * np.frombuffer(values, np.float32).astype(float)
                    weight[part] = weight.get(part, 0) + w
            parts = sorted(total)
            means = [(total[p] / weight[p]).astype(np.float32).tobytes() for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([weight[p] for p in parts], pa.float64()), pa.array(means, pa.binary())],
                names=["part", "weight", "parameters"],
            )

        schema = "part int, weight double, parameters binary"
        trained = encoded.where(F.col("turn") == turn).select("tokens").mapInArrow(learn, schema)
        # Each part of the parameters is averaged by one task, which holds only the running sum.
        means = trained.repartition("part").mapInArrow(average, schema).orderBy("part").toArrow()
        if len(means):
            model.load(np.frombuffer(b"".join(means["parameters"].to_pylist()), np.float32))
    return model


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.

    Words are runs without ASCII white space, A-Z lower-cased; every text ends with
    one more token. Documents for which ``held_out`` is false or null teach the
    model. ``base_score`` is the log10 probability under smoothed token counts,
    ``score`` under the model, ``n_known`` the number of tokens that occur in
    training. A null text counts as empty and has the end alone. Repeated rows stay;
    without training rows all chances are those of an untrained model.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    learning = documents.where(~held_out)
    counts = cut_lineage(token_counts(learning), "token-counts")
    vocabulary, model, n_tokens = read_vocabulary(counts)
    model = train(learning, vocabulary, model)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    schema = "row bigint, doc_id bigint, held_out boolean, key bigint, n_tokens bigint, n_known bigint, base double, score double"
    names = [x.split()[0] for x in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        first = int(vocabulary.tokens(np.array([END]), vocabulary.find(np.array([END])))[0])
        row = TaskContext.get().partitionId() << 33
        weight = np.log10(vocabulary.counts + 0.1)
        held: list[tuple] = []

        def leave() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate([x[2] for x in held]).astype(np.int64)
            sizes = np.concatenate([np.diff(x[3]) for x in held])
            chance = model.score(tokens, np.concatenate([[0], np.cumsum(sizes)]), first) / np.log(10)
            done = 0
            for own, ids, _, at, sums in held:
                part = chance[done : done + len(ids)]
                done += len(ids)
                none = pa.nulls(len(ids), pa.int64())
                n = np.diff(at)
                values = [own, *ids.columns, none, n, sums[0].astype(np.int64), sums[1], part + sums[2]]
                yield pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in values], names=names)
            held.clear()

        n_held = 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys, at = token_keys(block)
                place = vocabulary.find(keys)
                tokens = vocabulary.tokens(keys, place)
                text = np.repeat(np.arange(block.n), np.diff(at))
                rare = place < 0
                total = lambda v: np.bincount(text, v, block.n)
                counted = np.where(rare, 0.0, weight[place])
                by_class = tokens >= WORDS
                # Within its class a rare word has its smoothed share of the class's count.
                inside = counted - np.log10(vocabulary.rare_total)[np.where(by_class, tokens - WORDS, 0)]
                sums = [
                    total(~rare & (vocabulary.counts[place] > 0)),
                    total(counted) - np.diff(at) * np.log10(vocabulary.total),
                    total(np.where(by_class, inside, 0.0)),
                ]
                own = np.arange(row, row + block.n)
                row += block.n
                ids = batch.slice(block.first, block.n).select(["doc_id", "held_out"])
                held.append((own, ids, tokens.astype(np.uint16), at, sums))
                n = int(rare.sum())
                others = [pa.nulls(n, t) for t in (pa.int64(), pa.bool_())]
                numbers = [pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[text[rare]]), *others, pa.array(keys[rare].view(np.int64)), *numbers], names=names
                )
                n_held += len(tokens)
                if n_held >= SCORED_TOKENS:
                    yield from leave()
                    n_held = 0
        if held:
            yield from leave()

    every = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out.alias("held_out"))
    scored = cut_lineage(every.mapInArrow(score, schema), "scores")
    rare = scored.where("key is not null").select("row", "key").join(counts, "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("rare_sum"), F.count("c").alias("rare_known")
    )
    out = scored.where("key is null").join(rare, "row", "left")
    more = F.coalesce("rare_sum", F.lit(0.0))
    return out.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
