"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch (Ertl, "SetSketch:
filling the gap between MinHash and HyperLogLog", VLDB 2021) has one register per
hash function: the smallest exponential value among the shingles, rounded to a
power of a base near 1 and cut to a range. Equal sets have equal registers, and
similar sets share many.

1. Documents with equal sets become one class, its smallest id standing for all.
2. Bands of registers are hashed; classes that share a band are candidates.
   With the default bands, two sets of Jaccard index 0.8 miss each other with a
   chance of 0.3 %, and of 0.85 with 4 in 100,000.
3. In every band, all members are compared with one pivot, not with each other.
   The joint likelihood of two sketches drops pairs far below the threshold; the
   rest is decided on the full shingle sets. Linked classes are merged.
4. Classes that share a band and are still apart may be linked without the pivot.
   They are joined by their rarest shingles: sets that reach the threshold share one
   of the first few, and its place in both bounds what they can have in common
   (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
   detection", 2008). No link is lost to the choice of pivots, and a group whose
   members are not alike enough makes few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textblocks import Block, blocks, mix64, shingles, words
from revlens.operators.affinity import connected_components
from revlens.session import cut_lineage

BANDS = 32
BAND_REGISTERS = 8
REGISTERS = BANDS * BAND_REGISTERS
# Base and rate of the registers: values of sets of 1 to 10^18 shingles fit 16 bits.
BASE, RATE, TOP = 1.02, 20.0, (1 << 16) - 1
_FACTORS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mix64(np.arange(1001, 1001 + BAND_REGISTERS, dtype=np.uint64)) | np.uint64(1)
# Ids up to this number go to every task; beyond it, both sides of a join are dealt by id.
BROADCAST_IDS = 1 << 21
# Cells that count how many sets hold a shingle.
CELLS = 1 << 20


def _distinct(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Distinct values of every text, each as the text's place in 16 bits and the hash's upper 48."""
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    keys = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _text_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(48)).astype(np.int64)


def _registers(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Registers of the sets that begin at ``heads`` in ``values``."""
    out = np.empty((len(heads), REGISTERS), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(values * factor, heads)
        exponential = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
        out[:, k] = np.clip(np.floor(2000 - np.log(exponential) / np.log(BASE)), 0, TOP)
    return out


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, registers)``; the last three are null for empty sets.

    ``set_a`` and ``set_b`` together are a 128-bit digest of the shingle set.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 20):
                hashes, begins = shingles(words(block), size)
                # Sorting both ends of the hashes tells sets apart by all 64 bits.
                upper, lower = _distinct(hashes, begins), _distinct(hashes << np.uint64(16), begins)
                n = np.bincount(_text_of(upper), minlength=block.n)
                full = np.flatnonzero(n)
                at = np.full(block.n, -1)
                at[full] = np.arange(len(full))
                digests, registers = np.zeros((2, 0), np.int64), []
                if len(full):
                    digests = [
                        np.add.reduceat(mix64(keys << np.uint64(16)), np.searchsorted(_text_of(keys), full)).view(np.int64)
                        for keys in (upper, lower)
                    ]
                    registers = [r.tobytes() for r in _registers(hashes, begins[full])]
                place = pa.array(at, mask=at < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.n),
                        pa.array(n),
                        *(pa.array(d).take(place) for d in digests),
                        pa.array(registers, pa.binary()).take(place),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary")


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(len(registers), REGISTERS)


def band_keys(classes: DataFrame) -> DataFrame:
    """``(band, doc_id, n_shingles)``: a row for each band of each sketch."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(2)).reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
            keys = mix64((values * _BAND_FACTORS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            row = pa.array(np.repeat(np.arange(len(values)), BANDS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(row), batch.column(1).take(row)],
                names=["band", "doc_id", "n_shingles"],
            )

    return classes.select("doc_id", "n_shingles", "registers").mapInArrow(
        band, "band bigint, doc_id bigint, n_shingles bigint"
    )


def likely_jaccard(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard index of sketch pairs with known set sizes.

    The likelihood of how many registers are larger on either side is evaluated
    on a grid of 101 values.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    jaccard = np.linspace(0, 1, 101) * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    over, under = chance(u - v * jaccard), chance(v - u * jaccard)
    same = np.maximum(1 - over - under, 1e-12)
    fit = more * np.log(over) + less * np.log(under) + (a.shape[1] - more - less) * np.log(same)
    return jaccard[np.arange(len(a)), fit.argmax(1)]


def _similar_sketches(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that may reach the threshold, six standard errors allowed."""
    least = percent / 100
    least -= 6 * (least * (1 - least) / REGISTERS) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 2048):
                part = batch.slice(low, 2048)
                n_a, n_b = (part.column(k).to_numpy().astype(float) for k in (2, 3))
                likely = likely_jaccard(_matrix(part.column(4)), _matrix(part.column(5)), n_a, n_b)
                yield part.select(["a", "b"]).filter(pa.array(likely >= least))

    own = [sketched.select(*(F.col(c).alias(c + s) for c in ("doc_id", "n_shingles", "registers"))) for s in "12"]
    both = pairs.join(own[0], F.col("a") == F.col("doc_id1")).join(own[1], F.col("b") == F.col("doc_id2"))
    return both.select("a", "b", "n_shingles1", "n_shingles2", "registers1", "registers2").mapInArrow(
        keep, "a bigint, b bigint"
    )


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left in blocks(batch.column(2), 1 << 20):
                for right in blocks(batch.column(3).slice(left.first, left.n), 1 << 20):
                    low = left.first + right.first
                    ends = left.offsets[right.first : right.first + right.n + 1]
                    same = Block(0, left.data[ends[0] : ends[-1]], ends - ends[0])
                    keys = [_distinct(*shingles(words(x), size)) for x in (same, right)]
                    keys.append(np.intersect1d(*keys, assume_unique=True))
                    in_a, in_b, both = (np.bincount(_text_of(k), minlength=right.n) for k in keys)
                    good = (both > 0) & (100 * both >= percent * (in_a + in_b - both))
                    yield batch.slice(low, right.n).select(["a", "b"]).filter(pa.array(good))

    own = [texts.select(F.col("doc_id").alias("doc_id" + s), F.col("text").alias("text" + s)) for s in "12"]
    both = pairs.join(own[0], F.col("a") == F.col("doc_id1")).join(own[1], F.col("b") == F.col("doc_id2"))
    return both.select("a", "b", "text1", "text2").mapInArrow(keep, "a bigint, b bigint")


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, sent to all tasks if their number is small enough."""
    small = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if small else ids, "doc_id", how)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents linked by similar texts.

    Words are runs without ASCII white space, A-Z lower-cased. Two documents are
    linked if their sets of ``size``-word shingles have a Jaccard index of at
    least ``percent`` hundredths; a text with fewer words is one shingle.
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null texts and texts without words have no shingle and no link.
    Repeated rows stay, and rows with one id are one document; a null id has a
    null component. Other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketched = cut_lineage(sketches(documents, size), "sketches")
    key = ["set_a", "set_b", "n_shingles"]
    classes = cut_lineage(
        sketched.where("registers is not null and doc_id is not null")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")),
        "classes",
    )
    bands = band_keys(classes)
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    members = cut_lineage(bands.join(shared.select("band"), "band", "left_semi"), "members")
    ids = cut_lineage(members.select("doc_id").distinct(), "ids")
    own = cut_lineage(with_ids(classes.drop("set_a", "set_b"), ids), "registers")
    texts = cut_lineage(with_ids(documents, ids), "texts")
    component = _linked_classes(members, own, texts, size, percent)
    out = sketched.drop("registers").join(classes.select(*key, F.col("doc_id").alias("class")), key, "left")
    out = out.join(component.withColumnRenamed("user_id", "class"), "class", "left")
    first = F.coalesce("component_id", "class", "doc_id")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), first).alias("component_id"))


def one_per_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents but those linked to one with a smaller id; see :func:`near_duplicates`.

    All columns stay as they are.
    """
    found = near_duplicates(documents, size, percent)
    copies = cut_lineage(found.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return with_ids(documents, copies, "left_anti").select(documents.columns)


def _rare_first(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, token, place, n)``: the first shingles of every text, rarest first.

    Two sets that reach the threshold share one of these if all sets are ordered
    alike. The order is by how many sets hold a shingle, counted in a fixed number
    of hashed cells; a shared cell makes the order less sharp, not the result wrong.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys = _distinct(*shingles(words(block), size))
                cell, n = np.unique((keys & np.uint64(CELLS - 1)).astype(np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    counted = texts.mapInArrow(cells, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    n_sets = np.zeros(CELLS, np.int64)
    n_sets[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(n_sets, (1 << 31) - 1).astype(np.int32))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                keys = _distinct(*shingles(words(block), size))
                text = _text_of(keys)
                keys = keys[np.lexsort((keys, shared.value[(keys & np.uint64(CELLS - 1)).astype(np.int64)], text))]
                n = np.bincount(text, minlength=block.n)[text]
                place = np.arange(len(keys)) - np.searchsorted(text, text)
                first = place <= n - -(-percent * n // 100)
                token = (keys[first] & np.uint64((1 << 48) - 1)).astype(np.int64)
                ids = batch.column(0).take(pa.array(block.first + text[first]))
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (token, place[first], n[first]))], names=["doc_id", "token", "place", "n"]
                )

    return texts.mapInArrow(prefixes, "doc_id bigint, token bigint, place bigint, n bigint")


def _linked_classes(members: DataFrame, own: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(user_id, component_id)`` for every class that has a link."""

    def links(pairs: DataFrame) -> DataFrame:
        return cut_lineage(_verified(_similar_sketches(pairs.distinct(), own, percent), texts, size, percent), "links")

    def components(linked: DataFrame) -> DataFrame:
        return cut_lineage(connected_components(linked.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "components")

    pivots = members.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("p"))
    near = F.least("n_shingles", "p.n_shingles") * 100 >= F.greatest("n_shingles", "p.n_shingles") * percent
    pairs = members.join(pivots, "band").where(near & (F.col("doc_id") != F.col("p.doc_id")))
    found = links(pairs.select(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b")))
    component = components(found)

    part = F.coalesce("component_id", "doc_id").alias("part")
    parts = members.join(component.withColumnRenamed("user_id", "doc_id"), "doc_id", "left").select("band", "doc_id", part)
    apart = parts.groupBy("band").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    apart = cut_lineage(parts.join(apart.select("band"), "band", "left_semi").select("doc_id", "part").distinct(), "apart")
    firsts = cut_lineage(_rare_first(with_ids(texts, apart.select("doc_id")), size, percent).join(apart, "doc_id"), "prefixes")
    # A shingle that only one part holds links nothing new.
    crossing = firsts.groupBy("token").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    firsts = cut_lineage(firsts.join(crossing.select("token"), "token", "left_semi"), "crossing")
    one, other = (firsts.select("token", *(F.col(c).alias(c + k) for c in ("doc_id", "place", "n", "part"))) for k in "12")
    # At the first shingle that two sets share, no more can be common than what follows in either.
    most = F.least(F.col("n1") - F.col("place1"), F.col("n2") - F.col("place2"))
    enough = most * (100 + percent) >= (F.col("n1") + F.col("n2")) * percent
    pairs = one.join(other, "token").where((F.col("doc_id1") < F.col("doc_id2")) & (F.col("part1") != F.col("part2")) & enough)
    more = links(pairs.select(F.col("doc_id1").alias("a"), F.col("doc_id2").alias("b")))
    return components(found.unionByName(more)) if more.take(1) else component
