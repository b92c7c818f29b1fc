"""Passwords, keys and tokens inside documents: known forms and random-looking strings.

Known forms are regular expressions. Keys without one stand out by their Shannon
entropy: a window slides over every long run of one class of characters, and the
entropy in it follows from how many times the characters that enter and leave are
already there. Windows above the class's limit, joined where they overlap, are
spans. An allow-list suppresses those that are random-looking but public, such as
checksums and links; known forms always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textblocks import Block, blocks


class Form(NamedTuple):
    """A known form: its last group, or the whole match without one, has ``least`` characters or more."""

    kind: str
    pattern: bytes
    least: int


class RandomClass(NamedTuple):
    """Runs of ``characters`` are suspicious where ``window`` of them hold ``bits`` of entropy each."""

    kind: str
    characters: bytes
    window: int
    bits: float


# Patterns read UTF-8 bytes, so (?i:) folds ASCII letters only.
FORMS = [
    Form(
        "assign",
        rb"""(?=[AaPpSsTt])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Form("access", rb"AKIA[A-Z0-9]+", 16),
    Form("hex", rb"[0-9a-f]{32,}", 32),
]

_DIGITS, _UPPER, _LOWER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# Random digits of base 16 and 64 hold about 3.55 and 4.22 bits in 24 characters. Long words and
# paths hold up to 3.9, plain numbers 3.05.
RANDOM = [
    RandomClass("random_hex", _DIGITS + b"ABCDEFabcdef", 24, 3.2),
    RandomClass("random_text", _DIGITS + _UPPER + _LOWER + b"+/_=-", 24, 4.1),
]

# Random-looking text that is no secret.
ALLOWED = [
    rb"""https?://[^\s"'<>]+""",
    rb"""data:[\w.+/-]+;base64,[A-Za-z0-9+/=]+""",
    rb"""(?i:md5|sha-?(?:1|224|256|384|512)|commit|revision)["']?[-:=\x20]+["']?[A-Za-z0-9+/=]+""",
    rb"""(?i:abcdefghijklmnopqrstuvwxyz)""",
]

# Characters looked at together; longer runs are cut into parts that share a window.
PART = 1 << 16
# Sums of entropy terms are whole numbers of 2**-20 bits, so they do not depend on where a part begins.
_UNIT = 1 << 20


def _runs(block: Block, member: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of all longest runs of member bytes with at least ``least`` of them; texts are apart."""
    inside = member[block.data]
    change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    cut = np.unique(block.offsets[1:-1])
    cut = cut[(cut > 0) & (cut < len(inside))]
    cut = cut[inside[cut - 1] & inside[cut]]
    begins, ends = np.sort(np.concatenate([change[::2], cut])), np.sort(np.concatenate([change[1::2], cut]))
    long = ends - begins >= least
    return begins[long], ends[long]


def window_entropy(data: np.ndarray, run: np.ndarray, window: int) -> np.ndarray:
    """Bits per character in the ``window`` characters that end at each place.

    ``run`` numbers each character's run in ascending order; every run has ``window``
    characters or more. Places where no whole window of their run ends get 0.
    """
    key = run.astype(np.int64) * 256 + data
    before, after = np.zeros((2, len(key)), np.int64)  # equal characters in the window before and behind
    for k in range(1, window):
        same = key[k:] == key[:-k]
        before[k:] += same
        after[:-k] += same
    n = np.arange(window + 1)
    terms = np.round(n * np.log2(np.maximum(n, 1)) * _UNIT).astype(np.int64)
    grows = np.diff(terms)  # by one more character that occurs n times already
    change = grows[before]
    full = np.zeros(len(key), bool)
    full[window - 1 :] = run[window - 1 :] == run[: len(run) - window + 1]
    leaves = np.zeros(len(key), bool)
    leaves[window:] = run[window:] == run[:-window]
    change[leaves] -= grows[after[np.flatnonzero(leaves) - window]]
    total = np.cumsum(change)
    first = np.flatnonzero(np.diff(run, prepend=-1))
    total -= np.repeat(total[first] - change[first], np.diff(first, append=len(run)))
    return np.where(full, np.log2(window) - total / (_UNIT * window), 0.0)


def random_spans(block: Block, rule: RandomClass) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends, in bytes of the block, of strings that look random.

    Windows less than a window apart are one span, and so are characters left over
    at a run's ends if they fill no window of their own.
    """
    member = np.zeros(256, bool)
    member[np.frombuffer(rule.characters, np.uint8)] = True
    begins, ends = _runs(block, member, rule.window)
    if not len(begins):
        return begins, ends
    # Parts of long runs share all but one character of a window, so each window is in one part.
    step = PART - rule.window + 1
    parts = np.maximum(-(-(ends - begins - rule.window + 1) // step), 1)
    run = np.repeat(np.arange(len(begins)), parts)
    low = begins[run] + (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)) * step
    size = np.minimum(ends[run] - low, PART)
    last, found = np.cumsum(size), []
    done = 0
    while done < len(size):
        high = max(int(np.searchsorted(last, last[done] - size[done] + 16 * PART, "right")), done + 1)
        own = size[done:high]
        part = np.repeat(np.arange(len(own)), own)
        place = np.arange(len(part)) - np.repeat(np.cumsum(own) - own, own) + low[done:high][part]
        hit = window_entropy(block.data[place], part, rule.window) >= rule.bits
        found.append(np.stack([place[hit], run[done:high][part[hit]]]))
        done = high
    at, run = np.concatenate(found, axis=1)
    apart = (run[1:] != run[:-1]) | (np.diff(at) >= 2 * rule.window)
    edge = np.concatenate([[True], apart, [True]])
    first, last = np.flatnonzero(edge[: len(at)]), np.flatnonzero(edge[1:][: len(at)])
    run, low, high = run[first], at[first] + 1 - rule.window, at[last] + 1
    low = np.where(low - begins[run] < rule.window, begins[run], low)
    return low, np.where(ends[run] - high < rule.window, ends[run], high)


def _characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of characters that begin before each byte of UTF-8 data."""
    edges = np.unique(np.concatenate([[0], places, [len(data)]]))
    between = np.add.reduceat((data & 0xC0) != 0x80, edges[:-1], dtype=np.int64)
    return np.concatenate([[0], np.cumsum(between)])[np.searchsorted(edges, places)]


def secret_spans(
    documents: DataFrame,
    forms: list[Form] = FORMS,
    random: list[RandomClass] = RANDOM,
    allowed: list[bytes] = ALLOWED,
) -> DataFrame:
    """``(doc_id, secrets)``: a list of ``(kind, first, after)`` for every document.

    Places count characters from 0, ``after`` is the one behind the span. Spans are in
    order of their first character, then of the kinds as listed, forms before random
    strings; those of different kinds may overlap. Matches of one form do not overlap, and
    a match with too few characters is passed over as a whole. Null, empty and clean texts have an empty
    list. Repeated rows stay; other columns are not read.
    """
    kinds = [rule.kind for rule in [*forms, *random]]
    span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("after", pa.int64())])

    def scan_block(block: Block) -> tuple[np.ndarray, pa.Array]:
        """How many spans each text has, and all spans."""
        data = memoryview(block.data)
        found = []  # text, kind, first byte, byte behind
        ends = block.offsets.tolist()
        for kind, form in enumerate(forms):
            search = re.compile(form.pattern).finditer
            for text, (low, high) in enumerate(zip(ends, ends[1:], strict=False)):
                for match in search(data, low, high):
                    own = match.span(match.lastindex or 0)
                    if own[1] - own[0] >= form.least:
                        found.append((text, kind, *match.span()))
        suspects: dict[int, list[tuple[int, int, int]]] = {}
        for kind, rule in enumerate(random, len(forms)):
            low, high = random_spans(block, rule)
            text = np.searchsorted(block.offsets, low, "right") - 1
            for t, a, b in zip(text.tolist(), low.tolist(), high.tolist(), strict=True):
                suspects.setdefault(t, []).append((kind, a, b))
        for text, spans in suspects.items():
            known = [m.span() for p in allowed for m in re.compile(p).finditer(data, ends[text], ends[text + 1])]
            begins, behind = np.array(sorted(known), np.int64).reshape(-1, 2).T
            behind = np.maximum.accumulate(behind)
            for kind, a, b in spans:
                # Kept if no allowed stretch that begins before the span's end reaches into it.
                before = int(np.searchsorted(begins, b))
                if not before or behind[before - 1] <= a:
                    found.append((text, kind, a, b))
        text, kind, low, high = np.array(found, np.int64).reshape(-1, 4).T
        if found:
            text_start, low, high = _characters(block.data, np.stack([block.offsets[text], low, high]).ravel()).reshape(3, -1)
            low, high = low - text_start, high - text_start
        order = np.lexsort((high, kind, low, text))
        values = [pa.array(np.array(kinds, object)[kind[order]], pa.string()), pa.array(low[order]), pa.array(high[order])]
        return np.bincount(text, minlength=block.n), pa.StructArray.from_arrays(values, fields=list(span))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts, spans = scan_block(block)
                at = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(at, spans)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), lists], names=["doc_id", "secrets"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id bigint, secrets array<struct<kind:string,first:bigint,after:bigint>>")
