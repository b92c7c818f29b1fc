"""Token ids of whole texts from a vocabulary file, with repeated pieces encoded once.

A text is cut in front of every run of white space that follows other text and
of every full stop or comma that follows a letter. Tokenizers that split texts
into words and punctuation before merging never build a token across such a
cut, so a piece's ids do not depend on its neighbours. Corpora repeat
most pieces, and a piece seen before is looked up by its hash instead of being
encoded again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from revlens.llm.textblocks import Block, byte_weights, hash_segments

_WEIGHTS = byte_weights()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_CUT = np.zeros(256, bool)
_CUT[[9, 10, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(b".,;:!?", np.uint8)] = True
# Last and middle bytes of white space outside ASCII; no cut follows them, which is always safe.
_WIDE_2 = (0x85, 0xA0)
_WIDE_3 = (0x80, 0x81, 0x9A)

# New pieces encoded together.
ENCODED = 1 << 13


class PieceEncoder:
    """Encodes blocks of texts with a ``tokenizers`` vocabulary file.

    Special strings inside texts are handled as the vocabulary file says;
    nothing is added, cut off or padded. The table of known pieces has a
    fixed number of slots, and a newer piece takes the slot of an older one,
    so memory stays bounded for any vocabulary.
    """

    def __init__(self, vocabulary: str, slots: int = 1 << 21, kept_ids: int = 1 << 23):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.slots, self.kept_ids = slots, kept_ids
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.at = np.zeros(self.slots, np.int32)
        self.size = np.zeros(self.slots, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start, and each text's first piece."""
        data = block.data
        cut = np.zeros(len(data), bool)
        if len(data) > 1:
            cut[1:] = _CUT[data[1:]] & ~_SPACE[data[:-1]]
            near = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
            wide = np.isin(data[near - 1], _WIDE_2) | ((near > 1) & np.isin(data[near - 2], _WIDE_3))
            cut[near[wide]] = False
            cut[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
        cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.searchsorted(starts, block.offsets)

    def _look_up(self, block: Block, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``self.ids`` and number of ids of every piece."""
        if self.used > self.kept_ids:
            self._forget()
        hashes = hash_segments(block.data, starts, _WEIGHTS)
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            begin = starts[missing[first]]
            end = np.append(starts, len(block.data))[missing[first] + 1]
            text = [block.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begin, end, strict=True)]
            # An encoding is far larger than its ids, so few exist at once.
            parts = (text[k : k + ENCODED] for k in range(0, len(text), ENCODED))
            ids = [x.ids for part in parts for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            n = np.fromiter(map(len, ids), np.int32, len(ids))
            total = int(n.sum())
            if self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids)), np.uint32)])
            self.ids[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
            own = (self.used + np.cumsum(n) - n).astype(np.int32)
            self.used += total
            at[missing], size[missing] = own[back], n[back]
            slot = (new & np.uint64(self.slots - 1)).astype(np.int64)
            self.keys[slot], self.at[slot], self.size[slot] = new, own, n
        return at, size

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts in order, and each text's first position in them."""
        starts, texts = self._pieces(block)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(block.n + 1, np.int64)
        at, size = self._look_up(block, starts)
        before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        place = np.repeat(at - before[:-1], size) + np.arange(before[-1])
        return self.ids[place], before[texts]

    def lengths(self, block: Block) -> np.ndarray:
        """Number of ids of each text."""
        starts, texts = self._pieces(block)
        if not len(starts):
            return np.zeros(block.n, np.int64)
        _, size = self._look_up(block, starts)
        return np.diff(np.concatenate([[0], np.cumsum(size, dtype=np.int64)])[texts])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of a vocabulary (the content of its file), kept for a worker's next tasks."""
    return PieceEncoder(vocabulary)
