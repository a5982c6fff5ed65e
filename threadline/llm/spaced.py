"""Cut texts where a byte-level tokenizer may be applied piece by piece.

Byte-level encodings of the usual kind split a text before the last white space
character in front of a word, and never join characters across such a place.
So a text can be cut into words with the space before them, and the white space
that is left over; every distinct piece is encoded once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from threadline.llm.packing import WordEncoder
from threadline.llm.words import mix, seeds, text_buffer

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: First bytes of the white space characters outside ASCII, among others, and of special tokens such as ``<|end|>``.
_WIDE = np.zeros(256, dtype=bool)
_WIDE[[0xC2, 0xE1, 0xE2, 0xE3, 0x3C]] = True
#: Last bytes of those characters, among others.
_WIDE_END = np.zeros(256, dtype=bool)
_WIDE_END[[0x80, 0x81, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0xA0, 0xA8, 0xA9, 0xAF, 0x9F]] = True


@lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    out = np.full(1 << bits, 0x2545F4914F6CDD1D, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpacedWords:
    """Pieces of a list of texts, which together are the texts: ``hashes`` and byte spans ``starts``/``ends``.

    Text ``i`` has the pieces ``first[i]:first[i + 1]``.  White space that touches a character which may
    be white space outside ASCII, or that stands before a special token, is not cut, so that the tokenizer
    sees all of it at once.
    """

    def __init__(self, column: pa.Array):
        self.data, offsets = text_buffer(column)
        at, stop = int(offsets[0]), int(offsets[-1])
        data, self.offsets = self.data[at:stop], offsets - at
        self.starts = self._cuts(data)
        self.ends = np.append(self.starts[1:], len(data))
        self.hashes = np.empty(0, np.uint64)
        if len(data):
            length = self.ends - self.starts
            place = np.arange(len(data), dtype=np.int64) - np.repeat(self.starts, length)
            terms = seeds(256, 23)[data] * _powers(max(8, int(length.max()).bit_length()))[place]
            self.hashes = mix(np.add.reduceat(terms, self.starts) + length.astype(np.uint64))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.starts, self.ends = self.starts + at, self.ends + at

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.empty(0, np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        space = _SPACE[data]
        before = np.append(False, space[:-1]) & ~edge[:-1]  # white space stands before, in the same text
        after = np.append(space[1:], False) & ~edge[1:]
        last = space & ~after & ~edge[1:]  # white space right before a word
        cut = (space & ~before) | last | (~space & before & (np.append(0, data[:-1]) != 0x20))
        # Runs of white space next to a character that may belong to them stay whole, with both neighbours.
        begins, ceases = np.flatnonzero(space & ~before), np.flatnonzero(space & ~after)
        left, right = np.maximum(begins - 1, 0), np.minimum(ceases + 1, len(data) - 1)
        for k in np.flatnonzero(_WIDE_END[data[left]] & ~edge[begins] | _WIDE[data[right]] & ~edge[ceases + 1]):
            cut[begins[k] : ceases[k] + 2] = False
        return np.flatnonzero(cut | edge[:-1])


class SpacedEncoder(WordEncoder):
    """Token ids of texts for a byte-level tokenizer, with every distinct piece encoded once."""

    units = SpacedWords
