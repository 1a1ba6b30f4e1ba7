"""Hashes of words and shingles, computed for many texts at once.

A word is a run of characters other than space, tab and line breaks; A-Z count
as a-z. A shingle is ``SHINGLE_WORDS`` consecutive words; a shorter text is one
shingle as a whole. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed together, unless one text is longer.
BYTES_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_IN_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x)]), dtype=np.uint64) for x in (_BASE, _INVERSE))


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts after another: the first one's number, the hashes of all
    their words in order, and where each text's words begin (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1)
        begin = offsets[first : last + 1] - offsets[first]
        own = data[offsets[first] : offsets[last]]
        # Room for one more byte, so that a text may end with a word.
        inside = np.zeros(len(own) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[own]
        new_text = np.zeros(len(own) + 1, dtype=bool)
        new_text[begin] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
        power, inverse = _powers(1 << max(20, int(len(own)).bit_length()))
        sums = np.zeros(len(own) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[own] * power[: len(own)], out=sums[1:])
        yield first, mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, begin)
        first = last


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none without words."""
    for _, words, begin in word_hashes(texts):
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs * _BASE + words[k : k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for word in words[a:b]:
                    whole = whole * _BASE + word
                yield mixed(whole)
            else:
                yield np.array([], dtype=np.uint64)
