"""Compact arrays that are searched as they are stored, without being unpacked.

Everything lies in one buffer: a file mapped into memory or a value read from a
table serves as it is.
"""

from __future__ import annotations

import json

import numpy as np

_ONE = np.uint64(1)


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """Named arrays in one buffer, each aligned to eight bytes."""
    head, at, parts = {}, 0, []
    for name, array in arrays.items():
        data = np.ascontiguousarray(array).tobytes()
        head[name] = (array.dtype.str, at, len(array))
        parts.append(data + bytes(-len(data) % 8))
        at += len(parts[-1])
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    return np.array([len(text)], dtype="<u8").tobytes() + text + b"".join(parts)


def view_arrays(buffer) -> dict[str, np.ndarray]:
    """The arrays of ``pack_arrays``, read where they lie."""
    size = int(np.frombuffer(buffer, "<u8", 1)[0])
    head = json.loads(bytes(memoryview(buffer)[8 : 8 + size]))
    return {name: np.frombuffer(buffer, kind, n, 8 + size + at) for name, (kind, at, n) in head.items()}


def _bit_within(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Where the set bit number ``k`` (from 0) of each word is."""
    k, at = k.copy(), np.zeros(len(word), dtype=np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
        right = k >= ones
        k -= ones * right
        at += width * right
        word = np.where(right, word >> np.uint64(width), word)
    return at


class EliasFano:
    """A sorted sequence of unsigned 64-bit numbers.

    The low bits of each number are stored as they are, the high bits as steps in
    a bit vector: a one for each number, a zero for each step up.
    """

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high, self.zeros = (arrays[f"{name}.{part}"] for part in ("low", "high", "zeros"))
        self.n, self.width, self.top = (int(x) for x in arrays[f"{name}.shape"])

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """The arrays of the sorted ``values``, under names that start with ``name``."""
        n = len(values)
        values = values.astype(np.uint64)
        last = int(values[-1]) if n else 0
        width = min(63, max(0, (last // max(n, 1)).bit_length() - 1))
        top = last >> width
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(n + top + 2) // 64) * 64, dtype=np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        low = np.zeros(n * width // 64 + 2, dtype="<u8")
        if n and width:
            value, at = values & np.uint64((1 << width) - 1), np.arange(n) * width
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[starts]] |= np.bitwise_or.reduceat(value << shift, starts)
            # What does not fit into the word goes on in the next.
            low[word[starts] + 1] |= np.bitwise_or.reduceat((value >> _ONE) >> (np.uint64(63) - shift), starts)
        zeros = np.append(0, np.cumsum(64 - np.bitwise_count(high).astype(np.int64)))
        return {f"{name}.low": low, f"{name}.high": high, f"{name}.zeros": zeros, f"{name}.shape": np.array([n, width, top])}

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        value = (self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (np.uint64(63) - shift))
        return value & np.uint64((1 << self.width) - 1)

    def _up_to(self, step: np.ndarray) -> np.ndarray:
        """How many numbers have high bits of ``step`` or less."""
        word = np.searchsorted(self.zeros, step, side="right") - 1
        return word * 64 + _bit_within(~self.high[word], step - self.zeros[word]) - step

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, i, side="right") - 1
        high = word * 64 + _bit_within(self.high[word], i - ones[word]) - i
        return (high.astype(np.uint64) << np.uint64(self.width)) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands, or -1: its successor is looked up among the numbers with equal high bits."""
        if not self.n:
            return np.full(len(values), -1)
        values = values.astype(np.uint64)
        step = np.minimum(values >> np.uint64(self.width), np.uint64(self.top)).astype(np.int64)
        low = values & np.uint64((1 << self.width) - 1)
        end = self._up_to(step)
        at = np.where(step > 0, self._up_to(np.maximum(step - 1, 0)), 0)
        # The numbers with equal high bits are halved until the first that is not smaller is left.
        left, right = at.copy(), end.copy()
        open_ = np.flatnonzero(left < right)
        while len(open_):
            middle = (left[open_] + right[open_]) >> 1
            smaller = self._low(middle) < low[open_]
            left[open_] = np.where(smaller, middle + 1, left[open_])
            right[open_] = np.where(smaller, right[open_], middle)
            open_ = open_[left[open_] < right[open_]]
        at = left
        hit = (at < end) & (values >> np.uint64(self.width) <= np.uint64(self.top))
        hit[hit] = self._low(at[hit]) == low[hit]
        return np.where(hit, at, -1)
