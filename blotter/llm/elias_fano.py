"""Elias-Fano coding of rising whole numbers, with direct access to the i-th one."""

from __future__ import annotations

import struct

import numpy as np

#: The place of every so many-th one of the upper bits is kept, so ``select`` scans a few bytes.
SAMPLED = 64


class EliasFano:
    """``n`` non-decreasing numbers in about 2 + log2(last / n) bits each.

    The lower bits of each number are stored as they are. The upper bits are a bit
    string with one 1 a number: number i has its 1 at place ``upper(i) + i``.
    """

    HEAD = "<QBQ"

    def __init__(self, n: int, width: int, low: bytes, high: bytes, samples: np.ndarray):
        self.n, self.width, self.low, self.high, self.samples = n, width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, b"", b"", np.zeros(0, "<u8"))
        width = max(0, int(values[-1]) // n).bit_length() - 1 if values[-1] >= n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLED].astype("<u8"))

    def select(self, i: int) -> int:
        """Number ``i`` (from 0), without decoding the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, wanted = int(self.samples[i // SAMPLED]), i % SAMPLED
        at, bits = place >> 3, self.high[place >> 3] >> (place & 7) << (place & 7)
        while (ones := bits.bit_count()) <= wanted:
            wanted -= ones
            at += 1
            bits = self.high[at]
        for _ in range(wanted):
            bits &= bits - 1
        upper = 8 * at + (bits & -bits).bit_length() - 1 - i
        first = i * self.width
        window = int.from_bytes(self.low[first >> 3:(first + self.width + 7) >> 3], "little")
        return upper << self.width | (window >> (first & 7)) & ((1 << self.width) - 1)

    def to_bytes(self) -> bytes:
        return struct.pack(self.HEAD, self.n, self.width, len(self.high)) + self.samples.tobytes() + self.high + self.low

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, high = struct.unpack_from(cls.HEAD, data)
        head = struct.calcsize(cls.HEAD)
        at = head + 8 * -(-n // SAMPLED)
        return cls(n, width, data[at + high:], data[at:at + high], np.frombuffer(data[head:at], "<u8"))
