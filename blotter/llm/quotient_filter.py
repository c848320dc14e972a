"""Counting quotient filters: sorted, compact and exact counters of 64-bit keys.

A key is first permuted in a way that can be undone, which spreads keys evenly. The top bits
of the result, the quotient, are not stored: one bit for each possible quotient tells whether
it occurs, and one bit for each entry whether it ends its quotient's run. The remaining bits
are kept in full, so nothing is lost and two keys never share a counter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Odd factors spread the low bits upwards; each has an inverse modulo 2^64.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
INVERSES = tuple(pow(f, -1, 1 << 64) for f in FACTORS)
HALF = np.uint64(32)


def permute(keys: np.ndarray) -> np.ndarray:
    """Each key's permuted form (both unsigned 64-bit)."""
    x = keys ^ (keys >> HALF)
    for factor in FACTORS:
        x = x * np.uint64(factor)
        x ^= x >> HALF
    return x


def restore(permuted: np.ndarray) -> np.ndarray:
    """The keys that ``permute`` was given."""
    x = permuted.copy()
    for inverse in reversed(INVERSES):
        x ^= x >> HALF
        x = x * np.uint64(inverse)
    return x ^ (x >> HALF)


class Filter(NamedTuple):
    """The counters of some permuted keys that share their top ``shared`` bits, as stored bytes."""

    n: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes


def _split(n: int, shared: int) -> tuple[int, int]:
    """Bits of the quotient and of the remainder in a filter of ``n`` entries."""
    quotient = min(n.bit_length(), 64 - shared)
    return quotient, 64 - shared - quotient


def pack(permuted: np.ndarray, counts: np.ndarray, shared: int = 0) -> Filter:
    """A filter of at least one distinct permuted key, given in ascending order."""
    quotient_bits, bits = _split(len(permuted), shared)
    own = permuted & np.uint64((1 << (64 - shared)) - 1)
    quotients = (own >> np.uint64(bits)).astype(np.int64) if bits < 64 else np.zeros(len(own), np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    remainders = (own & np.uint64((1 << bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)]
    return Filter(len(permuted), np.packbits(occupied).tobytes(), np.packbits(np.append(np.diff(quotients) != 0, True)).tobytes(),
                  remainders.tobytes(), counts.astype(np.min_scalar_type(int(counts.max()))).tobytes())


def unpack(f: Filter, shared: int = 0, top: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys in ascending order, and their counts; ``top`` is the value of the shared bits."""
    quotient_bits, bits = _split(f.n, shared)
    occupied = np.flatnonzero(np.unpackbits(np.frombuffer(f.occupied, np.uint8), count=1 << quotient_bits))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(f.run_ends, np.uint8), count=f.n))
    quotients = np.repeat(occupied, np.diff(ends, prepend=-1)).astype(np.uint64)
    remainders = np.zeros((f.n, 8), np.uint8)
    remainders[:, :-(-bits // 8)] = np.frombuffer(f.remainders, np.uint8).reshape(f.n, -1)
    own = (quotients << np.uint64(bits)) | remainders.view("<u8").ravel()
    return own | np.uint64(top << (64 - shared) if shared else 0), np.frombuffer(f.counts, f"<u{len(f.counts) // f.n}").astype(np.int64)


def merge(filters: list[Filter], shared: int = 0, top: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All filters in one: distinct permuted keys, their total counts, and where each filter's entries went in turn."""
    keys, counts = zip(*(unpack(f, shared, top) for f in filters))
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")  # the parts are sorted, which this sort makes use of
    ranked = keys[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    totals = np.add.reduceat(np.concatenate(counts)[order], np.flatnonzero(first))
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(first) - 1
    return ranked[first], totals, place
