"""DartMinHash: short signatures of weighted sets that agree as often as the sets overlap.

Each element owns a strip of the plane as wide as its weight. Darts rain on the
plane at hashed places, the same for every set that holds the element. Every dart
belongs to one signature coordinate, and the coordinate keeps the earliest dart
that hits one of the set's strips. Two sets keep the same dart with the probability
of their weighted Jaccard similarity. A set of n elements meets only about
k log k darts before all k coordinates are filled, however large n is.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __init__(self, bound: int = 500_000):
        super().__init__()
        self.bound = bound

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= self.bound:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return h


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """A hash for each run of five words; a shorter text, even an empty one, is a single run."""
    words = (text or "").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS_PER_SHINGLE, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        out = scramble(out + h[k:len(h) - width + 1 + k])
    return out


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` darts (64-bit hashes) of a non-empty set of distinct hashed elements with positive weights."""
    # Strips are cut into columns of width 1; a dart in the last column counts if it falls inside the weight.
    columns = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), columns)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(columns) - columns, columns)
    seeds = scramble(elements[owner] + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    width = np.minimum(1.0, weights[owner] - column)
    until = size * (np.log(size) + 3) / weights.sum()
    while True:
        darts, times = _rain(seeds, width, until)
        coordinate = (darts % np.uint64(size)).astype(np.int64)
        late_first = np.argsort(-times)
        out = np.zeros(size, np.uint64)
        filled = np.zeros(size, bool)
        out[coordinate[late_first]] = darts[late_first]  # the earliest is written last and stays
        filled[coordinate] = True
        if filled.all():
            return out
        until *= 2


def _rain(seeds: np.ndarray, width: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """Darts that hit the columns before ``until``: on each, a Poisson process of rate 1."""
    found, when = [], []
    at, first, step = np.zeros(len(seeds)), 0, int(until) + 2
    while len(seeds):
        darts = scramble(seeds[:, None] ^ scramble(np.arange(first + 1, first + step + 1, dtype=np.uint64)))
        gaps = -np.log(((darts >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52)
        times = at[:, None] + np.cumsum(gaps, axis=1)
        place = (scramble(darts) >> np.uint64(12)).astype(np.float64) / 2.0**52
        hit = (times <= until) & (place <= width[:, None])
        found.append(scramble(darts[hit] + np.uint64(1)))
        when.append(times[hit])
        more = times[:, -1] <= until
        seeds, width, at, first = seeds[more], width[more], times[more, -1], first + step
    return np.concatenate(found), np.concatenate(when)
