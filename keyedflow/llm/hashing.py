"""64-bit hashes of byte ranges, computed for a whole block of text at once.

Every byte is weighted by a power of an odd number; a running sum then gives
the hash of any range in constant time, independent of where it stands.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def spans(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; ``ends`` are text borders, which no run crosses."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    border = ends[(ends > 0) & (ends < len(inside))]
    opens[border] |= inside[border]
    closes[border - 1] |= inside[border - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class RangeHasher:
    """Hashes ranges of the last block it was given; powers are kept between blocks."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)
        self.weight = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))

    def load(self, body: np.ndarray) -> None:
        n = len(body) + 1
        if len(self.up) < n:
            steps = np.full(n, FACTOR, np.uint64), np.full(n, INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        self.total = np.zeros(n, np.uint64)
        np.cumsum(self.weight[body] * self.up[:len(body)], out=self.total[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each range ``start:end`` (before ``mix``)."""
        return (self.total[end] - self.total[start]) * self.down[start]

    def windows(self, size: int) -> np.ndarray:
        """Hash of the range of ``size`` bytes that begins at each position."""
        n = len(self.total) - size
        return (self.total[size:] - self.total[:n]) * self.down[:n] if n > 0 else np.zeros(0, np.uint64)
