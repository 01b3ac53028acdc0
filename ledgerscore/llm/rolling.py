"""Hashes of all spans of a text, and the least of them in every window."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Most spans whose least ones are looked for at once; positions take the low 20 bits of a key.
_AT_ONCE = 1 << 19


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits stirred."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class SpanHashes:
    """Polynomial hash of any span of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        codes = mixed(codes.astype(np.uint64) + np.uint64(1))
        self.back = _powers(_INVERSE, len(codes) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def all(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` codes, by its start."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.back[:count])


def least_in_windows(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: the position of the least hash in every window, the rightmost of equal ones.

    Returns the chosen positions with the first and the last window (by its
    start) that chose each.  A position comes twice where very long input is
    worked on in parts.
    """
    found = []
    for begin in range(0, len(hashes) - window + 1, _AT_ONCE):
        part = hashes[begin : begin + _AT_ONCE + window - 1]
        least = (part & ~np.uint64(0xFFFFF)) | (np.uint64(0xFFFFF) - np.arange(len(part), dtype=np.uint64))
        width = 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[: len(part) - window + 1], least[window - width :])
        change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.concatenate([change[1:], [len(least)]]) - 1
        chosen = (np.uint64(0xFFFFF) - (least[change] & np.uint64(0xFFFFF))).astype(np.int64)
        found.append((chosen + begin, change + begin, last + begin))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
