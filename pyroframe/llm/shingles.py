"""Hashed runs of words for whole blocks of texts.

A text's words are its runs of characters other than space and the control characters 9 to
13, with A to Z taken as a to z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
_U = np.uint64
_ODD = [_U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, equal for both cases of a letter, and which bytes part words."""
    values = mixed(np.arange(1, 257, dtype=_U) * _ODD[0])
    values[65:91] = values[97:123]
    parts = np.zeros(256, bool)
    parts[[9, 10, 11, 12, 13, 32]] = True
    return values, parts


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.append(_U(1), np.full((1 << bits) - 1, b, _U)), dtype=_U) for b in (base, pow(base, -1, 1 << 64)))


class Words:
    """The words of several texts: their hashes, the bytes where each begins and ends in
    ``data``, and where each text's words begin (one entry more than texts). ``parts`` says
    for each byte whether it parts words, if not only white space does."""

    def __init__(self, texts: list[str | None], parts: np.ndarray | None = None):
        raw = [(t or "").encode() for t in texts]
        self.heads = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
        self.data = np.frombuffer(b" ".join([*raw, b""]) if raw else b"", np.uint8)
        values, spaces = _byte_values()
        parts = spaces if parts is None else parts
        inside = np.concatenate([[False], ~parts[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begins, self.ends = edges[::2], edges[1::2]
        self.hashes = mixed(runs(values[self.data], self.begins, self.ends) + _ODD[1])
        self.starts = np.searchsorted(self.begins, self.heads)


def runs(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each begin to each end, wherever the run lies."""
    up, down = _powers(max(20, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(values * up[:len(values)], dtype=_U)])
    return (sums[ends] - sums[begins]) * down[begins]


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted 64-bit hashes, and where
    each text's begin (one entry more). A text of fewer words has its whole sequence as the
    only shingle; a text without words has none."""
    words = Words(texts)
    counts = np.diff(words.starts)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(number)])
    first = np.repeat(words.starts[:-1] - ends[:-1], number) + np.arange(ends[-1])
    left = np.repeat(words.starts[1:], number) - first  # words from the shingle's first on, in its text
    padded = np.append(words.hashes, np.zeros(size, _U))
    total = np.full(len(first), _ODD[2])
    for k in range(size):
        factor = mixed(np.array([k + 1], _U))[0] | _U(1)
        total += np.where(left > k, mixed(padded[first + k] + factor) * factor, _U(0))
    total = mixed(total)
    for a, b in zip(ends[:-1], ends[1:]):
        total[a:b].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[ends[:-1][number > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return total[fresh], kept[ends]
