"""Characters and words of many texts as numpy arrays.

The texts of a slice are laid out one after the other, each followed by one
blank, so that counting and hashing run over whole arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Chars:
    """Code points of texts; text i is ``points[starts[i]:ends[i]]``."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class Words:
    """Hashes of blank-separated words; text i has ``[first[i], first[i + 1])``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def chars(texts: list[str], lower: bool = False) -> Chars:
    """Lay out texts (None: empty); ``lower`` turns A-Z into a-z."""
    texts = [t or "" for t in texts]
    data = (" ".join(texts) + " ").encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(data, np.uint32)
    if lower:
        points = points + (((points >= 65) & (points <= 90)).astype(np.uint32) << 5)
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if texts else ends
    return Chars(points, starts, ends)


def blank(points: np.ndarray) -> np.ndarray:
    """Which code points separate words: blank, and tab to carriage return."""
    return (points == 32) | ((points >= 9) & (points <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash of values in order, such as the words of an n-gram."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for c in columns:
        out = mix(out * _BASE + c)
    return out


def words(text: Chars) -> Words:
    """64-bit hashes of the words of every text."""
    gap = blank(text.points)
    edge = np.diff(np.concatenate([[True], gap]).astype(np.int8))
    starts = np.flatnonzero(edge == -1)
    lengths = np.flatnonzero(edge == 1) - starts
    first = np.concatenate([np.searchsorted(starts, text.starts), [len(starts)]])
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, lengths, first)
    offsets = np.cumsum(lengths) - lengths
    powers = np.full(lengths.max(), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    within = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    letters = (text.points[~gap].astype(np.uint64) + np.uint64(1)) * _MIX
    letters ^= letters >> np.uint64(31)
    return Words(mix(np.add.reduceat(letters * powers[within], offsets)), starts, lengths, first)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
