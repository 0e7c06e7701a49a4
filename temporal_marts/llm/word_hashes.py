"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but ASCII white space in UTF-8 bytes."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    change = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    return change[::2], change[1::2]


def hash_words(text: str) -> np.ndarray:
    """A 64-bit hash for every word of ``text``."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[at + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return _mixed(np.add.reduceat(letters * _powers(int(lengths.max()))[at], first))


def hash_runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``length`` words, from those of runs half as long."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    block, size = _mixed(words + np.uint64(seed)), 1
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out = block
            else:
                n = len(words) - done - size + 1
                out = _mixed(out[:n] * _STEP + block[done : done + n])
            done += size
            if done == length:
                return out
        block = _mixed(block[:-size] * _STEP + block[size:])
        size *= 2
