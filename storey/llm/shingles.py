"""Word and shingle hashes of many texts at once, on flat byte arrays.

A word's hash is a polynomial over its bytes, read off a running sum, so that
a batch of texts costs a few array passes and no loop over words.
"""

from __future__ import annotations

import numpy as np

#: White space of ASCII; everything else belongs to a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_WEIGHTS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 1 << 20)
        _POWERS[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS.append(np.multiply.accumulate(table))
    return _POWERS[0], _POWERS[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes ``data[start:end]``."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, and the offsets of each text's words."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lowered = LOWER[data]
    inside = ~WHITE_SPACE[lowered]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | breaks[1:n]
    closes[:-1] &= ~inside[1:] | breaks[1:n]
    starts = np.flatnonzero(opens)
    return span_hashes(lowered, starts, np.flatnonzero(closes) + 1), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their offsets.

    A text of fewer words than ``width``, but not none, has one shingle: its
    whole word sequence.
    """
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    rolled = words * _WEIGHTS[0]
    for k in range(1, width):
        rolled[:-k] += words[k:] * _WEIGHTS[k]
    rolled = mix(rolled)
    out, sizes = [], np.zeros(len(counts), np.int64)
    for i, (first, n) in enumerate(zip(at[:-1].tolist(), counts.tolist())):
        if n >= width:
            one = np.sort(rolled[first : first + n - width + 1])
            if len(one) > 1:
                keep = np.empty(len(one), bool)
                keep[0] = True
                np.not_equal(one[1:], one[:-1], out=keep[1:])
                one = one[keep]
        elif n:
            one = mix((words[first : first + n] * _WEIGHTS[width : width + n]).sum(keepdims=True) + np.uint64(n))
        else:
            continue
        out.append(one)
        sizes[i] = len(one)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])
