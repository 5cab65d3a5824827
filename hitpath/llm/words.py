"""Stable 64-bit hashes of the words of a text, computed on whole byte arrays.

A word's hash is a polynomial over its bytes modulo 2**64, so one running sum
over a text gives the hashes of all its words. Hashes are the same in every
process and on every machine.
"""

from __future__ import annotations

import functools

import numpy as np

_SLICE = 4 * 1024 * 1024
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_RANDOM = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        steps = np.full(length, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return series(_BASE), series(_BASE_INVERSE)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for ascending, separate ranges of a byte array.

    Long arrays are taken a few MB at a time, to bound memory.
    """
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SLICE, "right")))
        part = data[low : ends[last - 1]]
        up, down = _powers(1 << max(16, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * down[begin])
        first = last
    return hashes


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the space-separated words, with A-Z read as a-z, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    return hash_ranges(data, *runs(~IS_SPACE[data]))


def sequence_hashes(words: np.ndarray, width: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of every run of ``width`` successive words, or of those that start at ``at``."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count if at is None else len(at), np.uint64)
    for i in range(width if len(total) else 0):
        part = words[i : i + count] if at is None else words[at + i]
        total += part * _WORD_FACTORS[i % 64] + np.uint64(i // 64)
    return mix(total)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted set of hashes of all runs of ``width`` words.

    A text with fewer words has one element, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < width:
        return mix(sequence_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(sequence_hashes(words, width))
