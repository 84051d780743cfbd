"""Vectorised words, lines and hashes over the UTF-8 bytes of Arrow text columns.

A word is a maximal run of characters other than ASCII white space (space, tab to carriage
return).  Hashes are 64-bit, depend only on the bytes, and are equal on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of 64-bit values; another one for each seed."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each text starts (one more than texts); null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8), offsets


def portions(column: pa.Array, size: int = 2**21):
    """Consecutive parts of a text column that hold at most ``size`` bytes, or one text."""
    _, offsets = text_slices(column)
    start = 0
    while start < len(column):
        end = max(int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1, start + 1)
        yield column.slice(start, end - start)
        start = end


def texts(column: pa.Array):
    """The bytes of each text in turn."""
    data, offsets = text_slices(column)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Of all words of a text column: the number of the text, and the hash in lower case."""
    numbers, hashes, first = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in portions(column, 2**18):
        data, offsets = text_slices(part)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        edge = np.ones(len(data) + 1, bool)  # a word ends at white space and where its text ends
        inside = ~_SPACE[data]
        edge[1:-1] = ~(inside[1:] & inside[:-1])
        edge[offsets] = True
        starts, ends = np.flatnonzero(inside & edge[:-1]), np.flatnonzero(inside & edge[1:]) + 1
        numbers.append(first + np.searchsorted(offsets, starts, side="right") - 1)
        hashes.append(span_hashes(data, starts, ends, lower=True))
        first += len(part)
    return np.concatenate(numbers), np.concatenate(hashes)


def line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    r"""Start and end offsets of the lines, split at ``\n``."""
    breaks = np.flatnonzero(data == 10)
    return np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(data)]))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``codes[start:end]``, which may overlap; its cost doesn't depend on the runs' lengths."""
    global _powers, _inverse
    with np.errstate(over="ignore"):
        if len(_powers) <= len(codes):
            size = max(2 * len(_powers), len(codes) + 1)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            _powers = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 2**64)
            _inverse = np.multiply.accumulate(steps)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers[:len(codes)], out=total[1:])
        return mix((total[ends] - total[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; ``lower`` takes A-Z as a-z."""
    return run_hashes((_LOWER_CODES if lower else _CODES)[data], starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    with np.errstate(over="ignore"):
        for k in range(1, size):
            out = mix(out * np.uint64(_BASE) + hashes[k:k + n])
    return out


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of ``size``-word runs in lower case; a shorter text counts as one run, a text
    without words has none."""
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = span_hashes(data, starts, ends, lower=True)
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
