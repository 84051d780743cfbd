"""Periodic runs of words in texts, by suffix arrays.

A run is a longest stretch of words in which each equals the one a period later, for its smallest period, with at least
``MIN_WORDS`` words and two periods.  The last two periods of a run are a square whose halves differ in what follows, so
in the suffix array both halves start inside one interval of common prefixes, as long as the period, and part there.
Each border between neighbouring suffixes splits the interval around it; for every suffix of the smaller side, the test
is whether the suffix one common-prefix length before or behind lies on the other side.  The squares found are rotated
left as far as the period goes and equal stretches are merged.

A long enough run also is a square of a multiple of its period that has more than a quarter of ``MIN_WORDS`` words, so
places whose next few words don't occur twice in their text are never sorted.  All steps run over the words of many
texts at once; words of different texts never match.

A null or blank text has no words and no runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftlog.llm.words import mix, portions, span_hashes, texts, word_spans

MIN_WORDS = 12
#: Least words in half of a square that every run holds.
_HALF = MIN_WORDS // 4 + 1
_AT_ONCE = 2**20


class Ranks:
    """Ranks of all runs of 2, 4, 8, ... words: equal ranks are equal words, and the order is that of the words.

    ``places`` holds, in the order of the suffixes that start there, the places whose first ``_HALF`` words may occur again.
    """

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.words = np.append(np.unique(words, return_inverse=True)[1] + 1, 0)  # 0: behind the end
        rank, active, places, length = self.words, np.arange(self.n), np.arange(0), 1
        self.levels = []
        while len(active):
            key = (rank[active] << 32) + rank[np.minimum(active + length, self.n)]
            order = np.argsort(key)
            active, key = active[order], key[order]
            first = np.append(True, key[1:] != key[:-1])
            group = np.append(True, key[1:] >> 32 != key[:-1] >> 32)
            at = np.arange(len(active))
            if self.levels:  # a group of equal ranks is numbered from its own rank on
                place = (key >> 32) + at - np.maximum.accumulate(np.where(group, at, 0))
            else:
                place = at + 1
            rank = rank.copy()
            rank[active] = place[np.maximum.accumulate(np.where(first, at, 0))]
            self.levels.append(rank)
            active = active[~(first & np.append(first[1:], True))]
            length *= 2
            if length <= _HALF:
                places = active
        self.places = places[np.argsort(rank[places])]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each pair of places on."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            rank = self.levels[level]
            total += (rank[np.minimum(a + total, self.n)] == rank[np.minimum(b + total, self.n)]) * (2 << level)
        return total + (self.words[np.minimum(a + total, self.n)] == self.words[np.minimum(b + total, self.n)])

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words before each pair of places, a < b."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            rank, left = self.levels[level], a - total - (2 << level)
            total += ((left >= 0) & (rank[np.maximum(left, 0)] == rank[np.maximum(left + b - a, 0)])) * (2 << level)
        left = a - 1 - total
        return total + ((left >= 0) & (self.words[left] == self.words[left + b - a]))


def _bounds(heights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border: the nearest lower one on the left, and the nearest not higher one on the right."""
    least = [heights]  # of 1, 2, 4, ... borders from each on
    while 1 << len(least) <= len(heights):
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    left, right = np.arange(len(heights)), np.arange(len(heights)) + 1
    for level in range(len(least) - 1, -1, -1):
        low, step = least[level], 1 << level
        left -= ((left >= step) & (low[np.maximum(left - step, 0)] >= heights)) * step
        right += ((right < len(low)) & (low[np.minimum(right, len(low) - 1)] > heights)) * step
    return left - 1, right


def squares(ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of squares whose halves are followed by different words."""
    places = ranks.places
    if len(places) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slot = np.full(ranks.n, -1)
    slot[places] = np.arange(len(places))
    heights = ranks.common(places[:-1], places[1:])  # border k parts the suffixes k and k + 1
    left, right = _bounds(heights)
    border = np.flatnonzero(heights >= _HALF)
    low, high, half = left[border] + 1, right[border], heights[border]  # suffixes low..border, border+1..high
    smaller = border + 1 - low <= high - border
    start, end = np.where(smaller, low, border + 1), np.where(smaller, border, high)
    other_start, other_end = np.where(smaller, border + 1, low), np.where(smaller, high, border)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    total = np.cumsum(end - start + 1)
    for part in np.split(np.arange(len(border)), np.searchsorted(total, np.arange(_AT_ONCE, total[-1:].sum(), _AT_ONCE))):
        size = (end - start + 1)[part]
        k = np.repeat(part, size)
        place = places[start[k] + np.arange(len(k)) - np.repeat(np.cumsum(size) - size, size)]
        for way in (1, -1):
            partner = place + way * half[k]
            inside = (partner >= 0) & (partner < ranks.n)
            at = slot[np.where(inside, partner, 0)]
            hit = inside & (at >= other_start[k]) & (at <= other_end[k])
            found.append((np.minimum(place, partner)[hit], half[k][hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def word_runs(words: np.ndarray) -> Runs:
    """The runs among ``words`` (equal values are equal words), by start, then period."""
    ranks = Ranks(words)
    start, period = squares(ranks)
    end = start + 2 * period
    start = start - ranks.common_before(start, start + period)
    keep = end - start >= MIN_WORDS
    order = np.lexsort((period[keep], end[keep], start[keep]))
    start, end, period = start[keep][order], end[keep][order], period[keep][order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # a stretch also shows multiples of its period
    start, end, period = start[first], end[first], period[first]
    for short in range(_HALF - 1, 0, -1):
        period = np.where(ranks.common(start, start + short) >= end - start - short, short, period)
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def find_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, its ``runs`` (start counts words from 0; by start, then period) and
    ``collapsed``, its words joined by spaces without those that only repeat the first period of a run."""
    run = pa.list_(pa.struct([(name, pa.int64()) for name in Runs._fields]))

    def find(batches):
        for batch in batches:
            start = 0
            for column in portions(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(column)), *_found(column, run)],
                                                 ["doc_id", "n_words", "runs", "collapsed"])
                start += len(column)

    fields = ", ".join(f"{name}: bigint" for name in Runs._fields)
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<{fields}>>, collapsed string")


def _found(column: pa.Array, run: pa.DataType) -> list[pa.Array]:
    words = [span_hashes(text, *word_spans(text)) for text in texts(column)]
    sizes = np.array([len(x) for x in words], np.int64)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    runs = word_runs(mix(np.concatenate(words) ^ mix(owner.astype(np.uint64))))  # each text has words of its own
    dropped = np.zeros(len(owner) + 1, np.int64)
    np.add.at(dropped, runs.start + runs.period, 1)
    np.add.at(dropped, runs.start + runs.length, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    bounds = np.searchsorted(runs.start, np.append(first, len(owner)))
    starts = runs.start - first[owner[runs.start]]
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (starts, runs.length, runs.period)], fields=list(run.value_type)))
    collapsed = []
    for text, start, size in zip(texts(column), first.tolist(), sizes.tolist()):
        parts = text.tobytes().split()
        keep = kept[start:start + size]
        collapsed.append(b" ".join(parts if keep.all() else [x for x, k in zip(parts, keep.tolist()) if k]))
    return [pa.array(sizes), lists, pa.array(collapsed, pa.binary()).view(pa.string())]  # bytes that are no valid UTF-8 stay
