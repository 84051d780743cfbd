"""Search for near copies of benchmark items in documents, by edit distance over words.

A random walk through the words of a text (each step repeats or passes a word, as random bits of the
step and the word say) embeds edit distance in Hamming distance: texts that few edits separate agree at
most steps of the walk.  Walks start at each word of a text, and at the beginning, the first quarter and the
middle of an item, so that edits crowded in one part of it leave another to meet.  A few sampled steps
form a bucket key.  Independent walks are repeated until items of every length class with the allowed
share of edits, be they spread or all in one third, meet their copies with probability ``recall``.  Pairs in
a bucket are verified by their exact edit distance on both sides of where they met.

Windows that can't hold an item are not walked: an edit changes at most as many short runs of words as
a run has words, so a copy of an item keeps a known number of the item's runs.

Items are compared in lower case (A-Z).  An item or text that is null, empty or without words matches
nothing.  The items are walked in blocks of ``block`` rows, so that what a task holds stays bounded.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.words import mix, span_hashes, texts, window_hashes, word_spans
from driftlog.session import table

MATCHES = "doc_id long, item_id long, first_word int, end_word int, edits int"
SAMPLED = 3
_BITS = 22


def walk_keys(words: np.ndarray, starts: np.ndarray, turn: int, steps: list[np.ndarray]) -> list[np.ndarray]:
    """For each set of sampled steps a bucket key of the walk from each start; past the end all words are 0."""
    first = int(starts.min(initial=len(words)))
    padded = np.concatenate((words[first:int(starts.max(initial=0)) + 66], np.zeros(66, np.uint64)))
    moves = mix(padded, 1000 + turn)
    at = starts.astype(np.int64) - first
    seen: dict[int, np.ndarray] = {}
    sampled = {int(k) for s in steps for k in s}
    for step in range(max(sampled) + 1):
        if step in sampled:
            seen[step] = padded[at]
        at = np.minimum(at + ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64), len(padded) - 1)
    return [run_keys(np.column_stack([seen[int(k)] for k in s])) for s in steps]


def run_keys(columns: np.ndarray) -> np.ndarray:
    """One hash for each row."""
    key = np.zeros(len(columns), np.uint64)
    for k in range(columns.shape[1]):
        key = mix(key ^ columns[:, k], k)
    return key


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a beginning of ``text``, and the length of that beginning."""
    steps = np.arange(len(text) + 1)
    row = steps.copy()
    for k, word in enumerate(item, 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate(([k], change)) - steps) + steps
    end = len(row) - 1 - int(row[::-1].argmin())
    return int(row[end]), end


class ItemIndex:
    """Buckets of a block of items for every walk."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, recall: float):
        self.ids, self.words = [], []
        for item_id, text in items:
            words = text_words(np.frombuffer((text or "").encode(), np.uint8))
            if len(words):
                self.ids.append(item_id)
                self.words.append(words)
        self.edits = [int(max_edits * len(w)) for w in self.words]
        # Items of similar length share their sampled steps, which a walk takes within the item.
        self.kinds = [min(len(w).bit_length(), 6) for w in self.words]
        left = lambda run: min([len(w) - run + 1 - run * e for w, e in zip(self.words, self.edits)], default=1)
        self.run = next(run for run in (3, 2, 1) if run == 1 or left(run) > 0)
        self.least = left(self.run)
        self.runs = np.unique(np.concatenate([window_hashes(w, self.run) for w in self.words] or [np.zeros(0, np.uint64)]))
        self.marks = np.zeros(2**_BITS, bool)
        self.marks[self.runs >> np.uint64(64 - _BITS)] = True
        self.reach = max([len(w) + e for w, e in zip(self.words, self.edits)], default=0)
        random = np.random.default_rng(5)
        self.steps: list[dict[int, np.ndarray]] = []
        self.buckets: list[dict[int, dict[int, list[tuple[int, int]]]]] = []
        kinds = np.array(self.kinds, int)
        # Without edits, the beginning is enough.
        anchors = [(i, at) for i, (w, e) in enumerate(zip(self.words, self.edits))
                   for at in sorted({0, len(w) // 4, len(w) // 2} if e else {0})]
        anchored, offsets = np.array(anchors, int).reshape(-1, 2).T
        self.shift = max([at + self.edits[i] for i, at in anchors], default=0)
        own, firsts = _side_by_side(self.words)
        tried = np.concatenate([random.permutation(np.flatnonzero(kinds == k))[:100] for k in np.unique(kinds)]
                               or [np.zeros(0, int)]).repeat(16)
        parts = np.arange(len(tried)) % 4
        copies = [_edited(self.words[i], self.edits[i], random, None if part == 3 else int(part)) for i, part in zip(tried, parts)]
        edited, starts = _side_by_side(copies)
        copy = np.arange(len(copies)).repeat([len(c) for c in copies])
        places = np.concatenate([start + np.arange(len(c)) for start, c in zip(starts, copies)] or [starts])
        groups = 4 * kinds[tried] + parts
        missed = np.ones(len(tried), bool)
        marked = lambda keys, items: keys ^ mix(items.astype(np.uint64))
        while self.words and len(self.steps) < 64 and (
                np.bincount(groups, missed) > (1 - recall) * np.bincount(groups)).any():
            turn = len(self.steps)
            steps = {int(k): np.sort(random.choice(2 ** (k - 1), min(SAMPLED, 2 ** (k - 1)), replace=False))
                     for k in np.unique(kinds)}
            buckets: dict[int, dict[int, list[tuple[int, int]]]] = {k: {} for k in steps}
            for k, keys, others in zip(steps, walk_keys(own, firsts[anchored] + offsets, turn, list(steps.values())),
                                       walk_keys(edited, places, turn, list(steps.values()))):
                of_kind, like = np.flatnonzero(kinds[anchored] == k), np.flatnonzero(kinds[tried[copy]] == k)
                for i in of_kind.tolist():
                    buckets[k].setdefault(int(keys[i]), []).append(anchors[i])
                met = np.isin(marked(others[like], tried[copy[like]]), marked(keys[of_kind], anchored[of_kind]))
                missed[copy[like[met]]] = False
            self.steps.append(steps)
            self.buckets.append(buckets)
        self.keys = [{k: np.sort(np.array(list(b), np.uint64)) for k, b in buckets.items()} for buckets in self.buckets]

    def search(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """item_id, first word, end and edits of the disjoint best matches of each item in a text."""
        if not self.words or len(words) < self.run:
            return []
        runs = window_hashes(words, self.run)
        hits = np.flatnonzero(self.marks[runs >> np.uint64(64 - _BITS)])
        hits = hits[self.runs[np.minimum(np.searchsorted(self.runs, runs[hits]), len(self.runs) - 1)] == runs[hits]]
        if len(hits) < self.least:
            return []
        total = np.zeros(len(words) + self.reach + 1, np.int32)
        total[hits + 1] = 1
        total = np.cumsum(total)
        begins = np.cumsum(np.append(0, total[self.reach:self.reach + len(words)] - total[:len(words)] >= self.least))
        starts = np.arange(len(words))
        starts = starts[begins[1:] > begins[np.maximum(starts - self.shift, 0)]]
        if not len(starts):
            return []
        found: Counter[tuple[int, int, int]] = Counter()
        for turn, steps in enumerate(self.steps):
            kinds = list(steps)
            for kind, keys in zip(kinds, walk_keys(words, starts, turn, [steps[k] for k in kinds])):
                known = self.keys[turn][kind]
                for k in np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys):
                    found.update((i, int(starts[k]), at) for i, at in self.buckets[turn][kind][int(keys[k])])
        matches: list[tuple[int, int, int, int]] = []
        for (i, met, at), _ in found.most_common():
            item, most = self.words[i], self.edits[i]
            start = met - at
            if any(m[:2] == (i, 0) and start < m[3] and m[2] < start + len(item) for m in matches):
                continue  # next to a whole copy, which is the better match
            low, high = max(start - most, 0) if at else met, start + len(item) + most
            if np.isin(item, words[low:high], invert=True).sum() > most:
                continue  # each of these words needs an edit
            edits, length = edit_distance(item[at:], words[met:high])
            before, back = edit_distance(item[:at][::-1], words[low:met][::-1])
            if edits + before <= most:
                matches.append((i, edits + before, met - back, met + length))
        best: list[tuple[int, int, int, int]] = []
        for i, edits, start, end in sorted(matches):
            if not any(m[0] == self.ids[i] and start < m[2] and m[1] < end for m in best):
                best.append((self.ids[i], start, end, edits))
        return best


def text_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text in lower case."""
    return span_hashes(data, *word_spans(data), lower=True)


def _side_by_side(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows in one array, each followed by zeros beyond a walk's reach, and where each starts."""
    gap = np.zeros(66, np.uint64)
    return (np.concatenate([part for row in rows for part in (row, gap)] or [gap]),
            np.cumsum([0, *(len(row) + 66 for row in rows)])[:-1])


def _edited(words: np.ndarray, edits: int, random: np.random.Generator, third: int | None = None) -> np.ndarray:
    """``words`` after some random replacements, deletions and insertions, all in one ``third`` (0, 1 or 2) if given."""
    out = list(words)
    for _ in range(edits):
        at = int(random.integers(len(out)) if third is None else (third + random.random()) * len(out) / 3)
        kind = random.integers(3)
        out[at:at + (kind != 2)] = [] if kind == 1 and len(out) > 1 else [np.uint64(random.integers(2**62))]
    return np.array(out, np.uint64)


def find_items(docs: DataFrame, items: DataFrame, *, max_edits: float = 0.15, recall: float = 0.95,
               block: int = 20_000) -> DataFrame:
    """Where documents (doc_id, text) hold an item (item_id, text) with at most ``max_edits`` edits per word of it."""
    blocks = -(-items.count() // block) or 1
    matches = None
    for k in range(blocks):
        rows = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct()
        index = ItemIndex([tuple(r) for r in rows.orderBy("item_id", "text").collect()], max_edits, recall)

        def search(batches, index=index):
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")))
                        for match in index.search(text_words(text))]
                columns = [list(c) for c in zip(*rows)] if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3)],
                    ["doc_id", "item_id", "first_word", "end_word", "edits"])

        found = docs.select("doc_id", "text").mapInArrow(search, MATCHES)
        matches = found if matches is None else matches.union(found)
    return matches


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``documents`` that nearly equals an item of ``benchmark``."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
