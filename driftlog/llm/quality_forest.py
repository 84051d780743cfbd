"""Quality rules judged by isolation forests.

Rule statistics of each text are points; documents that few random splits set apart from the rest are
anomalous.  Symbols, repetition and word shape have a forest each, because being rare is a fault in one
and harmless in another: how short an average path may be is calibrated on labelled documents for each.

Null and empty texts have zeros in all statistics and fail the length rule.  A missing or
one-sided label table leaves the forests without thresholds, so only the fixed rules decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.llm.tables import stored
from driftlog.llm.words import _SPACE, line_spans, span_hashes, text_slices, window_hashes, word_spans
from driftlog.session import table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
              "n_bytes")
#: Columns of ``_points`` that each forest splits.
FORESTS = {"symbols": [1], "repeats": [2, 3], "shape": [0, 4, 5]}
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?.,;:", np.uint8))


def text_statistics(data: np.ndarray) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for the UTF-8 bytes of one text."""
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return (0, 0, int(_SYMBOL[data].sum()), 0, 0, 0, 0, 0, len(data))
    line_starts, line_ends = line_spans(data)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    windows = window_hashes(span_hashes(data, starts, ends), 3)
    repeated = 0
    if len(windows):
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[k:k + len(again)] |= again
        repeated = int(covered.sum())
    return (n, int(((data & 0xC0) != 0x80).sum() - _SPACE[data].sum()), int(_SYMBOL[data].sum()),
            len(lines) - len(np.unique(lines)), repeated, len(lines), int(_CAPITAL[data].sum()),
            int(_MARK[data].sum()), len(data))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(column: pa.Array) -> pa.Array:
    data, offsets = text_slices(column)
    rows = np.array([text_statistics(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                    np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(STATISTICS))], list(STATISTICS))


def _points(s: pd.DataFrame) -> np.ndarray:
    """Rule statistics as ratios, so that long and short documents compare."""
    words = np.maximum(s["n_words"].to_numpy(float), 1)
    lines = np.maximum(s["n_lines"].to_numpy(float), 1)
    chars = np.maximum(s["word_chars"].to_numpy(float), 1)
    return np.column_stack([
        chars / words, s["n_symbols"] / words, s["n_dup_lines"] / lines, s["n_repeat_words"] / words,
        s["n_capitals"] / chars, s["n_marks"] / words]).astype(float)


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` points."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, np.where(n > 1, 1.0, 0.0))


def _tree(points: np.ndarray, depth: int, random: np.random.Generator, nodes: list) -> int:
    """Append the tree over ``points`` to ``nodes`` as (feature, split, left, right, path) and return its root."""
    at = len(nodes)
    nodes.append(None)
    low, high = points.min(axis=0), points.max(axis=0)
    wide = np.flatnonzero(high > low)
    if depth == 0 or len(points) < 2 or not len(wide):
        nodes[at] = (-1, 0.0, at, at, float(_expected_path(np.array(len(points)))))
        return at
    feature = int(random.choice(wide))
    split = float(random.uniform(low[feature], high[feature]))
    left = points[:, feature] <= split
    nodes[at] = (feature, split, _tree(points[left], depth - 1, random, nodes),
                 _tree(points[~left], depth - 1, random, nodes), 0.0)
    return at


def grow_forest(points: np.ndarray, trees: int, tree_size: int, seed: int = 7) -> list[tuple[np.ndarray, ...]]:
    """Isolation trees, each over a random part of ``points``, as arrays of their nodes."""
    random = np.random.default_rng(seed)
    forest = []
    for _ in range(trees if len(points) else 0):
        nodes: list = []
        part = points[random.choice(len(points), min(tree_size, len(points)), replace=False)]
        _tree(part, int(np.ceil(np.log2(max(len(part), 2)))) + 2, random, nodes)
        forest.append(tuple(map(np.array, zip(*nodes))))
    return forest


def mean_paths(forest: list[tuple[np.ndarray, ...]], points: np.ndarray) -> np.ndarray:
    """Average number of splits that set each point apart."""
    total = np.zeros(len(points))
    rows = np.arange(len(points))
    for feature, split, left, right, path in forest:
        at = np.zeros(len(points), int)
        while True:
            open_ = feature[at] >= 0
            if not open_.any():
                break
            total += open_
            to = np.where(points[rows, feature[at]] <= split[at], left[at], right[at])
            at = np.where(open_, to, at)
        total += path[at]
    return total / max(len(forest), 1)


def quality_verdicts(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, trees: int = 50,
                     tree_size: int = 256, most_good_lost: float = 0.001) -> DataFrame:
    """Rule statistics, mean isolation paths (``path_symbols``, ...) and verdict of every document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  The trees are grown on
    ``sample`` documents (those with the smallest hash of their id); all others are only scored.
    Of the documents that pass the fixed rules, each threshold is the path length that separates the
    labelled classes best among those that lose at most ``most_good_lost`` of the good documents.
    """
    rules = docs.select("doc_id", _statistics("text").alias("s")).select("doc_id", "s.*")
    rules = stored(rules, "rule_statistics")
    part = _points(rules.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas())
    forests = {name: grow_forest(part[:, columns], trees, tree_size) for name, columns in FORESTS.items()}

    @F.pandas_udf(T.StructType([T.StructField(f"path_{name}", T.DoubleType()) for name in FORESTS]))
    def paths(s: pd.DataFrame) -> pd.DataFrame:
        points = _points(s)
        return pd.DataFrame({f"path_{name}": mean_paths(forests[name], points[:, columns]) for name, columns in FORESTS.items()})

    scored = stored(rules.withColumn("p", paths(F.struct(*STATISTICS))).select("*", "p.*").drop("p"), "rule_paths")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = scored.where(~failed).join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")
    sound = F.lit(True)
    for name in FORESTS:
        step = F.round(F.col(f"path_{name}") * 50)
        counts = labelled.groupBy(step.alias("step"), "quality").count().toPandas()
        sound &= step > F.lit(calibrated(counts, most_good_lost))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & sound)


def calibrated(counts: pd.DataFrame, most_good_lost: float) -> float:
    """The largest step of path length to reject; below all steps if no labelled anomaly would be found."""
    grid = counts.pivot_table(index="step", columns="quality", values="count", aggfunc="sum", fill_value=0)
    if 0 not in grid or 1 not in grid:
        return -1.0
    bad, good = (grid[k].cumsum() / grid[k].sum() for k in (0, 1))
    gain = (bad - good).where(good <= most_good_lost, -1.0)
    return float(gain.idxmax()) if gain.max() > 0 else -1.0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict for every row of ``documents``."""
    verdicts = quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", *[f"path_{name}" for name in FORESTS])
