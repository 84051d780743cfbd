"""Exact comparison of the texts of many pairs of documents, which sends a text once for each comparison at most."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.llm.tables import stored
from driftlog.llm.words import mix, texts

#: Texts that are compared with one copy of another.
PART = 64
#: Rows of three numbers that a join may send to every task: 24 MB.
BROADCAST_ROWS = 1_000_000


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    both = shared(x, y)
    return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)


def shared(x: np.ndarray, y: np.ndarray) -> int:
    """Number of common values of two sorted sets."""
    if not len(x) or not len(y):
        return 0
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())


def sketch(tokens: np.ndarray) -> bytes:
    """A bit for each of two to four times as many hashed buckets as tokens, set for an odd number of tokens in it."""
    bits = 1 << max((2 * len(tokens)).bit_length(), 6)
    odd = np.bincount((mix(tokens, 78) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_apart(x: np.ndarray, y: np.ndarray) -> int:
    """Of two sketches: a number of tokens that at least are in one set only."""
    while len(x) != len(y):  # the larger one is folded: two buckets become one
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def pairs_in_reach(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for this Jaccard similarity; ``sketches`` has doc_id, n (tokens) and sketch."""
    @F.arrow_udf(T.BooleanType())
    def near(x: pa.Array, y: pa.Array, total: pa.Array) -> pa.Array:
        bytes_of = lambda value: np.frombuffer(value.as_buffer(), np.uint8)
        return pa.array([(100 + percent) * least_apart(bytes_of(a), bytes_of(b)) <= (100 - percent) * n
                         for a, b, n in zip(x, y, total.to_pylist())], pa.bool_())

    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("n").alias(f"n{name}"), F.col("sketch").alias(f"s{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(near("sa", "sb", F.col("na") + F.col("nb"))).select("a", "b"))


def matching_pairs(docs: DataFrame, pairs: DataFrame, prepare: Callable, match: Callable) -> DataFrame:
    """The pairs (a, b) for which ``match(prepare(text of a), prepare(text of b))`` holds; texts are UTF-8 bytes.

    A document b may be in any number of pairs: its partners are dealt out in parts, each with a copy of b's text.
    Rows that share an id are one document, which matches if any of its texts does.
    """
    pairs = stored(pairs.where("a != b").distinct(), "pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PART).alias("parts"))
    dealt = stored(pairs.join(parts, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("doc_id")), "dealt_pairs")
    wanted = stored(dealt.unionByName(dealt.select("b", "part", F.col("b").alias("doc_id")).distinct()), "wanted_texts")
    rows = docs.select("doc_id", "text").join(
        F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, "doc_id")

    def compare(batches):
        group, own = None, []
        for batch in batches:
            found = []
            for a, b, part, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "b", "part")], texts(batch.column("text"))):
                ready = prepare(text)
                if group != (b, part):
                    group, own = (b, part), []
                if a == b:
                    own.append(ready)
                elif any(match(ready, other) for other in own):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (rows.repartition("b", "part").sortWithinPartitions("b", "part", F.col("doc_id") != F.col("b"))
            .select("doc_id", "b", "part", "text").mapInArrow(compare, "a long, b long"))
