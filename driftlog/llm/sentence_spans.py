r"""Removal of passages that repeat across documents, found as runs of consecutive sentences.

Every run of sentences is hashed and all runs are joined globally.  The first occurrence (smallest
doc_id, then position) stays; sentences that any other occurrence covers go.

A sentence ends at ``.``, ``!`` or ``?`` before white space, or at a line break.  A run is the shortest
one that starts or ends at a sentence and has at least ``min_words`` words in two or more sentences;
one sentence of twice that length also counts.  This is mostly two or three sentences, so that a passage which
begins and ends inside sentences is found by the whole ones between.  Runs compare by their words, with A-Z
taken as a-z.

Two short sentences also repeat by chance, so a stretch of repeated sentences only goes if it has ``least_words`` words
in all; any longer passage has that many in its whole sentences.

Null, empty and shorter texts have no runs and stay as they are, as do rows without a doc_id.  Rows that share a doc_id
are cut each by its own text; equal ones count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.llm.words import run_hashes, span_hashes, texts, word_spans
from driftlog.session import table

_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
REMOVED = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.LongType())])


def sentence_runs(data: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (byte offsets) of each run of sentences."""
    starts, ends = word_spans(data)
    if len(starts) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    stop = _STOP[data[ends - 1]]
    stop[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    stop[-1] = True
    edge = np.concatenate(([0], np.flatnonzero(stop) + 1))  # sentence k has the words edge[k] to edge[k + 1]
    k = np.arange(len(edge) - 1)
    forward = np.searchsorted(edge, edge[k] + min_words)
    forward += (forward == k + 1) & (edge[k + 1] - edge[k] < 2 * min_words)
    backward = np.searchsorted(edge, edge[k + 1] - min_words, side="right") - 1
    backward -= (backward == k) & (edge[k + 1] - edge[k] < 2 * min_words)
    runs = np.concatenate((np.column_stack((k, forward))[forward < len(edge)],
                           np.column_stack((backward, k + 1))[backward >= 0]))
    first, last = np.divmod(np.unique(runs[:, 0] * len(edge) + runs[:, 1]), len(edge))
    words = span_hashes(data, starts, ends, lower=True)
    return run_hashes(words, edge[first], edge[last]), starts[edge[first]], ends[edge[last] - 1]


def repeated_spans(docs: DataFrame, *, min_words: int = 10) -> DataFrame:
    """doc_id, a hash of the text, and start and end (byte offsets) of every run of sentences that repeats an earlier one."""
    def runs(batches):
        for batch in batches:
            found = [sentence_runs(text, min_words) for text in texts(batch.column("text"))]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), pa.int64())
            hashes, starts, ends = (np.concatenate([f[i] for f in found] or [np.zeros(0)]) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.uint64).view(np.int64)), batch.column("doc_id").take(rows), batch.column("copy").take(rows),
                 pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], ["run", "doc_id", "copy", "start", "end"])

    spans = (docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("copy"))
             .mapInArrow(runs, "run long, doc_id long, copy long, start int, end int"))
    firsts = (spans.groupBy("run").agg(F.min(F.struct("doc_id", "copy", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("run", "first"))
    return (spans.join(firsts, "run").where(F.struct("doc_id", "copy", "start") != F.col("first"))
            .select("doc_id", "copy", "start", "end"))


@F.arrow_udf(REMOVED)
def _cut(column: pa.Array, spans: pa.Array, least_words: pa.Array) -> pa.Array:
    """Each text without the stretches that its spans cover and the white space after them, and the number of bytes removed."""
    left, removed = [], []
    for data, cuts, least in zip(texts(column), spans.to_pylist(), least_words.to_pylist()):
        keep = np.ones(len(data), bool)
        starts, _ = word_spans(data)
        stretches = []
        for cut in sorted((c["start"], c["end"]) for c in cuts):
            if stretches and np.searchsorted(starts, cut[0]) <= np.searchsorted(starts, stretches[-1][1]):  # no word between
                stretches[-1][1] = max(stretches[-1][1], cut[1])
            else:
                stretches.append([*cut])
        for start, end in stretches:
            first, after = np.searchsorted(starts, (start, end))
            if after - first >= least:
                keep[start:starts[after] if after < len(starts) else len(data)] = False
        left.append(data[keep].tobytes().decode("utf-8", "replace"))
        removed.append(int(len(data) - keep.sum()))
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


def without_repeats(docs: DataFrame, *, least_words: int = 20, **limits) -> DataFrame:
    """``docs`` with cleaned ``text`` and the number of bytes taken out of it as ``bytes_removed``."""
    spans = (repeated_spans(docs, **limits).groupBy(F.col("doc_id").alias("__doc"), F.col("copy").alias("__copy"))
             .agg(F.collect_set(F.struct("start", "end")).alias("__spans")))
    hit = F.col("__spans").isNotNull()
    joined = docs.join(spans, (docs["doc_id"] == spans["__doc"]) & (F.xxhash64(docs["text"]) == spans["__copy"]), "left")
    cut = _cut("text", F.coalesce("__spans", F.array().cast("array<struct<start: int, end: int>>")), F.lit(least_words))
    return (joined.withColumn("__cut", cut).withColumn("text", F.when(hit, F.col("__cut.text")).otherwise(F.col("text")))
            .withColumn("bytes_removed", F.when(hit, F.col("__cut.removed")).otherwise(0))
            .select(*[c for c in docs.columns if c != "bytes_removed"], "bytes_removed"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without passages that an earlier document has."""
    return without_repeats(table(spark, folder, "documents")).select("doc_id", "bytes_removed", "text")
