"""A word-count baseline for language-model scores.

A token is a word in lower case (A-Z), or the end of a text.  Counts cover all training texts.
Frequent words are looked up in a table of at most ``frequent`` rows; only the others are joined with
the full counts.  Null and empty texts hold only the end token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlog.llm.tables import stored
from driftlog.llm.words import portions, word_hashes

END = -1


def count_words(docs: DataFrame) -> DataFrame:
    """Number of times each word (by hash) or end is in the texts."""
    def count(batches):
        for batch in batches:
            words = word_hashes(batch.column("text"))[1].view(np.int64)
            found, counts = np.unique(np.append(words, np.full(len(batch), END)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(docs: DataFrame, training: Column, *, frequent: int = 200_000) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens and base_score: add-one smoothed log10 probabilities of its tokens."""
    counts = stored(count_words(docs.where(training)), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas().sort_values("word")
    known, logs = top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(float) + 1)

    def look_up(batches):
        for batch in batches:
            first = 0
            for part in portions(batch.column("text")):
                size = len(part)
                texts, words = word_hashes(part)
                texts, words = np.append(texts, np.arange(size)), np.append(words.view(np.int64), np.full(size, END))
                own, place = np.unique(words, return_inverse=True)
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                hit = known[at] == own if len(known) else np.zeros(len(own), bool)
                worth = np.where(hit, logs[at], 0) if len(known) else np.zeros(len(own))
                hit = hit[place]
                # One row of each text sums up its frequent words; the others are its rare words.
                rare, n = np.unique(texts[~hit] * len(own) + place[~hit], return_counts=True)
                rare_texts, rare_words = np.divmod(rare, len(own))
                summed = np.arange(size + len(rare)) < size
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + np.append(np.arange(size), rare_texts))),
                     pa.array(np.append(np.zeros(size, np.int64), own[rare_words])),
                     pa.array(np.append(np.bincount(texts[hit], minlength=size), n)), pa.array(summed),
                     pa.array(np.append(np.bincount(texts, worth[place], size), np.zeros(len(rare))))],
                    ["doc_id", "word", "n", "summed", "logs"])
                first += size

    rows = docs.select("doc_id", "text").mapInArrow(look_up, "doc_id long, word long, n long, summed boolean, logs double")
    rows = stored(rows, "document_words")
    rare = (rows.where("not summed").join(counts.withColumnRenamed("n", "c"), "word", "left")
            .select("doc_id", "n", F.when(F.col("c") > 0, F.col("n")).otherwise(0).alias("known"),
                    (F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("logs")))
    rows = rows.where("summed").select("doc_id", "n", F.col("n").alias("known"), "logs").union(rare)
    return rows.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("logs").alias("l")).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("l") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"))
