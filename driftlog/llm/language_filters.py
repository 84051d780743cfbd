"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one Bloom filter whose slots hold a bit for each language, so one lookup
returns every language that contains an n-gram.  A text's hits per language, corrected for the
filter's false positives, decide.

An n-gram belongs to a language if it makes up at least ``rare`` of the language's training
n-grams and ``share`` of the rate that it has in the language where it is most frequent.
A text that is null or has no letter gets the language ``und`` and score 0; a text with letters
but no known n-gram gets the language with the most training text and score 0.  Without any
training text, every text is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.llm.words import mix, portions, text_slices
from driftlog.session import table

UNDETERMINED = "und"
SIZE = 5
PROBES = 3
PLANE = 63
#: Bytes of text that are looked up at a time; their n-grams and slots take some sixty times as much memory.
AT_ONCE = 2**18
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
#: ASCII letters and all bytes of longer characters stay; anything else separates words.
_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``SIZE``-byte n-grams of all texts in lower case as numbers, and the offsets of each text's own.

    Texts are padded with spaces, so that every text has an n-gram; n-grams of separators only are 0.
    """
    padded = pc.binary_join_element_wise("    ", pc.utf8_lower(column.fill_null("")), "    ", "")
    data, offsets = text_slices(padded)
    letters = _LETTER[data[offsets[0]:offsets[-1]]]
    grams = np.zeros(max(len(letters) - SIZE + 1, 0), np.uint64)
    for k in range(SIZE):
        grams |= letters[k:k + len(grams)] << np.uint64(8 * k)
    grams[grams == sum(32 << 8 * k for k in range(SIZE))] = 0
    return grams, np.minimum(offsets - offsets[0], len(grams))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Occurrences of each n-gram in the texts of each language (columns lang, text)."""
    def count(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary):
                for part in portions(batch.column("text").filter(pc.equal(langs.indices, k)), 2**20):
                    grams, _ = ngrams(part)
                    values, counts = np.unique(grams[grams > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                         pa.array(counts)], ["lang", "gram", "n"])

    counts = docs.select("lang", "text").where("lang is not null and text is not null").mapInArrow(
        count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilters:
    """Bit-sliced Bloom filters over the n-grams of all languages; made by ``fit``."""

    def __init__(self, langs: list[str], fallback: str, masks: np.ndarray):
        self.langs, self.fallback, self.masks = langs, fallback, masks
        bits = [(masks[k // PLANE] >> np.uint64(k % PLANE)) & np.uint64(1) for k in range(len(langs))]
        self.false_rates = [float(b.mean()) ** PROBES for b in bits]

    @classmethod
    def fit(cls, labelled: DataFrame, *, slots: int = 2_097_143, rare: float = 1e-6, share: float = 0.1) -> LanguageFilters:
        """Learn from all rows of ``labelled`` (lang, text); the driver only gets the filter's slots (a prime number)."""
        from driftlog.llm.tables import stored

        counts = stored(count_ngrams(labelled), "language_ngrams")
        totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        langs = sorted(totals)
        if not langs:
            return cls([], UNDETERMINED, np.zeros((1, 1), np.uint64))
        known = F.create_map(*[F.lit(x) for k, lang in enumerate(langs) for x in (lang, k)])
        size = F.create_map(*[F.lit(x) for lang in langs for x in (lang, float(totals[lang]))])
        rates = counts.select("gram", known[F.col("lang")].alias("k"), (F.col("n") / size[F.col("lang")]).alias("rate"))
        top = rates.where(F.col("rate") >= rare).groupBy("gram").agg(
            F.max("rate").alias("top"), F.collect_list(F.struct("k", "rate")).alias("each"))
        kept = top.select("gram", F.explode("each").alias("e"), "top").where(F.col("e.rate") >= share * F.col("top"))
        found = (kept.select(F.explode(F.array(*[_slot(F.col("gram"), p, slots) for p in range(PROBES)])).alias("slot"),
                             F.floor(F.col("e.k") / PLANE).alias("plane"), (F.col("e.k") % PLANE).alias("bit"))
                 .groupBy("plane", "slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")).toPandas())
        masks = np.zeros((-(-len(langs) // PLANE), slots), np.uint64)
        masks[found["plane"].to_numpy(int), found["slot"].to_numpy(int)] = found["mask"].to_numpy(np.uint64)
        return cls(langs, max(langs, key=lambda x: (totals[x], x)), masks)

    def predict(self, column: pa.Array) -> pa.Array:
        """Language and score (the corrected share of known n-grams, 0 to 1) of each text."""
        found = [self._predicted(part) for part in portions(column, AT_ONCE)]
        return pa.concat_arrays(found) if found else self._predicted(column)

    def _predicted(self, column: pa.Array) -> pa.Array:
        n = len(column)
        if not self.langs:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * n, pa.string()), pa.array(np.zeros(n))],
                                              names=["lang", "score"])
        grams, offsets = ngrams(column)
        real = grams > 0
        sizes = _sums(real, offsets)
        hits = np.zeros((len(self.langs), n))
        slots = [grams * np.uint64(_FACTORS[p]) % np.uint64(self.masks.shape[1]) for p in range(PROBES)]
        for plane, masks in enumerate(self.masks):
            found = masks[slots[0]] * real
            for s in slots[1:]:
                found &= masks[s]
            for k in range(plane * PLANE, min(len(self.langs), (plane + 1) * PLANE)):
                rate = self.false_rates[k]
                hit = _sums((found >> np.uint64(k % PLANE)) & np.uint64(1), offsets)
                hits[k] = np.maximum(hit - rate * sizes, 0) / max(1 - rate, 1e-9)
        best = hits.argmax(axis=0)
        score = np.clip(hits[best, np.arange(n)] / np.maximum(sizes, 1), 0, 1)
        langs = np.where(score > 0, np.array(self.langs, object)[best], self.fallback)
        letters = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(np.where(letters, langs, UNDETERMINED), pa.string()),
                                           pa.array(np.where(letters, score, 0.0))], names=["lang", "score"])

    def column(self, text: str) -> Column:
        """The prediction for a text column as a struct of lang and score."""
        model = self

        @F.arrow_udf(PREDICTION)
        def predict(column: pa.Array) -> pa.Array:
            return model.predict(column)

        return predict(text)


#: Below 2**23, so that a product with an n-gram (40 bits) fits a signed 64-bit number.
_FACTORS = [int(x) >> 41 | 1 for x in mix(np.arange(PROBES, dtype=np.uint64))]


def _slot(gram: Column, probe: int, slots: int) -> Column:
    """The same slot as in predictions."""
    return gram * F.lit(_FACTORS[probe]) % slots


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a fifth of the rows is held out from training."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    filters = LanguageFilters.fit(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", filters.column("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
