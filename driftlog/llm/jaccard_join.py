"""Groups of documents that share most of their word shingles, by prefix filters under several token orders.

If two shingle sets are similar enough, they share a token among the first few of each set, and this
holds under every global order of the tokens.  Candidates share such a prefix token under all of
``ORDERS`` orders; what is left is verified exactly.  All orders put tokens that are in many documents
last (judged by a table of hashed document counts, whose errors cost time but no links) and break ties
in a different way each.

Before any set is fetched, a bit for each of ``64 * WORDS`` hashed buckets, set if the bucket has an odd number
of tokens, bounds how much two sets differ: by at least as many tokens as they differ in bits.  Pairs that pass are
held to larger sketches, which grow with the sets, before any text is sent.

Equal sets are one class, of which one document takes part.  Within the documents that share a token,
all are first compared with one of them, not with each other; only documents that this leaves in
different components are compared pairwise.  No link is lost: a pair is left out only if its documents
are connected already, or at a token that can't be the first that both have: each token before it would be
in one set only, and these would be too many for a link.

A null, empty or wordless text has no shingles and links with nothing; a text with fewer words than a
shingle has one shingle, the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftlog.llm.graph import components
from driftlog.llm.set_pairs import matching_pairs, pairs_in_reach, shared, similar, sketch
from driftlog.llm.tables import stored
from driftlog.llm.words import mix, portions, shingles, texts
from driftlog.session import table

ORDERS = 3
WORDS = 8
_PARITY = "struct<" + ", ".join(f"w{k}: bigint" for k in range(WORDS)) + ">"
_SLICES = 64


def document_counts(docs: DataFrame, size: int, bits: int = 20) -> np.ndarray:
    """A class of 0 to 63 for each of ``2**bits`` hashed tokens that grows with the number of documents that have them."""
    def count(batches):
        total = np.zeros(2**bits, np.int64)
        for batch in batches:
            for text in texts(batch.column("text")):
                total[shingles(text, size) >> np.uint64(64 - bits)] += 1
        parts = [part.astype(np.int32).tobytes() for part in np.split(total, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        levels = [np.minimum(4 * np.log2(1 + v), 255).astype(np.uint8).tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], ["slice", "levels"])

    rows = (docs.select("text").mapInArrow(count, "slice int, counts binary").repartition(_SLICES, "slice")
            .mapInArrow(add, "slice int, levels binary").collect())
    levels = np.frombuffer(b"".join(r["levels"] for r in sorted(rows)), np.uint8) if rows else np.zeros(2**bits, np.uint8)
    return np.maximum(levels.astype(int) - int(np.median(levels)) - 4, 0).clip(0, 63).astype(np.uint64)


def prefix(tokens: np.ndarray, percent: int, levels: np.ndarray, order: int) -> np.ndarray:
    """The first tokens under an order, in that order: as many as leave too few others for a link."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + 1
    if not len(tokens):
        return tokens
    shift = np.uint64(64 - (len(levels).bit_length() - 1))
    rank = levels[tokens >> shift] << np.uint64(58) | mix(tokens, order + 1) >> np.uint64(6)
    first = np.argpartition(rank, size - 1)[:size]
    return tokens[first[np.argsort(rank[first])]]


def parities(tokens: np.ndarray) -> np.ndarray:
    """``WORDS`` 64-bit words with a bit for each bucket that has an odd number of tokens."""
    odd = np.bincount((mix(tokens, 77) % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _apart() -> Column:
    """A number of tokens that at least are in one of two sets only, by their parities (pa, pb)."""
    return sum(F.bit_count(F.col(f"pa.w{k}").bitwiseXOR(F.col(f"pb.w{k}"))) for k in range(WORDS))


def _in_place(percent: int) -> Column:
    """Whether two sets of ``na`` and ``nb`` tokens may link and have their first common token at the places ``ia`` and
    ``ib``: no token before it is in both."""
    return ((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
            & ((100 + percent) * (F.col("ia") + F.col("ib")) <= (100 - percent) * (F.col("na") + F.col("nb"))))


def _binary(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def similar_groups(docs: DataFrame, *, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, for links of at least ``percent`` Jaccard similarity."""
    levels = document_counts(docs, size)

    def describe(batches):
        for batch in batches:
            start = 0
            for column in portions(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(column)), *facts(column)],
                                                 ["doc_id", "n", "key", "tokens", "parity", "sketch"])
                start += len(column)

    def facts(column):
        sets = [shingles(text, size) for text in texts(column)]
        with np.errstate(over="ignore"):
            keys = [np.array([mix(s, 91).sum(dtype=np.uint64), mix(s, 92).sum(dtype=np.uint64)]) for s in sets]
        first = [prefix(s, percent, levels, 0).view(np.int64) for s in sets]
        tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, first)]), pa.int32()),
                                          pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))
        odd = np.array([parities(s) for s in sets], np.int64).reshape(-1, WORDS)
        odd = pa.StructArray.from_arrays([pa.array(odd[:, k]) for k in range(WORDS)], [f"w{k}" for k in range(WORDS)])
        return [pa.array([len(s) for s in sets], pa.int64()), _binary(keys), tokens, odd,
                pa.array([sketch(s) for s in sets], pa.binary())]

    described = stored(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id long, n long, key binary, tokens array<long>, parity {_PARITY}, sketch binary"), "shingle_prefixes")
    near = lambda pairs: pairs_in_reach(stored(pairs.distinct(), "candidates"), described, percent)
    classes = described.where("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("class"))
    member = stored(described.select("doc_id", "n", "key").join(classes, ["n", "key"], "left")
                    .select("doc_id", "n", F.coalesce("class", "doc_id").alias("class")), "shingle_classes")
    group = Window.partitionBy("token").orderBy("a")
    first = lambda name: F.first(name).over(group)
    posts = (described.where("n > 0").join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
             .select(F.col("doc_id").alias("a"), F.col("n").alias("na"), F.posexplode("tokens").alias("ia", "token"))
             .select("*", first("a").alias("b"), first("na").alias("nb"), first("ia").alias("ib"),
                     F.row_number().over(group).alias("k"), F.lead("a").over(group).alias("next")))
    posts = stored(posts.where("k > 1 or next is not null").drop("k", "next"), "shared_tokens")

    pairs = posts.where((F.col("a") != F.col("b")) & _in_place(percent)).select("a", "b")
    links = stored(verified(docs, near(pairs), size, percent, levels), "first_links")
    placed = (posts.select("token", "a", "na", "ia")
              .join(components(links).select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
              .withColumn("ca", F.coalesce("ca", "a")))
    split = placed.groupBy("token").agg(F.min("ca").alias("low"), F.max("ca").alias("high")).where("low != high")
    parity = described.select(F.col("doc_id").alias("a"), F.col("parity").alias("pa"))
    placed = stored(placed.join(split.select("token", "low"), "token").join(parity, "a"), "split_tokens")
    other = placed.drop("low").withColumnsRenamed({"a": "b", "na": "nb", "ia": "ib", "ca": "cb", "pa": "pb"})
    apart = placed.where("ca != low")  # the larger component of a pair is never the lowest one
    rest = apart.join(other, (apart["token"] == other["token"]) & (F.col("ca") > F.col("cb")) & _in_place(percent)
                      & ((100 + percent) * _apart() <= (100 - percent) * (F.col("na") + F.col("nb"))))
    links = links.union(stored(verified(docs, near(rest.select("a", "b")), size, percent, levels), "other_links"))
    parts = components(links).withColumnRenamed("node", "class")
    return (member.join(parts, "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id")))


def verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose documents share a prefix token under every other order and are similar enough."""
    def prepare(text: np.ndarray) -> list[np.ndarray]:
        tokens = shingles(text, size)
        return [tokens, *[np.sort(prefix(tokens, percent, levels, k)) for k in range(1, ORDERS)]]

    def match(x: list[np.ndarray], y: list[np.ndarray]) -> bool:
        return all(shared(*both) for both in zip(x[1:], y[1:])) and similar(x[0], y[0], percent)

    return matching_pairs(docs, pairs, prepare, match)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every row of ``documents`` under 85 % similarity of four-word shingles."""
    return similar_groups(table(spark, folder, "documents"), size=4, percent=85)
