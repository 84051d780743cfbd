"""Groups of documents that share most of their word shingles, by trees of chosen paths.

Every document has a signature of ``COORDINATES`` minwise tokens.  A tree sends the documents of a node to its children
by their tokens in one or two coordinates, which the node chooses, so similar documents stay together on some path while
others part.  Nodes are split until they are small, and what is left in a node is compared exhaustively: first by
sketches, then on whole shingle sets.  As many independent trees are used as the wanted recall takes.

Documents only have to be compared as long as they may be in different groups.  Those of a node are first compared with
its most central one, which shares the most nodes with others and mostly is what near copies were made from.  Only nodes
that this leaves in several groups are split or compared exhaustively.  A node that stays large at the greatest depth is
cut into blocks, and every pair of blocks is compared by a task of its own.

A text that is null, empty or without words has no shingles and links with nothing; one with fewer words than a shingle
has one shingle, the whole text.  Equal sets are compared once.  Rows that share an id are one document with the links of
each; a row without an id only joins the group of an equal set.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.graph import components
from driftlog.llm.set_pairs import matching_pairs, similar
from driftlog.llm.tables import stored
from driftlog.llm.words import mix, shingles, texts
from driftlog.session import table

COORDINATES = 64
#: Depth at which nodes are first looked at, and at which they are no longer split.
START, DEEPEST = 2, 5
#: Most documents of a node or block that one task compares.
LEAF = 4096
#: Documents whose first nodes one task counts; each has some twenty.
PER_TASK = 5_000
#: Bits of the sketch that tells how much two sets differ at least.
BITS = 1024
#: Sets with this many shingles are also judged by their signatures.
LARGE = 1000
_MASK = np.uint64(COORDINATES - 1)


def signature(tokens: np.ndarray) -> np.ndarray:
    """A minwise token for every coordinate: the least of those dealt to it, or that of a coordinate chosen by hashing."""
    order = mix(tokens, 31)
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (tokens & _MASK).astype(np.int64), order)
    empty = least == np.iinfo(np.uint64).max
    source, todo, turn = np.arange(COORDINATES), np.flatnonzero(empty), 0
    while len(todo):
        turn += 1
        source[todo] = (mix(todo.astype(np.uint64), turn) & _MASK).astype(np.int64)
        todo = todo[empty[source[todo]]]
    return mix(least[source] + np.arange(COORDINATES, dtype=np.uint64))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """A bit for each of ``BITS`` hashed buckets, set for an odd number of tokens: sets differ in as many tokens at least."""
    odd = np.bincount((mix(tokens, 77) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def children(nodes: np.ndarray, minwise: np.ndarray, branches: float) -> np.ndarray:
    """The next nodes of a document's ``nodes``: one for each, and a second for some, ``branches`` on average."""
    first, second = (mix(nodes, seed) & _MASK for seed in (101, 102))
    more = mix(nodes, 103) < np.uint64((branches - 1) * 2**64)
    return np.concatenate([mix(nodes ^ minwise[first.astype(np.int64)]), mix(nodes ^ minwise[second.astype(np.int64)], 1)[more]])


def trees_for(recall: float, similarity: float) -> int:
    """Trees that keep a pair of this similarity together in at least one with probability ``recall``."""
    together, more = 1.0, 1 / similarity - 1
    for _ in range(DEEPEST):
        stays = similarity * together
        together = stays + more * stays * (1 - stays)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def chosen_path_groups(docs: DataFrame, *, size: int, percent: int, recall: float = 0.9999) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id that links reach) of every row, for links of at least ``percent``
    Jaccard similarity between sets of ``size``-word shingles."""
    trees, branches = mix(np.arange(trees_for(recall, percent / 100), dtype=np.uint64), 7), 100 / percent

    def describe(batches):
        for batch in batches:
            sets = [shingles(text, size) for text in texts(batch.column("text"))]
            with np.errstate(over="ignore"):
                keys = [np.array([mix(s, 91).sum(dtype=np.uint64), mix(s, 92).sum(dtype=np.uint64)]).tobytes() for s in sets]
            minwise = [signature(s) if len(s) else None for s in sets]
            bytes_of = lambda values: pa.array([None if x is None else x.tobytes() for x in values], pa.binary())
            nodes = pa.array([None if x is None else start(x).view(np.int64) for x in minwise], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), nodes,
                 bytes_of(minwise), bytes_of(sketch(s) if len(s) else None for s in sets)],
                ["doc_id", "n", "key", "nodes", "minwise", "sketch"])

    def start(minwise):
        nodes = trees
        for _ in range(START):
            nodes = children(nodes, minwise, branches)
        return np.unique(nodes)

    def split(batches):
        for batch in batches:
            nodes = batch.column("node").to_numpy().view(np.uint64)
            yield _posts(batch, [children(nodes[k:k + 1], minwise, branches) for k, minwise in enumerate(_values(batch.column("minwise")))])

    traits = "doc_id long, n long, key binary, nodes array<long>, minwise binary, sketch binary"
    described = stored(docs.select("doc_id", "text").mapInArrow(describe, traits), "set_traits")
    classes = (described.where("n > 0 and doc_id is not null").groupBy("n", "key").agg(F.min("doc_id").alias("class")))
    members = stored(described.select("doc_id", "n", "key").join(classes, ["n", "key"], "left").select("doc_id", "n", "class"), "equal_sets")
    described = described.where("n > 0")
    # Only the nodes are sent here; signatures are several times as large.
    single = members.where("doc_id = class").select("doc_id").repartition(described.count() // PER_TASK + 1, "doc_id").distinct()
    first = described.select("doc_id", "nodes").join(single, "doc_id", "left_semi")
    post = "node long, doc_id long"
    verified = lambda pairs: matching_pairs(docs, pairs, lambda text: shingles(text, size), lambda x, y: similar(x, y, percent))

    posts = _together(first.select(F.explode("nodes").alias("node"), "doc_id"))
    links = stored(verified(_central_pairs(posts)), "central_links")
    groups = stored(components(links).select(F.col("node").alias("doc_id"), "component"), "central_groups")
    posts, leaves = _divided(posts, groups), []
    for _ in range(START, DEEPEST):
        leaves.append(posts.where(F.col("number") <= LEAF))
        posts = posts.where(F.col("number") > LEAF)
        if posts.isEmpty():
            break
        posts = posts.select("node", "doc_id").join(described.select("doc_id", "minwise"), "doc_id").select("node", "doc_id", "minwise")
        posts = _divided(_together(posts.mapInArrow(split, post)), groups)
    posts = reduce(DataFrame.unionByName, [*leaves, posts])
    for nearest in (True, False):  # most groups grow together by nearest pairs, which spares their other pairs
        links = links.union(stored(verified(_close_pairs(posts, described, percent, nearest)), "leaf_links"))
        groups = stored(components(links).select(F.col("node").alias("doc_id"), "component"), "leaf_groups")
        if nearest:
            posts = _divided(posts.select("node", "doc_id", "number"), groups)
    return members.join(groups.withColumnRenamed("doc_id", "class"), "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class", "doc_id").alias("component_id"))


def _values(column: pa.Array | pa.ChunkedArray):
    return (np.frombuffer(x.as_buffer(), np.uint64) for x in column)


def _posts(batch: pa.RecordBatch, nodes: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in nodes])
    nodes = np.concatenate([*nodes, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(ids, pa.int64())], ["node", "doc_id"])


def _together(posts: DataFrame) -> DataFrame:
    """Nodes with several documents, with their ``number``."""
    numbers = posts.groupBy("node").agg(F.count("*").alias("number")).where("number > 1")
    return stored(posts.join(numbers, "node"), "tree_nodes")


def _central_pairs(posts: DataFrame) -> DataFrame:
    """Each document with the most central one of each of its nodes."""
    central = posts.groupBy("doc_id").agg(F.sum("number").alias("weight"))
    best = posts.join(central, "doc_id").groupBy("node").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("b"))
    return posts.join(best, "node").select(F.col("doc_id").alias("a"), "b")


def _divided(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes whose documents are in several groups, with the ``component`` of each document and the largest, ``main``."""
    placed = posts.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("node", "component").agg(F.count("*").alias("size"))
    main = (sizes.groupBy("node").agg(F.max(F.struct("size", "component")).alias("m"), F.count("*").alias("groups"))
            .where("groups > 1").select("node", F.col("m.component").alias("main")))
    return stored(placed.join(main, "node"), "divided_nodes")


def _close_pairs(posts: DataFrame, described: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of documents that share a node, are in different groups, and whose sketches leave room for a link.

    ``nearest`` takes only the one for each document and node whose sketches differ least. Signatures, which are several
    times as large as sketches, are sent along only for the sets that are judged by them.
    """
    blocks = F.ceil(F.col("number") / LEAF)
    dealt = (posts.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     "doc_id", "component", "main"))
    keys = "node", "low", "high"
    rows = dealt.join(described.select("doc_id", "n", "sketch", F.when(F.col("n") >= LARGE, F.col("minwise")).alias("minwise")), "doc_id")

    def compare(batches):
        rest = []
        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
            starts = _changes(rows, keys)
            yield _compared(rows.slice(0, starts[-1]), starts[:-1], percent, nearest)
            rest = rows.slice(starts[-1]).to_batches()
        if rest:
            yield _compared(pa.Table.from_batches(rest), [0], percent, nearest)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _changes(rows: pa.Table, keys: tuple[str, ...]) -> list[int]:
    """The rows at which a new key begins."""
    values = [rows.column(key).to_numpy() for key in keys]
    return np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in values], axis=0))).tolist()


def _compared(rows: pa.Table, starts: list[int], percent: int, nearest: bool) -> pa.RecordBatch:
    """Pairs within each stretch of rows, from different groups and, of two blocks, from different ones."""
    found = [np.zeros((2, 0), np.int64)]
    if len(rows):
        ids, group, main, block, low, high, n = (rows.column(c).to_numpy() for c in (
            "doc_id", "component", "main", "block", "low", "high", "n"))
        sketches, minwise = np.array([*_values(rows.column("sketch"))]), np.zeros((len(rows), COORDINATES), np.uint64)
        for k in np.flatnonzero(n >= LARGE):
            minwise[k] = np.frombuffer(rows.column("minwise")[k].as_buffer(), np.uint64)
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        own = np.arange(start, end)
        for left in np.array_split(own[group[own] != main[own]], len(own) // 64 + 1):
            apart = (group[left][:, None] > group[own]) | (group[own] == main[own])
            apart &= (low[start] == high[start]) | (block[left][:, None] != block[own])
            apart &= 100 * np.minimum(n[left][:, None], n[own]) >= percent * np.maximum(n[left][:, None], n[own])
            x, y = np.nonzero(apart)
            x, y = left[x], own[y]
            bits = np.bitwise_count(sketches[x] ^ sketches[y]).sum(1, dtype=np.int64)
            near = (100 + percent) * bits <= (100 - percent) * (n[x] + n[y])
            x, y, bits = x[near], y[near], bits[near]
            # five standard deviations less than sets at the limit have in common
            least = COORDINATES * percent / 100 - 5 * math.sqrt(COORDINATES * percent * (100 - percent)) / 100
            near = (np.minimum(n[x], n[y]) < LARGE) | ((minwise[x] == minwise[y]).sum(1) >= least)
            x, y, bits = x[near], y[near], bits[near]
            if nearest:
                order = np.lexsort((y, bits / (n[x] + n[y]), x))
                order = order[np.unique(x[order], return_index=True)[1]]
                x, y = x[order], y[order]
            found.append(np.stack((np.maximum(ids[x], ids[y]), np.minimum(ids[x], ids[y]))))
    pairs = np.unique(np.concatenate(found, 1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every row of ``documents`` under 80 % similarity of four-word shingles; one row of each is kept."""
    groups = chosen_path_groups(table(spark, folder, "documents"), size=4, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
