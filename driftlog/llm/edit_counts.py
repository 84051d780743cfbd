"""Token counts that follow edits without encoding whole texts again.

Each text keeps a segment tree whose leaves are pieces of about ``LEAF`` characters, cut between two
words, where the encoding's split pattern always cuts too.  Inner nodes hold the sums of characters and
tokens below them.  An edit encodes again only the leaves it touches, with two characters of context on
either side, and updates the sums above them.

A tree is a binary column: 32-bit integers, characters of all nodes and then their tokens, with node k
above nodes 2k and 2k + 1.  Null and empty texts have a tree with no tokens.  Edits apply in order; a
start or length beyond the text's end is cut to it, and an edit without a text to insert deletes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftlog.llm.attention_scores import encoding

LEAF = 256
_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
EDITED = T.StructType([T.StructField("text", T.StringType()), T.StructField("tree", T.BinaryType()),
                       T.StructField("n_tokens", T.LongType()), T.StructField("encoded_chars", T.LongType())])


def pieces(text: str) -> list[str]:
    """``text`` cut between words after every ``LEAF`` characters or more."""
    out, start = [], 0
    while len(text) - start > LEAF and (cut := _CUT.search(text, start + LEAF)):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the pieces of one text."""

    def __init__(self, nodes: np.ndarray):
        self.chars, self.tokens = nodes.reshape(2, -1)

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        size = 1 << (len(leaves) - 1).bit_length()
        nodes = np.zeros((2, 2 * size), np.int32)
        nodes[:, size:size + len(leaves)] = np.array(leaves, np.int32).T
        for k in range(size - 1, 0, -1):
            nodes[:, k] = nodes[:, 2 * k] + nodes[:, 2 * k + 1]
        return cls(nodes)

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one with characters beyond the end) and its first character."""
        node, start = 1, 0
        at = max(min(at, int(self.chars[1]) - 1), 0)
        while 2 * node < len(self.chars):
            node *= 2
            if at - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def set(self, node: int, chars: int, tokens: int) -> None:
        add = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += add[0]
            self.tokens[node] += add[1]
            node //= 2

    def leaves(self) -> list[tuple[int, int]]:
        half = len(self.chars) // 2
        return list(zip(self.chars[half:].tolist(), self.tokens[half:].tolist()))


def edit(text: str, tree: TokenTree, start: int, length: int, insertion: str, count) -> tuple[str, TokenTree, int]:
    """The text and tree after an edit, and the number of characters that ``count`` encoded for it."""
    start = max(min(start, len(text)), 0)
    end = min(start + max(length, 0), len(text))
    first, begin = tree.leaf(start - 2)
    last, tail = tree.leaf(end + 2)
    finish = tail + int(tree.chars[last])
    region = text[begin:start] + insertion + text[end:finish]
    text = text[:begin] + region + text[finish:]
    parts = [(len(part), count(part)) for part in pieces(region)]
    if len(parts) <= last - first + 1:
        for node in range(first, last + 1):
            tree.set(node, *(parts[node - first] if node - first < len(parts) else (0, 0)))
    else:  # the tree needs more leaves; none of the others is encoded again
        half, leaves = len(tree.chars) // 2, tree.leaves()
        leaves[first - half:last - half + 1] = parts
        tree = TokenTree.of([leaf for leaf in leaves if leaf[0]] or [(0, 0)])
    return text, tree, len(region)


def token_tree(text: str, vocabulary: str) -> Column:
    """The tree of a text column under the rank file ``vocabulary``."""
    @F.arrow_udf(T.BinaryType())
    def build(column: pa.Array) -> pa.Array:
        encode = encoding(vocabulary).encode_ordinary
        trees = (TokenTree.of([(len(part), len(encode(part))) for part in pieces(text or "")]) for text in column.to_pylist())
        return pa.array([np.concatenate((tree.chars, tree.tokens)).tobytes() for tree in trees], pa.binary())

    return build(text)


def edited(text: str, tree: str, edits: str, vocabulary: str) -> Column:
    """Text, tree, token count and characters encoded again after ``edits`` (array of struct start, length, insertion;
    start counts characters from 0)."""
    @F.arrow_udf(EDITED)
    def apply(column: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count = lambda part: len(encoding(vocabulary).encode_ordinary(part))
        rows = []
        for text, nodes, changes in zip(column.to_pylist(), trees, edits.to_pylist()):
            text, tree, encoded = text or "", TokenTree(np.frombuffer(nodes.as_buffer(), np.int32).copy()), 0
            for change in changes or []:
                text, tree, n = edit(text, tree, change["start"], change["length"], change["insertion"] or "", count)
                encoded += n
            rows.append((text, np.concatenate((tree.chars, tree.tokens)).tobytes(), int(tree.tokens[1]), encoded))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                                          names=EDITED.names)

    return apply(text, tree, edits)


def counts_after_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text, edits) before and after their edits.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    trees = docs.select("doc_id", "text", "edits", token_tree("text", vocabulary).alias("tree"))
    return (trees.select("doc_id", "text", "tree", edited("text", "tree", "edits", vocabulary).alias("e"))
            .select("doc_id", _root_tokens("tree").alias("n_tokens_before"), F.col("e.n_tokens").alias("n_tokens"),
                    F.col("e.encoded_chars").alias("encoded_chars"),
                    F.length("e.text").cast("long").alias("n_chars")))


@F.arrow_udf(T.LongType())
def _root_tokens(trees: pa.Array) -> pa.Array:
    """Tokens of the whole text: the sum at the root."""
    return pa.array([int(TokenTree(np.frombuffer(t.as_buffer(), np.int32)).tokens[1]) for t in trees], pa.int64())
