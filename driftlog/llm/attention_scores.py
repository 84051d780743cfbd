"""Log probabilities of whole texts under a causal self-attention model of subword ids.

Every id belongs to a class: frequent ids have their own, others share one with ids of similar
frequency.  Attention over the preceding tokens gives the class of the next token.  The counts of all
training texts give the token within its class, depending on the class of the token before it, so
probabilities add up to one over all ids.
A text is laid out in blocks of ``BLOCK`` tokens; a window is a block with the one before it as
context, so windows overlap and each token is scored once.

The attention weights are trained in numpy on all training texts, in one pass that starts from the counts of
class pairs: every partition trains a replica, and Spark averages the replicas' weights.

Null and empty texts hold only the end token.  Without any training text the probabilities are uniform.
"""

from __future__ import annotations

import base64
import math
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.llm.tables import stored
from driftlog.llm.word_scores import word_scores
from driftlog.session import table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK, CLASSES, WIDTH = 16, 96, 16
#: How far behind each token of a block the tokens of its window are.
_APART = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
_ONES, _LEAST = np.ones(CLASSES, np.float32), np.float32(1e-30)
_encodings: dict[str, tiktoken.Encoding] = {}
_rooms: dict[str, np.ndarray] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file, loaded once per process."""
    if path not in _encodings:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def _room(name: str, *shape: int, kind: type = np.float32) -> np.ndarray:
    """An array for intermediate values, which the next call with this name uses again: new memory for every batch
    takes longer than the arithmetic."""
    size = math.prod(shape)
    if name not in _rooms or _rooms[name].size < size:
        _rooms[name] = np.empty(size, kind)
    return _rooms[name][:size].reshape(shape)


def _sums(weight: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The weighted rows of each class added up; ``classes`` ascend."""
    total = np.zeros((CLASSES, rows.shape[1]), np.float32)
    ends = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
    for k, (first, end) in enumerate(zip(ends, ends[1:])):
        if first < end:
            np.dot(weight[first:end], rows[first:end], out=total[k])
    return total


class AttentionModel:
    """One layer of causal attention over token classes; all weights are tables by class."""

    def __init__(self, counts: np.ndarray, seed: int = 3):
        order = np.argsort(-counts, kind="stable")
        own = CLASSES * 3 // 4
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        shared = np.log(np.maximum(rank, own) / own) / np.log(max(len(counts), own + 1) / own) * (CLASSES - own)
        self.classes = np.where(rank < own, rank, own + np.minimum(shared.astype(int), CLASSES - own - 1)).astype(np.uint8)
        weight = counts + 0.5
        total = np.bincount(self.classes, weight, CLASSES)
        self.within = np.log(weight / total[self.classes]).astype(np.float32)
        self.after: np.ndarray | None = None
        random = np.random.default_rng(seed)
        start = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"query": start(CLASSES, WIDTH), "key": start(CLASSES, WIDTH), "value": start(CLASSES, WIDTH),
                        "out": start(WIDTH, CLASSES), "place": np.zeros(2 * BLOCK, np.float32),
                        "last": np.tile(np.log((total + 1e-9) / total.sum()).astype(np.float32), (CLASSES, 1))}

    def learn_pairs(self, before: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Let the next class, and an id's share of its class, start from how often each pair of a class and an id occurs.

        The more different ids follow a class, the more the share without context counts.
        """
        follows = np.bincount(before * CLASSES + self.classes[ids], counts, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
        alone = np.exp(self.weights["last"])
        self.weights["last"] = np.log((follows + CLASSES * alone) / (follows.sum(axis=1, keepdims=True) + CLASSES)).astype(np.float32)
        self.after = np.zeros((CLASSES, len(self.within)), np.float32)
        self.after[before, ids] = counts
        share = np.exp(self.within)
        for row in self.after:
            total = np.bincount(self.classes, row, CLASSES)
            kinds = np.bincount(self.classes, row > 0, CLASSES) + 1
            row[:] = np.log((row + kinds[self.classes] * share) / (total + kinds)[self.classes])

    def windows(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Classes that each window sees (``CLASSES`` for none), its targets, whether they count, and each text's first window."""
        sizes = np.array([-(-(len(x) - 1) // BLOCK) + 1 for x in ids], np.int64)
        firsts = np.concatenate(([0], np.cumsum(sizes)))
        seen = np.full(firsts[-1] * BLOCK, CLASSES, np.uint8)
        target, real = np.zeros(len(seen), np.uint16), np.zeros(len(seen), bool)
        for first, x in zip(firsts.tolist(), ids):
            at = slice((first + 1) * BLOCK, (first + 1) * BLOCK + len(x) - 1)
            seen[at], target[at], real[at] = self.classes[x[:-1]], x[1:], True
        seen, target, real = (a.reshape(-1, BLOCK) for a in (seen, target, real))
        keep = np.ones(len(seen), bool)
        keep[firsts[:-1]] = False
        keep = np.flatnonzero(keep)
        return np.hstack((seen[keep - 1], seen[keep])), target[keep], real[keep], firsts[:-1] - np.arange(len(ids))

    def attend(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token (rows; windows have ``BLOCK``): its class, its attention before it is divided by its sum, where
        that stands in a table of class pairs, the values seen (and a one), the sum, and what attention reads of the values.

        The next call overwrites them."""
        w = self.weights
        match = w["query"] @ w["key"].T
        match -= match.max(axis=1, keepdims=True)
        match *= np.float32(WIDTH**-0.5)
        table = np.zeros((CLASSES, CLASSES + 1), np.float32)
        np.exp(match, out=table[:, :CLASSES])
        place = np.exp(w["place"] - w["place"].max())[np.maximum(_APART, 0)] * (_APART >= 0)
        seen = seen.astype(np.intp)
        now = np.minimum(seen[:, BLOCK:], CLASSES - 1)
        shape = len(seen), BLOCK, 2 * BLOCK
        pair = np.add((now * (CLASSES + 1))[:, :, None], seen[:, None, :], out=_room("pair", *shape, kind=np.intp))
        attention = table.ravel().take(pair, out=_room("attention", *shape), mode="clip")
        attention *= place
        values = np.ones((CLASSES + 1, WIDTH + 1), np.float32)  # the ones add up the attention
        values[:CLASSES, :WIDTH] = w["value"]
        value = values.take(seen, axis=0, out=_room("value", *seen.shape, WIDTH + 1), mode="clip")
        both = np.matmul(attention, value, out=_room("both", *shape[:2], WIDTH + 1)).reshape(-1, WIDTH + 1)
        total = np.maximum(both[:, WIDTH:], _LEAST)
        return now.ravel(), attention, pair, value, total, np.divide(both[:, :WIDTH], total, out=_room("read", len(both), WIDTH))

    def class_scores(self, now: np.ndarray, read: np.ndarray) -> np.ndarray:
        """Scores of the next class of each token; the next call overwrites them."""
        w = self.weights
        scores = np.matmul(read, w["out"], out=_room("scores", len(now), CLASSES))
        scores += w["last"].take(now, axis=0, out=_room("last", len(now), CLASSES), mode="clip")
        if (np.abs(w["value"]).max(axis=0) @ np.abs(w["out"])).max() + np.abs(w["last"]).max() > 80:
            np.clip(scores, -80, 80, out=scores)  # their exponentials add up safely
        return scores

    def log_probabilities(self, ids: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text: ids with an end token before and after."""
        seen, target, real, firsts = self.windows(ids)
        total = np.zeros(len(seen) + 1)
        for k in range(0, len(seen), 128):
            now, *_, read = self.attend(seen[k:k + 128])
            scores = self.class_scores(now, read)
            goal = target[k:k + 128].ravel()
            logs = scores.ravel().take(np.arange(0, scores.size, CLASSES) + self.classes[goal])
            logs -= np.log(np.exp(scores, out=scores) @ _ONES)
            logs += self.within[goal] if self.after is None else self.after[now, goal]
            total[k + 1:k + 129] = (logs * real[k:k + 128].ravel()).reshape(-1, BLOCK).sum(axis=1)
        total = np.cumsum(total)
        return total[np.append(firsts[1:], len(seen))] - total[firsts]

    def gradients(self, seen: np.ndarray, target: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss of the real targets of consecutive windows."""
        now, attention, pair, value, total, read = self.attend(seen)
        # Tokens in the order of their classes, so that sums by class add neighbouring rows.
        order = np.argsort(now.astype(np.uint8), kind="stable")
        now, near = now[order], read.take(order, axis=0, out=_room("near", *read.shape), mode="clip")
        rows = self.class_scores(now, near)
        np.exp(rows, out=rows)
        sums = rows @ _ONES
        part = real.ravel()[order] / (sums * np.float32(max(real.sum(), 1)))
        rows.ravel()[np.arange(0, rows.size, CLASSES) + self.classes[target.ravel()[order]]] -= sums
        # The gradient of a token's scores is its row times its part.
        last = _sums(part, now, rows)
        d_near = np.matmul(rows, self.weights["out"].T, out=_room("d_near", *near.shape))
        d_near *= part[:, None]
        near *= part[:, None]
        parts = len(seen) // 8 * 8 * BLOCK  # short products stay in the processor's cache
        out = near[parts:].T @ rows[parts:] + np.matmul(
            near[:parts].reshape(-1, 8 * BLOCK, WIDTH).transpose(0, 2, 1), rows[:parts].reshape(-1, 8 * BLOCK, CLASSES)).sum(axis=0)
        d_both = _room("d_both", len(read), WIDTH + 1)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        np.divide(d_near.take(back, axis=0, out=near, mode="clip"), total, out=d_both[:, :WIDTH])
        np.einsum("ij,ij->i", d_both[:, :WIDTH], read, out=d_both[:, WIDTH])
        np.negative(d_both[:, WIDTH], out=d_both[:, WIDTH])
        d_both = d_both.reshape(-1, BLOCK, WIDTH + 1)
        across = _room("across", len(seen), WIDTH + 1, 2 * BLOCK)
        across[:] = value.transpose(0, 2, 1)
        d_match = np.matmul(d_both, across, out=_room("d_match", *attention.shape))
        d_match *= attention
        pairs = np.zeros(CLASSES * (CLASSES + 1), np.float32)
        np.add.at(pairs, pair.ravel(), d_match.ravel())
        pairs = pairs.reshape(CLASSES, CLASSES + 1)[:, :CLASSES] * np.float32(WIDTH**-0.5)
        d_value = np.matmul(attention.transpose(0, 2, 1), d_both, out=_room("d_value", *value.shape))
        # A block's values are seen in its own window and in the next one; blocks before a text get no attention.
        d_value[:-1, BLOCK:] += d_value[1:, :BLOCK]
        narrow = np.ascontiguousarray(d_value[:, BLOCK:].reshape(-1, WIDTH + 1).take(order, axis=0)[:, :WIDTH].T)
        starts = np.append(0, np.flatnonzero(now[1:] != now[:-1]) + 1)
        values = np.zeros((CLASSES + 1, WIDTH), np.float32)
        values[now[starts]] = np.add.reduceat(narrow, starts, axis=1).T
        np.add.at(values, seen[0, :BLOCK], d_value[0, :BLOCK, :WIDTH])
        return {
            "out": out, "last": last, "value": values[:CLASSES],
            "query": pairs @ self.weights["key"], "key": pairs.T @ self.weights["query"],
            "place": np.bincount(np.maximum(_APART, 0).ravel(), (d_match.sum(axis=0) * (_APART >= 0)).ravel(),
                                 2 * BLOCK).astype(np.float32)}

    def train(self, ids: list[np.ndarray], moments: dict, rate: float, batch: int = 128) -> None:
        """One pass over the texts with adaptive moment steps."""
        seen, target, real, _ = self.windows(ids)
        flat = np.concatenate([x.ravel() for x in self.weights.values()])
        ends = np.cumsum([x.size for x in self.weights.values()])
        self.weights = {name: part.reshape(x.shape) for (name, x), part in zip(self.weights.items(), np.split(flat, ends[:-1]))}
        m, v = moments.setdefault("m", np.zeros_like(flat)), moments.setdefault("v", np.zeros_like(flat))
        for k in range(0, len(seen), batch):
            step = moments["step"] = moments.get("step", 0) + 1
            found = self.gradients(seen[k:k + batch], target[k:k + batch], real[k:k + batch])
            g = np.concatenate([found[name].ravel() for name in self.weights])
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            flat -= rate / (1 - 0.9**step) * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _ids(column: pa.Array, end: int) -> list[np.ndarray]:
    edge = np.array([end], np.uint16)
    return [np.concatenate((edge, np.frombuffer(x.as_buffer(), np.uint16), edge)) for x in column]


def fit_model(tokens: DataFrame, end: int) -> AttentionModel:
    """Learn token counts and attention weights from all rows of ``tokens`` (doc_id, ids)."""
    def count(batches):
        total = np.zeros(end + 1, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint16)
            total += np.bincount(ids, minlength=end + 1)
            total[end] += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(end + 1)
    counts[found["id"].to_numpy(int)] = found["n"].to_numpy(float)
    model = AttentionModel(counts)

    def pairs(batches, classes=model.classes):
        total = np.zeros(CLASSES * (end + 1), np.int64)
        for batch in batches:
            rows = _ids(batch.column("ids"), end)
            for k in range(0, len(rows), 256):
                np.add.at(total, np.concatenate([classes[x[:-1]].astype(np.int64) * (end + 1) + x[1:] for x in rows[k:k + 256]]), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    found = tokens.select("ids").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    model.learn_pairs(*np.divmod(found["pair"].to_numpy(int), end + 1), found["n"].to_numpy(float))
    after, model.after = model.after, None  # attention learns classes only; tasks don't need the table of ids

    def learn(batches, model=model):
        moments: dict = {}
        n = 0
        for batch in batches:
            rows = _ids(batch.column("ids"), end)
            for k in range(0, len(rows), 64):
                model.train(rows[k:k + 64], moments, 0.01)
            n += sum(map(len, rows))
        if n:
            flat = np.concatenate([x.ravel() for x in model.weights.values()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), float(n)))],
                                             ["place", "weight", "n"])

    replicas = tokens.select("ids").mapInArrow(learn, "place long, weight double, n double")
    mean = replicas.groupBy("place").agg((F.sum("weight") / F.sum("n")).alias("weight")).toPandas().sort_values("place")
    at = 0
    for name, x in model.weights.items():
        if len(mean):
            model.weights[name] = mean["weight"].to_numpy()[at:at + x.size].reshape(x.shape).astype(np.float32)
        at += x.size
    model.after = after
    return model


def model_scores(docs: DataFrame, training: Column, vocabulary: str) -> DataFrame:
    """doc_id and ``score``, the log10 probability of each text, learning from the rows where ``training`` holds."""
    end = encoding(vocabulary).n_vocab

    def encode(batches):
        for batch in batches:
            ids = [np.array(encoding(vocabulary).encode_ordinary(text or ""), np.uint16).tobytes()
                   for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("training"), pa.array(ids, pa.binary())],
                                             ["doc_id", "training", "ids"])

    marked = docs.select("doc_id", training.alias("training"), "text")
    tokens = stored(marked.mapInArrow(encode, "doc_id long, training boolean, ids binary"), "subword_ids")
    model = fit_model(tokens.where("training"), end)

    def score(batches):
        for batch in batches:
            rows = _ids(batch.column("ids"), end)
            parts = [model.log_probabilities(rows[k:k + 256]) for k in range(0, len(rows), 256)]
            scores = np.concatenate([*parts, np.zeros(0)]) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return tokens.select("doc_id", "ids").mapInArrow(score, "doc_id long, score double")


def document_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Model and baseline scores of every row of ``documents``; a seventh of the rows is held out from learning.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    base = word_scores(docs, ~held_out)
    return (base.join(model_scores(docs, ~held_out, vocabulary), "doc_id")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
