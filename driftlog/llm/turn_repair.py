"""Cheapest repair of chat conversations whose turns were lost, emptied, cut, repeated or given a wrong role.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Turns are
kept, given another role, deleted or inserted; the cheapest edits are found by block tables.  From the costs that each
state of the grammar still faces after a turn follow those before it.  Less their minimum, these cost vectors are few, so
a table holds what every block of ``BLOCK`` turn kinds makes of every vector, and conversations are crossed a block at
a time.  Blocks are then expanded backward, turn by turn, which gives the costs that settle ties in a trace forward.

Crossing a stretch of turns is a function of the vector behind it and the state before it.  So a long conversation is
cut into chunks that tasks cross apart, and only these small functions meet.

A null role or text is taken as empty.  Turns of equal number are ordered by role and a hash of the text, null numbers
come first.  Turns without a conversation id belong to none and are left out.
"""

from __future__ import annotations

import hashlib
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlog.llm.tables import stored

SPACE = " \t\n\v\f\r"
RENAME, DELETE, INSERT, CUT = 3, 4, 3, 3  # CUT: for a kept turn that ends within a sentence
BLOCK = 4
#: Turns of a chunk, as a power of two.
CHUNK_BITS = 12
_SYSTEM, _USER, _ASSISTANT, _OTHER = range(4)
#: A state is the role of the last turn so far; 3 is the beginning.  What each state takes, and what an edit gives it.
_TAKES = {_SYSTEM: {_USER}, _USER: {_ASSISTANT}, _ASSISTANT: {_USER}, 3: {_SYSTEM, _USER}}
_GIVEN = [_USER, _ASSISTANT, _USER, _USER]
_ENDS = "II", "I", "", ""
_NAMES = "system", "user", "assistant"
_MUST_GO = 8
_KINDS = _MUST_GO + 1


def _before(after: tuple[int, ...], kind: int) -> tuple[list[int], list[tuple[str, int]]]:
    """From the costs behind a turn: those before it, and for each state the edits (ties: least letters) and the next state."""
    role, cut = kind % 4, CUT * (kind // 4)
    options = []
    for state in range(4):
        own = [(DELETE + after[state], "D", state)]
        if kind < _MUST_GO:
            own.append((RENAME + cut + after[_GIVEN[state]], "R", _GIVEN[state]))
            if role in _TAKES[state]:
                own.append((cut + after[role], "K", role))
        options.append(own)
    costs = [min(own)[0] for own in options]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_GIVEN[state]]) for state, cost in enumerate(costs)]
    moves = []
    for state in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            found = [(letter, to) for cost, letter, to in options[state] if cost == costs[state]]
            if INSERT + costs[_GIVEN[state]] == costs[state]:
                found.append(("I", _GIVEN[state]))
            letter, state = min(found)
            letters += letter
        moves.append((letters, state))
    return costs, moves


class Blocks(NamedTuple):
    """What blocks of one length do, by vector behind and block: vector before, cost, and next state for each state."""

    vector: np.ndarray
    cost: np.ndarray
    state: np.ndarray


@cache
def tables() -> tuple[list[tuple[int, ...]], list, dict[int, Blocks]]:
    """The cost vectors (first: behind the last turn), the edits by vector and kind, and the blocks by length."""
    vectors, numbers, moves, found = [tuple(INSERT * len(x) for x in _ENDS)], {}, [], []
    numbers[vectors[0]] = 0
    for after in vectors:  # grows until no new vector turns up
        moves.append([])
        for kind in range(_KINDS):
            costs, edits = _before(after, kind)
            vector = tuple(cost - min(costs) for cost in costs)
            if vector not in numbers:
                numbers[vector] = len(vectors)
                vectors.append(vector)
            found.append((numbers[vector], min(costs), [to for _, to in edits]))
            moves[-1].append(edits)
    one = Blocks(*[np.array(x).reshape(len(vectors), _KINDS, *np.shape(x[0])) for x in zip(*found)])
    blocks = {1: one}
    for length in range(2, BLOCK + 1):  # a turn in front of each block
        rest = blocks[length - 1]
        ahead = Blocks(*[x[rest.vector] for x in one])
        state = np.take_along_axis(rest.state[:, :, None], ahead.state, 3)
        parts = ahead.vector, rest.cost[:, :, None] + ahead.cost, state
        blocks[length] = Blocks(*[np.swapaxes(x, 1, 2).reshape(len(vectors), -1, *x.shape[3:]) for x in parts])
    return vectors, moves, blocks


def cross(kinds: np.ndarray) -> Blocks:
    """What a stretch of turns does, by the vector behind it."""
    vectors, _, blocks = tables()
    out = Blocks(np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.tile(np.arange(4), (len(vectors), 1)))
    for end in range(len(kinds), 0, -BLOCK):
        block = kinds[max(end - BLOCK, 0):end]
        code = int(block @ _KINDS ** np.arange(len(block) - 1, -1, -1))
        table = blocks[len(block)]
        out = Blocks(table.vector[out.vector, code], out.cost + table.cost[out.vector, code],
                     np.take_along_axis(out.state, table.state[out.vector, code], 1))
    return out


def expand(kinds: list[int], vector: int, state: int) -> list[tuple[str, int]]:
    """The edits at each turn of a stretch, with the state before them."""
    _, moves, blocks = tables()
    behind = []
    for kind in reversed(kinds):
        behind.append(vector)
        vector = blocks[1].vector[vector, kind]
    out = []
    for kind, after in zip(kinds, reversed(behind)):
        letters, to = moves[after][kind][state]
        out.append((letters, state))
        state = to
    return out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``seq``, which orders those of a conversation, and ``fault``: blank, duplicate (role and text seen
    earlier), truncated (no end of a sentence) or null.  Other columns go."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text_id"]
    text = F.coalesce("text", F.lit(""))
    rows = stored(turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
                  .withColumn("text_id", F.md5("text"))
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("seq", F.monotonically_increasing_id()), "ordered_turns")
    again = (rows.groupBy("conv_id", "role", "text_id").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("seq") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return (rows.join(again, ["conv_id", "role", "text_id"], "left").withColumn("fault", fault)
            .select("conv_id", "turn", "role", "text", "seq", "fault"))


def turn_edits(rows: DataFrame) -> DataFrame:
    """For each row of ``ordered_turns``: conv_id, seq, the initials of its ``edits`` (Insert, Keep, Rename, Delete) and
    the ``lines`` that stand in its place: a new role or null, and whether it holds the row's text."""
    role = F.coalesce(*[F.when(F.col("role").startswith(name[0]), k) for k, name in enumerate(_NAMES)], F.lit(_OTHER))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).otherwise(role + F.when(F.col("fault").isNull(), 0).otherwise(4))
    chunks = stored(rows.groupBy("conv_id", F.shiftright("seq", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("seq", kind.alias("kind")))).alias("turns"))
        .select("conv_id", "chunk", F.col("turns.seq").alias("seqs"), F.col("turns.kind").alias("kinds")), "turn_chunks")
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def crossings(batches):
        for batch in batches:
            found = [cross(np.array(kinds)) for kinds in batch.column("kinds").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("chunk"), pa.array([x.vector.tolist() for x in found], pa.list_(pa.int32())),
                 pa.array([x.state.ravel().tolist() for x in found], pa.list_(pa.int32()))],
                ["conv_id", "chunk", "vector", "state"])

    def connect(batches):
        """The vector behind each chunk, from the last to the first, then the state before each, from the first to the last."""
        for batch in batches:
            out = []
            for conversation, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
                vector, behind, state = 0, [], 3
                for part in reversed(parts):
                    behind.append(vector)
                    vector = part["vector"][vector]
                for k, (part, after) in enumerate(zip(parts, reversed(behind)), 1):
                    out.append((conversation, part["chunk"], after, state, k == len(parts)))
                    state = part["state"][4 * after + state]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=pa.schema(
                [batch.schema.field("conv_id"), *[(name, kind) for name, kind in zip(names[1:], types)]]))

    names, types = ["conv_id", "chunk", "vector", "state", "last"], [pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    line = pa.list_(pa.struct([("role", pa.string()), ("filled", pa.bool_())]))

    def edits(batches):
        for batch in batches:
            ids, seqs, letters, lines = [], [], [], []
            for row in batch.to_pylist():
                found = expand(row["kinds"], row["vector"], row["state"])
                if row["last"]:
                    final = _moved(*found[-1], row["kinds"][-1])
                    found[-1] = found[-1][0] + _ENDS[final], found[-1][1]
                ids += [row["conv_id"]] * len(found)
                seqs += row["seqs"]
                letters += [x for x, _ in found]
                lines += [_lines(x, state, kind) for (x, state), kind in zip(found, row["kinds"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field("conv_id").type), pa.array(seqs, pa.int64()), pa.array(letters, pa.string()),
                 pa.array(lines, line)], ["conv_id", "seq", "edits", "lines"])

    ends = (chunks.select("conv_id", "chunk", "kinds").mapInArrow(
                crossings, f"conv_id {id_type}, chunk long, vector array<int>, state array<int>")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "vector", "state"))).alias("parts"))
            .mapInArrow(connect, f"conv_id {id_type}, chunk long, vector int, state int, last boolean"))
    return stored(chunks.join(ends, ["conv_id", "chunk"])
                  .select("conv_id", "seqs", "kinds", "vector", "state", "last").mapInArrow(
                      edits, f"conv_id {id_type}, seq long, edits string, lines array<struct<role: string, filled: boolean>>"), "turn_edits")


def _moved(letters: str, state: int, kind: int) -> int:
    """The state behind a row's edits."""
    for letter in letters:
        state = state if letter == "D" else kind % 4 if letter == "K" else _GIVEN[state]
    return state


def _lines(letters: str, state: int, kind: int) -> list[dict]:
    out = []
    for letter in letters:
        if letter != "D":
            out.append({"role": None if letter == "K" else _NAMES[_GIVEN[state]], "filled": letter != "I"})
        state = _moved(letter, state, kind)
    return out


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after all edits: conv_id, seq, slot (several turns may stand in a row's place), role and text."""
    return (rows.select("seq", F.col("role").alias("was"), F.col("text").alias("said"))
            .join(edits.select("conv_id", "seq", F.posexplode("lines").alias("slot", "line")), "seq")
            .select("conv_id", "seq", "slot", F.coalesce("line.role", "was").alias("role"),
                    F.when(F.col("line.filled"), F.col("said")).otherwise("").alias("text")))


def repair_report(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation.

    gaps: turn numbers missing between the least and the greatest; blank, duplicate, truncated: rows with this fault;
    illegal: neighbouring turns whose roles may not follow each other; cost; audit: initials of all edits in order.
    """
    part = lambda c: F.shiftright(c, CHUNK_BITS)
    role = F.left("role", F.lit(1))
    pairs = F.zip_with(F.slice("roles", 1, F.size("roles") - 1), F.slice("roles", 2, F.size("roles")), lambda a, b: F.concat(a["r"], F.lit(":"), b["r"]))
    wrong = lambda pairs: F.size(F.filter(pairs, lambda p: ~p.isin("s:u", "u:a", "a:u")))
    joined = lambda parts, value: F.array_join(F.transform(F.array_sort(parts), lambda x: x[value]), "")
    chunks = (rows.groupBy("conv_id", part("seq").alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("seq", role.alias("r")))).alias("roles"))
              .select("conv_id", F.struct("chunk", F.when(F.size("roles") > 1, wrong(pairs)).otherwise(0).alias("n"),
                                          F.col("roles")[0]["r"].alias("first"), F.element_at("roles", -1)["r"].alias("last")).alias("c"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list("c")).alias("parts"), F.sum("c.n").alias("within")))
    borders = F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts")),
                         lambda a, b: F.concat(a["last"], F.lit(":"), b["first"]))
    illegal = chunks.select("conv_id", (F.col("within") + F.when(F.size("parts") > 1, wrong(borders)).otherwise(0)).alias("illegal"))
    number = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        number("blank"), number("duplicate"), number("truncated"))
    letter = lambda x: F.length("edits") - F.length(F.replace("edits", F.lit(x)))
    kept_cut = F.when((F.col("fault") == "truncated") & ~F.col("edits").contains("D"), CUT).otherwise(0)
    costs = rows.select("seq", "fault").join(edits, "seq").select(
        "conv_id", "seq", "edits", (RENAME * letter("R") + DELETE * letter("D") + INSERT * letter("I") + kept_cut).alias("cost"))
    audits = (costs.groupBy("conv_id", part("seq").alias("chunk"))
              .agg(joined(F.collect_list(F.struct("seq", "edits")), "edits").alias("audit"), F.sum("cost").alias("cost"))
              .groupBy("conv_id").agg(F.sum("cost").alias("cost"), joined(F.collect_list(F.struct("chunk", "audit")), "audit").alias("audit")))
    return faults.join(illegal, "conv_id").join(audits, "conv_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and ``sha256`` of the lines ``role:text`` of each conversation, joined by newlines.

    A digest has to see its conversation in order, so one task reads it, but it holds one batch of turns at most.
    """
    def digest(batches):
        current, total, ids, sums = None, None, [], []
        for batch in batches:
            for conversation, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if total is None or conversation != current:
                    if total:
                        ids.append(current)
                        sums.append(total.hexdigest())
                    current, total = conversation, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(sums, pa.string())], ["conv_id", "sha256"])
            kind, ids, sums = batch.schema.field("conv_id").type, [], []
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([total.hexdigest()])], ["conv_id", "sha256"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "slot").select("conv_id", "role", "text")
            .mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))
