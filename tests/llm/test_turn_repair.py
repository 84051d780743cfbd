"""Cheapest repairs of made-up conversations, against a search over all edits."""

import hashlib
import heapq
import random

import pytest

from driftlog.llm import turn_repair
from driftlog.llm.turn_repair import conversation_digests, ordered_turns, repair_report, repaired_turns, turn_edits

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, letters and lines of the cheapest repair, ties by the least letters."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(turn_repair.SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, k, last, lines = heapq.heappop(heap)
        if k == len(rows) and last in ("", "a"):
            return cost, letters, lines, faults
        if (k, last) in done:
            continue
        done.add((k, last))
        name = "assistant" if last == "u" else "user"
        step = lambda more, letter, at, role, *line: heapq.heappush(heap, (cost + more, letters + letter, at, role, lines + line))
        step(3, "I", k, name[0], f"{name}:")
        if k < len(rows):
            _, role, text = rows[k]
            step(4, "D", k + 1, last)
            if faults[k] not in ("blank", "duplicate"):
                cut = 3 * (faults[k] == "truncated")
                step(3 + cut, "R", k + 1, name[0], f"{name}:{text}")
                if role[:1] == name[0] or (role[:1] == "s" and not last):
                    step(cut, "K", k + 1, role[0], f"{role}:{text}")


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)  # 1: conversations span many chunks
    rng = random.Random(5)
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["One.", "Two", "Three!", " ", "Four. \n"]))
            for c in range(150) for _ in range(rng.randrange(1, 14))]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost."), (999, 1, None, None)], SCHEMA)
    ordered = ordered_turns(turns)
    edits = turn_edits(ordered)
    report = {r["conv_id"]: r for r in repair_report(ordered, edits).collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired_turns(ordered, edits)).collect()}
    assert set(report) == {*range(150), 999} and report[999]["audit"] == "D"
    for c in range(150):
        own = sorted((r[1:] for r in rows if r[0] == c), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        cost, letters, lines, faults = cheapest(own)
        known = {t for t, _, _ in own if t is not None}
        firsts = [role[:1] for _, role, _ in own]
        r = report[c]
        assert (r["cost"], r["audit"]) == (cost, letters)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
        assert digests.get(c) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    ordered = ordered_turns(spark.createDataFrame([], SCHEMA))
    edits = turn_edits(ordered)
    assert repair_report(ordered, edits).count() == conversation_digests(repaired_turns(ordered, edits)).count() == 0
