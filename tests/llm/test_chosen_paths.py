"""Groups of near copies, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from driftlog.llm import chosen_paths
from driftlog.llm.chosen_paths import chosen_path_groups
from tests.llm.conftest import prose


def grouped(texts, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for k, a in enumerate(sets):
        for j, b in enumerate(sets[:k]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(k), root(j)
                parent[max(x, y)] = min(x, y)
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


@pytest.mark.parametrize("leaf", [4096, 8])
def test_groups_match_a_comparison_of_all_pairs(make_docs, monkeypatch, leaf):
    monkeypatch.setattr(chosen_paths, "LEAF", leaf)  # 8: nodes are split and cut into blocks
    rng = random.Random(2)
    texts = [edited(prose(k % 6, 16), rng, rng.randrange(9)) for k in range(150)] + [prose(k) for k in range(20, 60)]
    texts += [None, "", " \n", "one word", "One\tWORD", "a b c d", "a b c d e", texts[3]]
    found = chosen_path_groups(make_docs(texts), size=4, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == grouped(texts, 4, 80)


def test_only_large_sets_are_judged_by_signatures(spark):
    same, other = np.arange(64, dtype=np.uint64).tobytes(), np.arange(64, 128, dtype=np.uint64).tobytes()
    sets = [(1, 10, None), (2, 10, None), (3, 2000, same), (4, 2000, same), (5, 2000, other), (6, 10, same), (7, 10, other)]
    described = spark.createDataFrame([(k, n, bytes(128), minwise) for k, n, minwise in sets],
                                      "doc_id long, n long, sketch binary, minwise binary")
    posts = spark.createDataFrame([(node, k, 2, k, low) for node, low, high in ((1, 1, 2), (2, 3, 4), (3, 4, 5), (4, 6, 7)) for k in (low, high)],
                                  "node long, doc_id long, number long, component long, main long")
    found = chosen_paths._close_pairs(posts, described, 80, nearest=False)
    assert sorted(map(tuple, found.collect())) == [(2, 1), (4, 3), (7, 6)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN (n#" in plan and "minwise" in plan  # small sets are sent without theirs


def test_rows_without_an_id_or_with_the_same(spark, make_docs):
    texts = [prose(1), prose(2), prose(3)]
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (7, texts[1]), (7, texts[1]), (None, texts[0]), (None, texts[2])],
                                 "doc_id long, text string")
    found = [r["component_id"] for r in chosen_path_groups(docs, size=4, percent=80).collect()]
    assert sorted(found, key=str) == [5, 5, 5, 5, 5, None]
    assert chosen_path_groups(docs.limit(0), size=4, percent=80).count() == 0
