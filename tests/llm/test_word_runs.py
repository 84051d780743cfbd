"""Periodic runs of words, against a scan of all periods."""

import random

import numpy as np

from driftlog.llm.word_runs import MIN_WORDS, find_runs, word_runs
from driftlog.llm.words import mix


def scanned(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, k + period - start), period)
            k += k == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_scan_of_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([0, 1, 11, 12, 40, 150]))]
        if len(words) > 12 and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            words[start:] = [words[start + k % period] for k in range(len(words) - start)]
        runs = word_runs(mix(np.array(words, np.uint64)))
        assert list(zip(*(x.tolist() for x in runs))) == scanned(words)


def test_texts_with_and_without_runs(odd_docs, make_docs):
    loop = "x " + "a b\tc\n" * 5 + "a y"
    found = {r["doc_id"]: r for r in find_runs(make_docs([loop, None, "", "a b c", "c a b " * 3])).collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(1, 16, 3)] and found[0]["collapsed"] == "x a b c y"
    assert [(found[k]["n_words"], found[k]["runs"], found[k]["collapsed"]) for k in (1, 2, 3, 4)] == [
        (0, [], ""), (0, [], ""), (3, [], "a b c"), (9, [], "c a b c a b c a b")]
    odd = find_runs(odd_docs.withColumnRenamed("lang", "runs")).orderBy("doc_id").collect()
    assert [tuple(r) for r in odd[5]["runs"]] == [(0, 200_000, 1)] and odd[5]["collapsed"] == "a" and len(odd) == 9
    assert find_runs(odd_docs.limit(0)).count() == 0


def test_damaged_characters_do_not_stop_the_search(spark):
    # Made up for the test: a byte that no UTF-8 text holds.
    docs = spark.sql("select 1L as doc_id, cast(concat(X'61FF20', cast(repeat('b ', 12) as binary)) as string) as text")
    found = find_runs(docs).selectExpr("n_words", "size(runs) as n", "hex(collapsed) as collapsed").first()
    assert tuple(found) == (13, 1, "61FF2062")
