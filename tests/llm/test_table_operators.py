"""Operators that compare documents with each other."""

import base64
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlog.llm.domain_mix import fitted_rates, mixed_rates, reached_shares
from driftlog.llm.jaccard_join import prefix, similar_groups
from driftlog.llm.sentence_spans import without_repeats
from driftlog.llm.site_lines import without_boilerplate
from driftlog.llm.warc import read_chunks, write_archives
from driftlog.session import fresh_path
from tests.llm.conftest import prose


def _components(texts, size, percent):
    sets = [{tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= percent * union:
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    return part, [len(s) for s in sets]


def test_groups_match_brute_force(spark, make_docs, odd_docs):
    rng = random.Random(4)
    texts = [None, "", "one two", "One TWO", "x"]
    for seed in range(6):
        words = prose(seed, 15).split()
        for _ in range(12):  # near copies on both sides of the limit
            copy = list(words)
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(99)}"
            texts.append(" ".join(copy))
    part, sizes = _components(texts, 4, 85)
    got = {r["doc_id"]: r for r in similar_groups(make_docs(texts), size=4, percent=85).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == part
    assert [got[k]["n_shingles"] for k in range(len(texts))] == sizes
    odd = {r["doc_id"]: r["component_id"] for r in similar_groups(odd_docs, size=5, percent=80).collect()}
    assert odd == {k: 6 if k == 7 else k for k in range(9)}
    assert similar_groups(odd_docs.limit(0), size=5, percent=80).count() == 0


def test_lines_on_many_sites_stay_once(spark, make_docs, odd_docs):
    shared, local = "All rights are reserved by them.", "This line is on one site only."
    docs = make_docs([f"{prose(k)}\n{shared}\n{local}\nshort" for k in range(12)],
                     source=[None, *[f"site{k}" for k in range(9)], "site0", "site0"])
    found = {r["doc_id"]: r for r in without_boilerplate(docs.withColumn("lines_removed", F.lit("mine")), min_sites=10).collect()}
    assert shared in found[0]["text"] and found[0]["lines_removed"] == 0
    assert all(r["text"] == f"{prose(k)}\nshort" for k, r in found.items() if k)  # the local line is on ten sites too
    assert without_boilerplate(docs, min_sites=11).where("lines_removed > 0").count() == 0
    kept = {r["doc_id"]: r["text"] for r in without_boilerplate(odd_docs).collect()}
    assert kept == {r["doc_id"]: r["text"] for r in odd_docs.collect()}


def test_short_lines_on_twice_as_many_sites_stay_once(spark, make_docs):
    docs = make_docs([f"{prose(k)}\n\nMenu\n" + "Top" * (k < 19) for k in range(20)], source=[f"site{k}" for k in range(20)])
    found = {r["doc_id"]: r["text"] for r in without_boilerplate(docs, min_sites=10).collect()}
    assert found[0] == f"{prose(0)}\n\nMenu\nTop" and found[19] == f"{prose(19)}\n\n"
    assert all(found[k] == f"{prose(k)}\n\nTop" for k in range(1, 19))


def test_repeated_passages_stay_once(spark, make_docs):
    passage = prose(99, 8)
    texts = [f"{prose(1)} {passage} {prose(2)}", f"{prose(3)}\n{passage}\n{prose(4)}", passage, prose(5), None, "", "Short one."]
    found = {r["doc_id"]: r["text"] for r in without_repeats(make_docs(texts)).collect()}
    assert found[0] == texts[0] and found[3] == texts[3]
    assert found[1].split() == f"{prose(3)} {prose(4)}".split() and found[2] == ""
    assert [found[k] for k in (4, 5, 6)] == texts[4:]


def test_whole_sentences_inside_a_repeated_passage_go(spark, make_docs):
    whole = prose(98, 2, 11)
    passage = f"{prose(97, 1, 16)} {whole} {prose(96, 1, 15)[:-1]}"
    texts = [f"{prose(1)} One {passage} one.", f"{prose(2)} Two {passage} two."]
    found = {r["doc_id"]: r["text"] for r in without_repeats(make_docs(texts)).collect()}
    assert found == {0: texts[0], 1: texts[1].replace(whole + " ", "")}


def test_archives_round_trip(spark):
    htmls = ["", None, "a\r\nb\n", "x" * 300, "é\n" * 100, "a\r\nb\n", "\n", "WARC/1.1\r\n\r\n0\r\n\r\n", "y" * 64]
    pages = spark.createDataFrame([(k + 10, None if k == 3 else "http://a.b/c d\r\ne", h) for k, h in enumerate(htmls)],
                                  "page_id long, url string, html string")
    path = fresh_path(spark, "tests", "warc")
    write_archives(pages.repartition(2), path, chunk_bytes=64)
    rows = read_chunks(spark, path).orderBy("page_id", "chunk_no").collect()
    for k, html in enumerate(htmls):
        own = [r for r in rows if r["page_id"] == k + 10]
        payload = (html or "").encode()
        first = next(i for i, h in enumerate(htmls) if (h or "") == (html or ""))
        assert own[-1]["last"] and own[-1]["payload_bytes"] == len(payload)
        assert own[-1]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert own[-1]["refers_to"] == (first + 10 if first != k else None)
        if first == k:
            assert b"".join(r["data"] or b"" for r in own) == payload and len(own) == -(-len(payload) // 64) + 1


def test_rates_bring_domains_to_their_targets(spark, make_docs, odd_docs):
    docs = make_docs([prose(k) + (" bad" if k % 3 == 0 else " fine") * 3 for k in range(90)])
    labels = docs.where("doc_id < 60").select("doc_id", F.when(F.col("doc_id") % 3 == 0, "poor").otherwise("sound").alias("domain"))
    rates = mixed_rates(docs, labels, {"poor": 0.1, "sound": 0.9})
    poor, total = rates.agg(F.sum(F.col("n_words") * F.col("rate") * F.col("domains")["poor"]), F.sum("n_words")).first()
    assert poor / total == pytest.approx(0.1, rel=0.01) and rates.where("rate < 0").count() == 0
    assert rates.where("doc_id >= 60 and (domains['poor'] > 0.5) != (doc_id % 3 = 0)").count() == 0
    odd = {r["doc_id"]: r["rate"] for r in mixed_rates(odd_docs, labels, {"poor": 0.5, "sound": 0.5}).collect()}
    assert len(odd) == 9 and odd[0] == odd[1] == odd[2] == 1.0
    assert mixed_rates(docs, labels.limit(0), {"poor": 1.0}).where("rate != 1").count() == 0
    assert mixed_rates(docs.limit(0), labels, {"poor": 1.0}).count() == 0
    assert {r["domain"]: r["share"] for r in reached_shares(rates).collect()} == pytest.approx({"poor": 0.1, "sound": 0.9}, rel=0.01)


def test_rates_meet_targets_of_domains_that_overlap(spark):
    rng = random.Random(6)
    toxic = [0.95 if k % 10 == 0 else rng.betavariate(1, 8) for k in range(2000)]
    shares = spark.createDataFrame([(k, 100, p, 1 - p) for k, p in enumerate(toxic)], "doc_id long, n_words long, p0 double, p1 double")
    reached = fitted_rates(shares, [0.02, 0.98]).agg(F.sum(F.col("p0") * F.col("rate")), F.sum(F.col("p1") * F.col("rate"))).first()
    assert [x / 2000 for x in reached] == pytest.approx([0.02, 0.98], rel=0.003)
    far = spark.createDataFrame([(0, 100, 0.2, 0.8), (1, 100, 0.4, 0.6)], shares.schema)  # no rates reach a share of 0.1
    rates = {r["doc_id"]: r["rate"] for r in fitted_rates(far, [0.1, 0.9]).collect()}
    assert rates == pytest.approx({0: 2 * 0.74 / 0.68, 1: 0}, abs=0.01)


def test_blank_lines_of_crlf_texts_stay(make_docs):
    texts = [f"{prose(k)}\r\n\r\nShared by all of them\r\nend {k}" for k in range(12)]
    found = {r["doc_id"]: r["text"] for r in without_boilerplate(make_docs(texts, source=[f"s{k}" for k in range(12)])).collect()}
    assert found == {k: t if k == 0 else t.replace("Shared by all of them\r\n", "") for k, t in enumerate(texts)}


def test_texts_that_share_an_id_are_cut_each_by_its_own_repeats(spark):
    passage = prose(99, 8)
    rows = [(1, f"{passage} {prose(1)}"), (2, f"{prose(2)} {passage}"), (2, passage), (2, None), (None, passage)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), (r["text"] or "").strip()) for r in found) == sorted(
        [("1", rows[0][1]), ("2", prose(2)), ("2", ""), ("2", ""), ("None", passage)])


def test_two_short_sentences_may_repeat(make_docs):
    short = "We saw the old house again. It was still there."
    texts = [f"{prose(1)} {short} {prose(2)}", f"{prose(3)} {short} {prose(4)}"]
    assert [r["text"] for r in without_repeats(make_docs(texts)).orderBy("doc_id").collect()] == texts


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, None, "same"), (2, None, "same"), (2, None, "other")], "page_id long, url string, html string")
    path = fresh_path(spark, "tests", "warc")
    write_archives(pages, path)
    found = sorted((r["page_id"], r["refers_to"] or 0, bytes(r["data"] or b"")) for r in read_chunks(spark, path).where("data is not null or last").collect()
                   if r["data"] or r["refers_to"])
    assert found == [(1, 0, b"same"), (2, 0, b"other"), (2, 1, b"")]


def test_empty_tables(spark, make_docs):
    docs = make_docs(["x"]).limit(0)
    assert without_boilerplate(docs).count() == without_repeats(docs).count() == 0
    path = fresh_path(spark, "tests", "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)


def test_first_common_token_leaves_room_for_a_link():
    rng = np.random.default_rng(5)
    levels = rng.integers(0, 3, 2**8).astype(np.uint64)
    for size in (1, 7, 40, 5000):
        for _ in range(50):
            tokens = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            gone = rng.integers(0, int(0.15 * size) + 1)
            part = np.delete(tokens, rng.choice(len(tokens), gone, replace=False))
            a, b = (prefix(x, 85, levels, 0).tolist() for x in (tokens, part))
            assert [x for x in a if x in b] == [x for x in b if x in a]
            first = next(x for x in a if x in b)
            assert 185 * (a.index(first) + b.index(first)) <= 15 * (len(tokens) + len(part))
