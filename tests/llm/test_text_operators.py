"""Operators that look at one text at a time, against plain Python or held-out rows."""

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftlog.llm import edit_search
from driftlog.llm.attention_scores import AttentionModel, fit_model, model_scores
from driftlog.llm.edit_counts import encoding, counts_after_edits
from driftlog.llm.language_filters import LanguageFilters
from driftlog.llm.quality_forest import FORESTS, STATISTICS, quality_verdicts, text_statistics
from driftlog.llm.word_scores import word_scores
from tests.llm.conftest import prose


def plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    again = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize("text", ["", "é # a\n\nb b b b b\nb b b b b\n", prose(3), "x\n x\nx", prose(4) + "\n" + prose(4), "|" * 9])
def test_rule_statistics_match_plain_python(text):
    assert text_statistics(np.frombuffer(text.encode(), np.uint8))[:5] == plain_statistics(text)


def test_forest_rejects_labelled_anomalies_and_keeps_the_rest(spark, make_docs):
    good = [prose(k) for k in range(120)]
    docs = make_docs([*good, *[" ".join(w.upper() + "%%%!!" for w in prose(k).split()) for k in range(500, 512)], None, ""])
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(0, 132, 2)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_verdicts(docs, labels).collect()}
    assert len(found) == 134 and not any(found[k]["kept"] for k in range(120, 134))
    assert sum(found[k]["kept"] for k in range(120)) >= 118
    assert found[132]["base_failed"] and found[133]["n_words"] == 0
    unlabelled = quality_verdicts(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert quality_verdicts(docs.limit(0), labels).columns == ["doc_id", *STATISTICS, *[f"path_{name}" for name in FORESTS], "base_failed", "kept"]


def test_languages_of_held_out_texts(spark, make_docs, odd_docs):
    other = lambda k: prose(k).translate(str.maketrans("aeiou", "äëïöü"))
    docs = make_docs([f(k) for k in range(60) for f in (prose, other)], lang=["xa", "xb"] * 60)
    model = LanguageFilters.fit(docs.where("doc_id < 80"))
    found = docs.where("doc_id >= 80").select("lang", model.column("text").alias("p"))
    assert found.where("lang != p.lang or p.score not between 0.9 and 1").count() == 0
    odd = [tuple(r["p"]) for r in odd_docs.select(model.column("text").alias("p")).collect()]
    assert [p[0] for p in odd[:3]] == ["und"] * 3 and odd[8][0] == "und" and {p[0] for p in odd[3:8]} <= {"xa", "xb"}
    assert LanguageFilters.fit(docs.limit(0)).langs == []


def test_items_are_found_after_edits(spark, make_docs):
    item = prose(70, 4)
    words = item.split()
    changed = [*words[:9], "inserted", *words[10:20], *words[21:]]
    docs = make_docs([prose(1) + " " + item, " ".join([*prose(2).split(), *changed, "end"]), prose(3), None, "", item])
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in edit_search.find_items(docs, items).collect()}
    assert set(found) == {0, 1, 5} and all(r["item_id"] == 5 for r in found.values())
    assert (found[0]["edits"], found[1]["edits"], found[5]["first_word"]) == (0, 2, 0)
    assert edit_search.find_items(docs, items.limit(0)).count() == 0


def test_walks_reach_their_recall():
    rng = np.random.default_rng(1)
    rows = [rng.integers(1, 2**62, n).astype(np.uint64) for n in rng.integers(15, 60, 150)]
    index = edit_search.ItemIndex([(k, " ".join(map(str, r))) for k, r in enumerate(rows)], 0.15, 0.95)
    hit = sum(k in [m[0] for m in index.search(edit_search._edited(w, e, rng))]
              for k, (w, e) in enumerate(zip(index.words, index.edits)))
    assert hit >= 0.9 * len(rows)


@pytest.mark.parametrize("third", [0, 1, 2])
def test_items_are_found_when_their_edits_are_crowded(third):
    rng = np.random.default_rng(4)
    rows = [rng.integers(1, 2**62, n).astype(np.uint64) for n in rng.integers(15, 60, 150)]
    index = edit_search.ItemIndex([(k, " ".join(map(str, r))) for k, r in enumerate(rows)], 0.15, 0.95)
    around = rng.integers(1, 2**62, (2, 40)).astype(np.uint64)
    hit = sum(k in [m[0] for m in index.search(np.concatenate((around[0], edit_search._edited(w, e, rng, third), around[1])))]
              for k, (w, e) in enumerate(zip(index.words, index.edits)))
    assert hit >= 0.9 * len(rows)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        out = [i]
        for j, y in enumerate(b, 1):
            out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (x != y)))
        row = out
    return min(row)


def test_edit_distance_matches_the_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(100):
        a, b = (rng.integers(0, 4, rng.integers(1, 9)) for _ in range(2))
        assert edit_search.edit_distance(a, b)[0] == _distance(a.tolist(), b.tolist())


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_counts_after_edits_equal_those_of_whole_texts(spark, make_docs, vocabulary):
    texts = [None, "", "a", prose(5, 90), prose(6, 200).replace(".", "'s \n\n 12345 "), " \n" * 900]
    edits = [(0, 0, "new text "), (300, 50, None), (10**6, 9, " end"), (257, 1, prose(8, 60)), (0, 700, ""), (3, 2, "  \n ")]
    docs = make_docs(texts).withColumn("edits", F.array(*[
        F.struct(F.lit(a).alias("start"), F.lit(b).alias("length"), F.lit(c).cast("string").alias("insertion")) for a, b, c in edits]))
    count = lambda text: len(encoding(vocabulary).encode_ordinary(text))
    for row in counts_after_edits(docs, vocabulary).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens_before"] == count(text)
        for start, length, insertion in edits:
            start = min(start, len(text))
            text = text[:start] + (insertion or "") + text[start + length:]
        assert (row["n_tokens"], row["n_chars"]) == (count(text), len(text))


def test_word_scores_match_the_formula(spark, make_docs):
    texts = ["a B b", "b c", None, "a zz"]
    got = {r["doc_id"]: r for r in word_scores(make_docs(texts), F.col("doc_id") < 3, frequent=2).collect()}
    counts = Counter("a b b <end> b c <end> <end>".split())
    for k, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), "<end>"]
        want = sum(np.log10((counts[t] + 1) / (8 + 1 * (4 + 1))) for t in tokens)
        assert got[k]["base_score"] == pytest.approx(want) and got[k]["train_tokens"] == 8
        assert (got[k]["n_tokens"], got[k]["n_known"]) == (len(tokens), sum(t in counts for t in tokens))


def test_attention_probabilities_add_up_and_gradients_are_right():
    model = AttentionModel(np.arange(200, dtype=float))
    start = [np.array([199, 3, 150, 9, 44] * 5, np.uint16)]
    whole = model.log_probabilities(start)[0]
    longer = model.log_probabilities([np.append(start[0], k).astype(np.uint16) for k in range(200)])
    assert np.exp(longer - whole).sum() == pytest.approx(1, abs=1e-3)
    seen, target, real, _ = model.windows(start)
    gradients = model.gradients(seen, target, real)
    within = model.within[start[0][1:]].sum()
    for name, at in (("query", (3, 1)), ("key", (9, 2)), ("value", (3, 0)), ("out", (1, 5)), ("place", 3), ("last", (3, 9))):
        loss = []
        for step in (0.05, -0.05):
            model.weights[name][at] += step
            loss.append(-(model.log_probabilities(start)[0] - within) / real.sum())
            model.weights[name][at] -= step
        assert (loss[0] - loss[1]) / 0.1 == pytest.approx(float(gradients[name][at]), abs=2e-3)


def test_attention_learns_from_every_text(spark):
    texts = [np.array([3, 150, 9, 160] * 20, np.uint16), np.array([5, 170, 7, 180] * 20, np.uint16)]
    tokens = spark.createDataFrame([(k, bytearray(x.tobytes())) for k, x in enumerate(texts)], "doc_id long, ids binary")
    model = fit_model(tokens, 199)
    edge = np.array([199], np.uint16)
    start = np.concatenate((edge, texts[0]))
    whole = model.log_probabilities([start])[0]
    following = np.exp(model.log_probabilities([np.append(start, k).astype(np.uint16) for k in range(200)]) - whole)
    assert following.sum() == pytest.approx(1, abs=1e-3)
    untrained = AttentionModel(np.bincount(np.concatenate([*texts, edge, edge]), minlength=200).astype(float))
    assert all((model.log_probabilities([x]) > untrained.log_probabilities([x])).all() for x in texts)
    assert not np.allclose(model.weights["out"], untrained.weights["out"])


def test_attention_scores_of_odd_texts(spark, odd_docs, vocabulary):
    found = {r["doc_id"]: r["score"] for r in model_scores(odd_docs, F.lit(True), vocabulary).collect()}
    assert len(found) == 9 and found[0] == pytest.approx(found[1]) and found[6] == pytest.approx(found[7])
    assert all(s < 0 and np.isfinite(s) for s in found.values())


def _peak_memory(call):
    call()
    tracemalloc.start()
    call()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 2**20


def test_languages_of_many_texts_take_little_memory():
    filters = LanguageFilters(["xx", "yy"], "xx", np.zeros((1, 1009), np.uint64))
    column = pa.array([prose(1)] * 4000)  # 3 MB
    assert _peak_memory(lambda: filters.predict(column)) < 40


def test_training_uses_its_memory_again():
    model = AttentionModel(np.arange(200, dtype=float))
    windows = model.windows([np.arange(128 * 16 + 1, dtype=np.uint16) % 200])[:3]
    assert _peak_memory(lambda: model.gradients(*windows)) < 1
