import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from driftlog.llm.words import shingles, span_hashes, texts, word_hashes, word_spans

TEXT = st.text(alphabet="aAbé \n\t\x0b .", max_size=60)


@given(st.lists(st.none() | TEXT, max_size=6))
def test_words_are_runs_between_ascii_white_space(rows):
    column = pa.array(["first", *rows], pa.string())[1:]
    for text, data in zip(rows, texts(column), strict=True):
        found = [data[a:b].tobytes().decode() for a, b in zip(*word_spans(data))]
        assert found == re.findall("[^\x20\x09-\x0d]+", text or "")


@given(st.lists(st.none() | TEXT, max_size=6))
def test_words_of_many_texts_are_those_of_each_text(rows):
    column = pa.array(["first", *rows, "last"], pa.string())[1:]
    want = [(k, h) for k, data in enumerate(texts(column)) for h in span_hashes(data, *word_spans(data), lower=True).tolist()]
    assert list(zip(*(x.tolist() for x in word_hashes(column)))) == want


@given(TEXT, TEXT)
def test_hashes_are_equal_only_for_equal_words(left, right):
    both = np.frombuffer(f"{left} {right}".encode(), np.uint8)
    hashes = span_hashes(both, *word_spans(both), lower=True).tolist()
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), f"{left} {right}"))
    assert len(set(hashes)) == len(set(words)) and len(dict(zip(words, hashes))) == len(set(hashes))


def test_short_texts_are_one_shingle():
    count = lambda text: len(shingles(np.frombuffer(text.encode(), np.uint8), 4))
    assert [count(t) for t in ("", "a", "a b c", "a b c d", "a b c d e", "a a a a a a")] == [0, 1, 1, 1, 2, 1]
