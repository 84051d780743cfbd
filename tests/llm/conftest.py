import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words=9):
    """Made-up prose of invented words."""
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tu", "re", "so", "ne", "vi"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words)).capitalize() + "."


def prose(seed, sentences=12, words=9):
    rng = random.Random(seed)
    return " ".join(sentence(rng, words) for _ in range(sentences))


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **columns):
        rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i],
                 len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, one-word and very long texts, and an exact copy."""
    return make_docs([None, "", " \n\t ", "word", "é", "a " * 200_000, prose(1), prose(1), "123 ... \u0000"])
