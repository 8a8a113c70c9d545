"""Small tables with awkward rows, shared by the tests of this folder. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, chunks string"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch marsh niche oasis plain quarry ridge shore thorn".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table with extra, clashing column names from ``(doc_id, text)`` rows."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"s{k % 3}" if k % 7 else None, None, "x", "y") for k, (i, t) in enumerate(rows)], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, accented, wide and very long texts."""
    rng = random.Random(7)
    return [None, "", " \n\t ", "word", "Été à Köln, 東京 \U0001f600 naïve", "A b c\x1cd\x00e", "x" * 7_000, sentence(rng, 20_000)]
