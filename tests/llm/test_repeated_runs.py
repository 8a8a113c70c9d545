"""Runs of repeated words against a search over all periods. All texts are made up for the tests."""

import itertools
import random

import numpy as np

from flocklens.llm.repeated_runs import find_runs, repeated_runs
from tests.llm.conftest import sentence


def expected(words, min_length):
    """All runs: for each period, the longest stretches in which words one period apart are equal."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def named(words):
    """Words as numbers, those that occur once with a number of their own."""
    n = len(words)
    return np.array([words.index(w) if words.count(w) > 1 else n + i for i, w in enumerate(words)], dtype=int)


def check(words, min_length):
    assert [tuple(r) for r in find_runs(named(words), min_length).tolist()] == expected(words, min_length), words


def test_all_short_sequences():
    for letters, longest in ((2, 11), (3, 7)):
        for n in range(longest + 1):
            for words in itertools.product(range(letters), repeat=n):
                check(list(words), 2)


def test_nested_and_broken_repetitions():
    rng = random.Random(11)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    check(list(fibonacci[-1]), 2)
    for _ in range(200):
        words = []
        while len(words) < rng.randrange(20, 160):
            block = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
            words += (block * rng.randrange(1, 7) + block[: rng.randrange(len(block))]) * rng.randrange(1, 3)
        check(words, rng.choice((2, 12)))


def test_texts_of_a_table(make_docs, odd_texts):
    rng = random.Random(2)
    loop = "click here to go on . " * 9
    texts = odd_texts + [loop, sentence(rng, 30) + "\n\t" + loop + sentence(rng, 5), "Ab ab " * 8, "é " * 12, "é " * 11, sentence(rng, 300) + " x y" * 5_000]
    rows = [(None if k == 3 else k % 9, t) for k, t in enumerate(texts * 3)]
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(make_docs(rows)).collect()), key=repr)
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        # The long texts hold the one repetition given above, or none.
        runs = expected(words, 12) if len(words) < 500 else ([(len(words) - 10_000, 10_000, 2)] if text.endswith("x y") else [])
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(want, key=repr)
    assert repeated_runs(make_docs(rows).limit(0)).count() == 0
