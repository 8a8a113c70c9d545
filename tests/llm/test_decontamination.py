"""Benchmark hits against a word-by-word search."""

import random
import re

import pytest

from flocklens.llm import decontamination as dc
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, n=10):
    own, hit, names = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(n, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(item))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("at_once", [300_000, 40])
def test_hits_equal_search(spark, make_docs, odd_texts, at_once, monkeypatch):
    monkeypatch.setattr(dc, "WINDOWS_AT_ONCE", at_once)
    rng = random.Random(3)
    items = [(k, sentence(rng, 25)) for k in range(8)] + [(20, "short item"), (3, "again, three!"), (21, "東京 KÖLN"), (22, ""), (23, None)]
    texts = odd_texts + [sentence(rng, 30) + ". " + p.upper().replace(" ", "--") + "\n" + sentence(rng, 5) for _, p in items[:8]]
    texts += [" ".join(items[0][1].split()[2:14]) + " " + " ".join(items[1][1].split()[:9]), "a short item again three 東京 kÖLN"]
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.benchmark_hits(make_docs(rows), benchmark).collect()}
    assert got == {i: brute_force(t, items) for i, t in rows}


def test_passages_are_cut_out(spark, make_docs):
    rng = random.Random(4)
    passage, before, after = sentence(rng, 12), "é " + sentence(rng, 20), sentence(rng, 20)
    docs = make_docs([(1, f"{before} {passage}. {after}"), (2, passage), (3, before), (4, None)])
    clean = dc.decontaminate(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: f"{before} . {after}", 3: before, 4: None}
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.decontaminate(docs, none).count() == 4


@pytest.mark.parametrize("at_once", [300_000, 5])
def test_rows_with_missing_or_shared_ids_are_cut_by_their_own_text(spark, make_docs, at_once, monkeypatch):
    monkeypatch.setattr(dc, "WINDOWS_AT_ONCE", at_once)
    rng = random.Random(14)
    passage, own, other = sentence(rng, 20), sentence(rng, 30), sentence(rng, 40)
    docs = make_docs([(None, f"{own} {passage}"), (1, f"{other} {passage}"), (1, own), (2, own), (2, own), (None, None), (None, passage)])
    clean = dc.decontaminate(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=repr) == sorted([(None, f"{own} "), (1, f"{other} "), (1, own), (2, own), (2, own), (None, None)], key=repr)
