"""Packed pieces put together again give every document's tokens."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flocklens.llm.packing import pack

TEXTS = ["It's I'LL don't x9.5 a--b ''s", "Straße ΑΣ ΣΑΣ İstanbul é ́x", "tab\tnbsp em line end", "<|endoftext|> <|x", "中文 東京,タワー!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(make_docs, odd_texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rows = list(enumerate(odd_texts + TEXTS * 3))
    docs, places = defaultdict(list), defaultdict(list)
    for r in pack(make_docs(rows), path, length=64).collect():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length and r.continues == (r.start + r.length < r.doc_tokens)
        docs[r.doc_id].append((r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        got = [t for _, ids in sorted(docs[i]) for t in ids]
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text and text[:40]
    assert sorted(places) == list(range(len(places)))
    for k, pieces in places.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or k == len(places) - 1


def test_empty_table(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack(make_docs([(1, "a")]).where("doc_id < 0"), path).count() == 0
