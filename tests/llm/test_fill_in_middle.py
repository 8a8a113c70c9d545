"""Rearranged documents against a character-by-character version, and the index against the offsets it was built from."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flocklens.llm.fill_in_middle import OffsetIndex, fill_in_middle, original_text, rearranged_documents
from tests.llm.conftest import sentence

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """``(n, form, prefix length, middle length, output)`` from a list of the text's units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_a_list_of_units_and_restores_the_text(make_docs, odd_texts):
    rng = random.Random(3)
    texts = odd_texts + ["a <P> b c", "<S", "M> <", " lead", "trail \n", "P><P", "<M", "a b c"] + [sentence(rng, rng.randrange(1, 60)) for _ in range(60)]
    rows = [(None if k % 41 == 40 else k % 150, t) for k, t in enumerate(texts * 4)]
    rows = [(i, t) for (i, t) in rows] + rows[:5]
    made = fill_in_middle(make_docs(rows))
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made.collect()), key=repr)
    assert got == sorted(((i, *expected(i, t)) for i, t in rows), key=repr)
    assert {g[2] for g in got} == {"plain", "psm", "spm"}
    restored = sorted(r.t for r in made.select(original_text(F.col("output"), F.col("form")).alias("t")).collect())
    assert restored == sorted(t or "" for _, t in rows)


@pytest.mark.parametrize("max_error", [0, 3, 120, 1000])
def test_index_is_exact_for_any_spacing(max_error):
    rng = np.random.default_rng(5)
    for gaps in (rng.integers(1, 12, 5000), rng.integers(1, 12, 5000) * (1 + 3000 * (rng.random(5000) < 0.01)), np.ones(3, int), np.zeros(0, int), np.array([10**9] * 4)):
        offsets = np.cumsum(gaps)
        index = OffsetIndex(offsets, max_error)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert len(index.left) == 0 or np.abs(index.left.astype(int)).max() <= max_error + 1
    assert len(OffsetIndex(np.arange(0, 10**6, 6), max_error).slopes) == 1


def test_empty_table_and_whole_documents_table(spark, make_docs, sf001):
    assert fill_in_middle(make_docs([(1, "x")]).limit(0)).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = rearranged_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in rows:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id] or ""))
