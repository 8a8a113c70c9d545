"""LDA topics: planted topics are recovered; output shape and laws hold."""

import numpy as np

from flocklens.operators import online_lda, topics, vocabulary
from flocklens.plans import graph as gj
from flocklens.plans import text as tj


def test_digamma_matches_known_values():
    x = np.array([0.5, 1.0, 2.0, 10.0, 0.01])
    want = np.array([-1.9635100260214235, -0.5772156649015329, 0.42278433509846713, 2.251752589066721, -100.56088545786867])
    assert np.allclose(online_lda.digamma(x), want, atol=1e-9)


def _planted(rng, community, docs, words=20):
    """Made-up counts: half of a community's documents use words 0-9, half words 10-19."""
    rows = []
    for d in range(docs):
        lo = 0 if d % 2 == 0 else words // 2
        terms, n = np.unique(rng.integers(lo, lo + words // 2, size=30), return_counts=True)
        rows += [(community, f"d{d:05d}", int(t), int(c)) for t, c in zip(terms, n)]
    return rows


def test_one_giant_community_among_small_ones(spark, monkeypatch):
    """Every community gets ten topics, and planted word groups stay apart, also where documents fill many blocks."""
    monkeypatch.setattr(topics, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(3)
    docs = {-7: 2000, **{c: 3 + c % 5 for c in range(40)}}
    counts = spark.createDataFrame(
        [r for c, n in docs.items() for r in _planted(rng, c, n)], "community_id long, doc string, term_index int, count long"
    )
    vocab = spark.createDataFrame([(c, t, f"{'ab'[t // 10]}{t}") for c in docs for t in range(20)], "community_id long, term_index int, term string")
    doc_counts = spark.createDataFrame([(c, n + 1) for c, n in docs.items()], "community_id long, n_docs long")
    blocks, _, _ = topics._document_blocks(counts, vocab, doc_counts)
    assert blocks.where("community_id = -7").count() > 20
    tops = {}
    for r in topics.fit_group_topics(counts, vocab, doc_counts, seed=7).collect():
        tops.setdefault(r.community_id, {}).setdefault(r.topic, []).append(r.term[0])
    assert set(tops) == set(docs) and all(len(t) == 10 for t in tops.values())
    pure = {t[0] for t in tops[-7].values() if len(set(t)) == 1}
    assert pure == {"a", "b"}


def test_blocks_fitted_together_equal_blocks_fitted_alone():
    rng = np.random.default_rng(0)
    blocks = []
    for g in range(12):
        v, sizes = int(rng.integers(3, 60)), rng.integers(1, 4, size=int(rng.integers(1, 20)))
        terms = np.concatenate([rng.choice(v, n, replace=False) for n in sizes])
        blocks.append((online_lda.initial_topics(v, 10, [3, g]), sizes, terms, rng.integers(1, 5, len(terms)), [3, g, 1]))
    together, drawn = online_lda.block_statistics(blocks, 0.8)
    alone = [online_lda.block_statistics([b], 0.8) for b in blocks]
    assert np.allclose(together, np.concatenate([a[0] for a in alone]), atol=1e-12)
    assert drawn == [a[1][0] for a in alone]
    # A topic count is made of the words of the documents drawn, no more.
    everything, _ = online_lda.block_statistics(blocks, 1.1)
    assert np.isclose(everything.sum(), sum(b[3].sum() for b in blocks))


def test_spark_corpus_topics_recover_planted_topics(spark):
    rng = np.random.default_rng(5)
    a = [f"alpha{i:02d}" for i in range(10)]
    b = [f"omega{i:02d}" for i in range(10)]
    rows = [(f"d{d:03d}", list(rng.choice(a if d % 2 else b, size=40))) for d in range(80)]
    tokens = spark.createDataFrame(rows, "doc_id string, tokens array<string>")
    vocab = vocabulary.build_vocabulary(vocabulary.term_counts(tokens, ["doc_id"]), 100, 1)
    result = topics.fit_corpus_topics(tokens, vocab, seed=11)
    by_topic = {}
    for r in result.collect():
        by_topic.setdefault(r.topic, []).append(r.term)
    assert len(by_topic) == 10
    pure = [ts for ts in by_topic.values() if len({t[:5] for t in ts}) == 1]
    assert len(pure) >= 2
    assert {ts[0][:5] for ts in pure} == {"alpha", "omega"}


def _check_topic_rows(rows, vocab_terms):
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    for ts in by_topic.values():
        ts.sort(key=lambda r: r["rank"])
        weights = [r["weight"] for r in ts]
        assert all(0 < w <= 1 for w in weights)
        assert all(a >= b for a, b in zip(weights, weights[1:]))
        terms = [r["term"] for r in ts]
        assert len(set(terms)) == len(terms)
        assert set(terms) <= vocab_terms
        assert [r["rank"] for r in ts] == list(range(1, len(ts) + 1))
    return by_topic


def test_corpus_topics_shape_and_seed(spark, sf001):
    a = tj.corpus_topics(spark, sf001).collect()
    vocab = {r.term for r in tj.build_vocabulary(spark, sf001).collect()}
    by_topic = _check_topic_rows([r.asDict() for r in a], vocab)
    assert sorted(by_topic) == list(range(10))
    assert all(len(v) == min(5, len(vocab)) for v in by_topic.values())
    b = tj.corpus_topics(spark, sf001).collect()
    assert sorted((r.topic, r.rank, r.term) for r in a) == sorted((r.topic, r.rank, r.term) for r in b)


def test_community_topic_terms_use_own_vocabulary(spark, sf001):
    counts, vocab, doc_counts = tj._community_documents(spark, sf001)
    vectors = vocabulary.count_vectors(counts, vocab, ["community_id", "doc"], group=["community_id"])
    fitted = topics.fit_group_topics(vectors, vocab, doc_counts).collect()
    vocab_by_c = {}
    for r in vocab.collect():
        vocab_by_c.setdefault(r.community_id, set()).add(r.term)
    per_c = {}
    for r in fitted:
        per_c.setdefault(r.community_id, []).append(r.asDict())
    assert set(per_c) == set(vocab_by_c)
    for c, rows in per_c.items():
        by_topic = _check_topic_rows(rows, vocab_by_c[c])
        assert sorted(by_topic) == list(range(10))
        assert all(len(v) == min(5, len(vocab_by_c[c])) for v in by_topic.values())


def test_community_topics_keep_every_community(spark, sf001):
    result = tj.community_topics(spark, sf001).collect()
    members = {r.community_id: (r.size, list(r.members)) for r in gj.community_members(spark, sf001).collect()}
    assert {r.community_id: (r.size, list(r.members)) for r in result} == members
    assert all(len(r.terms) <= 50 for r in result)
    assert any(r.terms == [] for r in result)


def _planted_feed(spark, folder):
    """Made-up stored and landed statuses: long texts that speak of one of two word sets only."""
    rng = np.random.default_rng(8)
    words = ([f"alpha{i:02d}" for i in range(10)], [f"omega{i:02d}" for i in range(10)])
    text = lambda d: "head\n\n" + " ".join(rng.choice(words[d % 2], size=60))
    stored = [(f"d{d:03d}", d % 50, text(d)) for d in range(80)] + [("same1", 1, "x\n\n" + "alpha01 alpha02 omega03 " * 9), ("same2", 1, "y\n\n" + "omega03 alpha02 alpha01 " * 9)]
    stored += [("none", 2, "x\n\nunknown words only"), ("null", 3, None), ("empty", 4, "")]
    spark.createDataFrame(stored, "_id string, userid long, status string").write.parquet(f"{folder}/userdata.parquet")
    landed = [(i, f"2026-09-{1 + i % 4:02d} 23:30:00", text(i)) for i in range(40)] * 2 + [(99, "2026-09-09 00:00:00", "unknown"), (98, "2026-09-01 00:00:00", None)]
    spark.createDataFrame(landed, "status_id long, created_at string, text string").selectExpr(
        "status_id", "cast(created_at as timestamp) created_at", "text"
    ).write.parquet(f"{folder}/statuses.parquet")
    spark.createDataFrame([("The",), ("head\r",)], "word string").write.parquet(f"{folder}/stopwords.parquet")


def test_topic_mix_of_planted_statuses(spark, scratch):
    _planted_feed(spark, scratch)
    out = f"{scratch}/out"
    shares = {}
    for r in tj.status_topic_mix(spark, scratch, out).collect():
        shares.setdefault(r.doc_id, {})[r.topic] = r.weight
    assert set(shares) == {f"d{d:03d}" for d in range(80)} | {"same1", "same2"}
    assert all(sorted(s) == list(range(10)) and abs(sum(s.values()) - 1) < 1e-6 and min(s.values()) >= 0 for s in shares.values())
    assert all(abs(shares["same1"][t] - shares["same2"][t]) < 0.01 for t in range(10))
    # Topic numbers are those of the written table: a document's heaviest topic is described by its own words.
    terms = {}
    for r in spark.read.parquet(f"{out}/topics").collect():
        terms.setdefault(r.topic, set()).add(r.term[:5])
    for d in range(80):
        s = shares[f"d{d:03d}"]
        assert terms[max(s, key=s.get)] == {("alpha", "omega")[d % 2]}


def test_topic_trends_of_planted_statuses(spark, scratch):
    _planted_feed(spark, scratch)
    days = {}
    for r in tj.topic_trends(spark, scratch).collect():
        assert r.statuses == 10
        days.setdefault(r.day.day, {})[r.topic] = r.share
    assert sorted(days) == [1, 2, 3, 4] and all(len(s) == 10 and abs(sum(s.values()) - 1) < 1e-6 for s in days.values())
    top = {d: max(s, key=s.get) for d, s in days.items()}
    assert top[1] == top[3] != top[2] == top[4]


def test_topic_mix_covers_the_documents_with_terms(spark, sf001):
    got = {r.doc_id for r in tj.status_topic_mix(spark, sf001).collect()}
    assert got == {r.doc_id for r in tj.count_vectors(spark, sf001).select("doc_id").distinct().collect()}
