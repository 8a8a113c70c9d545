"""LDA topics: one model for the whole corpus, or one per community.

Settings: ten topics, twenty iterations of online
variational Bayes with mini-batch fraction 0.8 and symmetric priors 1/k
that are not learned; five terms describe each topic.

The corpus model is Spark ML's distributed ``LDA``.  Spark ML has no grouped
fit, so the per-community models share their iterations in DataFrame jobs: the
documents of all communities lie in blocks over the cluster, and each iteration
sums up per community what its blocks report.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators import online_lda
from flocklens.sources.tables import stored

# The per-community fit runs in Python tasks; ship this code with the task rather
# than requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(online_lda)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TOPICS = 10
MAX_ITER = 20
SUBSAMPLING_RATE = 0.8
LEARNING_OFFSET, LEARNING_DECAY = 1024.0, 0.51
TERMS_PER_TOPIC = 5
DEFAULT_SEED = 20_240_601


def _spark_lda(seed: int) -> LDA:
    return LDA(
        k=NUM_TOPICS,
        maxIter=MAX_ITER,
        optimizer="online",
        subsamplingRate=SUBSAMPLING_RATE,
        learningOffset=LEARNING_OFFSET,
        learningDecay=LEARNING_DECAY,
        optimizeDocConcentration=False,
        seed=seed,
        featuresCol="features",
    )


def _vectors(tokens: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """Term counts of ``tokens`` as sparse vectors ``features`` over ``terms``."""
    vectoriser = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    return vectoriser.transform(tokens.select(*keep, "tokens")).select(*keep, "features")


def fit_topic_model(
    tokens: DataFrame,
    terms: list[str],
    doc_col: str = "doc_id",
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> LDAModel:
    """One LDA model over all documents, for the vocabulary ``terms``.

    ``tokens`` has ``doc_col`` and ``tokens``; documents without vocabulary
    terms still count in the corpus.  Documents are placed by
    their id into partitions sized from the data (or ``num_partitions``) and
    sorted, so a seeded fit repeats.
    """
    place = [doc_col] if num_partitions is None else [num_partitions, doc_col]
    vectors = _vectors(tokens, terms, [doc_col]).repartition(*place).sortWithinPartitions(doc_col).persist()
    try:
        return _spark_lda(seed).fit(vectors)
    finally:
        vectors.unpersist()


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary (at most its ``size`` rows) as the list that the vectoriser needs."""
    return [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]


def describe_topics(model: LDAModel, terms: list[str]) -> DataFrame:
    """``(topic, rank, term, weight)``: the heaviest terms of each topic, a handful of rows."""
    described = model.describeTopics(TERMS_PER_TOPIC)
    rows = [
        (int(r.topic), rank + 1, terms[i], float(w))
        for r in described.collect()
        for rank, (i, w) in enumerate(zip(r.termIndices, r.termWeights))
    ]
    return described.sparkSession.createDataFrame(rows, "topic int, rank int, term string, weight double")


def fit_corpus_topics(
    tokens: DataFrame,
    vocabulary: DataFrame,
    doc_col: str = "doc_id",
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """``(topic, rank, term, weight)`` of one LDA model over all documents; see ``fit_topic_model``."""
    terms = vocabulary_terms(vocabulary)
    if not terms:
        return tokens.sparkSession.createDataFrame([], "topic int, rank int, term string, weight double")
    return describe_topics(fit_topic_model(tokens, terms, doc_col, seed, num_partitions), terms)


def topic_shares(model: LDAModel, tokens: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """``(*keep, topic, weight)``: how much of each document the model gives to each topic.

    The weights of a document sum to 1.  Documents without a term of the vocabulary are left out.
    """
    mixed = model.transform(_vectors(tokens, terms, keep))
    # The model gives documents without terms zeros.  They are dropped after the explode, so that no topic mix is worked out twice.
    return mixed.select(*keep, F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight")).where("weight > 0")


# Count rows in one block of a community's documents, and in one partition of blocks.
BLOCK_ROWS, PARTITION_ROWS = 50_000, 2_000_000
# Iterations from one written set of term weights to the next.
WRITTEN_EVERY = 5


def _document_blocks(counts: DataFrame, vocabularies: DataFrame, doc_counts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Blocks of documents, ``(community_id, blocks)``, and the number of partitions that the blocks need.

    A community has as many blocks as its size asks for, so a giant one is
    spread over many tasks.
    """
    spark = counts.sparkSession
    sizes = stored(
        counts.groupBy("community_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(vocabularies.groupBy("community_id").agg(F.count(F.lit(1)).alias("vocab_size")), "community_id")
        .join(doc_counts, "community_id")
        .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")),
        "topic-sizes",
    )
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    n = max(spark.sparkContext.defaultParallelism, -(-total // PARTITION_ROWS))
    own = ["community_id", "block", "blocks", "vocab_size", "n_docs"]
    docs = (
        counts.join(sizes, "community_id")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .groupBy(*own, "doc").agg(F.sort_array(F.collect_list(F.struct("term_index", "count"))).alias("e"))
    )
    blocks = (
        docs.groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("doc", "e"))).alias("d"))
        .select(
            *own, F.transform("d", lambda d: F.size(d["e"])).alias("sizes"),
            F.flatten(F.transform("d", lambda d: d["e"]["term_index"])).alias("terms"),
            F.flatten(F.transform("d", lambda d: d["e"]["count"])).alias("counts"),
        )
        # A fixed partitioning that every iteration's join can use as it is.
        .repartition(n, "community_id", "block")
    )
    return blocks, sizes.select("community_id", "blocks"), n


def _iteration(step: int, seed: int):
    """What the mini-batches of a task's blocks add to the term weights of their communities, one row per community."""
    def run(batches):
        part, held = [], 0
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                part.append(r)
                held += len(r.terms) + r.vocab_size
                if held > BLOCK_ROWS:
                    yield report(part)
                    part, held = [], 0
        if part:
            yield report(part)

    def report(rows: list) -> pd.DataFrame:
        own = [[seed, r.community_id % 2**64] for r in rows]
        weights = [
            online_lda.initial_topics(r.vocab_size, NUM_TOPICS, o) if r.weights is None else np.asarray(r.weights).reshape(-1, NUM_TOPICS)
            for r, o in zip(rows, own)
        ]
        found, drawn = online_lda.block_statistics(
            [(w, np.asarray(r.sizes), np.asarray(r.terms), np.asarray(r.counts), [*o, step, r.block]) for r, w, o in zip(rows, weights, own)],
            SUBSAMPLING_RATE,
        )
        sums = {}
        for r, w, s, n in zip(rows, weights, np.split(found, np.cumsum([len(w) for w in weights])[:-1]), drawn):
            known = sums.setdefault(r.community_id, [r.blocks, 0, None, 0.0])
            known[1] += n
            # The first block passes the present weights on.
            known[2] = w.ravel() if r.block == 0 else known[2]
            # The mini-batch stands for the whole community.
            known[3] = known[3] + s.ravel() * (r.n_docs / np.ceil(SUBSAMPLING_RATE * r.n_docs))
        return pd.DataFrame([(c, *values) for c, values in sums.items()], columns=["community_id", "blocks", "drawn", "weights", "found"])

    return run


def _update(step: int):
    """New term weights from the reports on each community, which come one after another."""
    rate = (LEARNING_OFFSET + step) ** -LEARNING_DECAY

    def run(batches):
        current = None
        for pdf in batches:
            done = []
            for r in pdf.itertuples(index=False):
                if current is None or current[0] != r.community_id:
                    done += [current] if current else []
                    current = [r.community_id, r.blocks, 0, None, 0.0]
                current[2] += r.drawn
                current[3] = r.weights if r.weights is not None else current[3]
                current[4] = current[4] + r.found
            yield updated(done)
        if current:
            yield updated([current])

    def updated(rows: list) -> pd.DataFrame:
        new = [(c, blocks, (1 - rate) * w + rate * (1 / NUM_TOPICS + found) if drawn else w) for c, blocks, drawn, w, found in rows]
        return pd.DataFrame(new, columns=["community_id", "blocks", "weights"])

    return run


def _describe(batches):
    for pdf in batches:
        rows = [
            (cid, *t) for cid, w in zip(pdf["community_id"], pdf["weights"])
            for t in online_lda.top_terms(np.asarray(w).reshape(-1, NUM_TOPICS), TERMS_PER_TOPIC)
        ]
        yield pd.DataFrame(rows, columns=["community_id", "topic", "rank", "term_index", "weight"])


def fit_group_topics(counts: DataFrame, vocabularies: DataFrame, doc_counts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(community_id, topic, rank, term, weight)``: one model per community.

    ``counts`` is ``(community_id, doc, term_index, count)`` over each
    community's own vocabulary; ``vocabularies`` is
    ``(community_id, term_index, term)``; ``doc_counts`` is
    ``(community_id, n_docs)`` counting every document, empty ones too.
    A community without any counted term gives no rows.

    All communities, whatever their size, go through the same iterations
    together.  Each iteration sends the communities' term weights (bounded by
    the vocabulary size) to their blocks of documents, adds up the blocks'
    reports within each task, and then per community; the documents themselves stay where they
    are.  The weights are written every few iterations, which a lost executor then costs at most.
    """
    blocks, sizes, n = _document_blocks(counts, vocabularies, doc_counts)
    blocks = blocks.persist()
    weights = sizes.withColumn("weights", F.lit(None).cast("array<double>"))
    try:
        for step in range(1, MAX_ITER + 1):
            sent = weights.select("community_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "weights")
            reports = blocks.join(sent.hint("shuffle_hash"), ["community_id", "block"]).mapInPandas(
                _iteration(step, seed), "community_id long, blocks int, drawn long, weights array<double>, found array<double>"
            )
            weights = reports.repartition(n, "community_id").sortWithinPartitions("community_id").mapInPandas(
                _update(step), "community_id long, blocks int, weights array<double>"
            )
            if step % WRITTEN_EVERY == 0 or step == MAX_ITER:
                weights = stored(weights, f"topic-weights-{step}")
    finally:
        blocks.unpersist()
    described = weights.mapInPandas(_describe, "community_id long, topic int, rank int, term_index int, weight double")
    return described.join(vocabularies.select("community_id", "term_index", "term"), ["community_id", "term_index"]).select(
        "community_id", "topic", "rank", "term", "weight"
    )


def flatten_topic_terms(members: DataFrame, topics: DataFrame) -> DataFrame:
    """``(community_id, size, members, terms)``: topic words in topic then rank order.

    Weights are dropped and repeats across topics are kept; a community
    without topics keeps its row with ``terms = []``.
    """
    words = topics.groupBy("community_id").agg(
        F.sort_array(F.collect_list(F.struct("topic", "rank", "term"))).alias("t")
    )
    return members.join(words, "community_id", "left").select(
        "community_id",
        "size",
        "members",
        F.coalesce(F.transform("t", lambda x: x["term"]), F.array().cast("array<string>")).alias("terms"),
    )
