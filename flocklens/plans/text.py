"""Jobs over statuses as text: stop lists, corpus, tokens, vocabularies,
community documents and LDA topics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions import normalize_status, remove_stopwords, tokenize
from flocklens.operators import communities as comm
from flocklens.operators import graph, topics, vocabulary
from flocklens.plans import graph as graph_sql
from flocklens.plans.graph import community_labels
from flocklens.sources import stopwords as sw
from flocklens.sources.tables import read_table, work_path

log = logging.getLogger("flocklens.jobs")


def load_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The stop-word file as a clean set of lower-case words."""
    return sw.load_stopwords(read_table(spark, root, "stopwords"))


def extend_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The community and corpus stop lists: file words plus fixed feed-noise words."""
    return sw.extend_stopwords(read_table(spark, root, "stopwords"))


def _stop(spark: SparkSession, root: str, variant: str) -> list[str]:
    return sw.stopword_set(read_table(spark, root, "stopwords"), variant)


def status_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One lower-cased, header-stripped document per userdata row."""
    return vocabulary.status_corpus(read_table(spark, root, "userdata"))


def status_tokens(spark: SparkSession, root: str, variant: str = "corpus") -> DataFrame:
    """Token lists of the status corpus with a stop list removed."""
    return vocabulary.status_tokens(read_table(spark, root, "userdata"), _stop(spark, root, variant))


def _corpus_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tokens = status_tokens(spark, root, "corpus")
    return tokens, vocabulary.term_counts(tokens, ["doc_id"])


def build_vocabulary(
    spark: SparkSession, root: str, size: int = vocabulary.GLOBAL_VOCAB_SIZE, min_df: int = vocabulary.GLOBAL_MIN_DF
) -> DataFrame:
    """The most frequent corpus terms among those in at least min_df documents."""
    _, counts = _corpus_counts(spark, root)
    return vocabulary.build_vocabulary(counts, size, min_df)


def count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw term counts of every document over the global vocabulary, in long form."""
    _, counts = _corpus_counts(spark, root)
    vocab = vocabulary.build_vocabulary(counts)
    return vocabulary.count_vectors(counts, vocab, ["doc_id"])


def corpus_topics(spark: SparkSession, root: str, out: str | None = None, seed: int = topics.DEFAULT_SEED) -> DataFrame:
    """Ten LDA topics of the whole status corpus, written as a topic table."""
    tokens, counts = _corpus_counts(spark, root)
    vocab = vocabulary.build_vocabulary(counts).persist()
    result = topics.fit_corpus_topics(tokens, vocab, "doc_id", seed)
    out = out or work_path(spark, "corpus_topics")
    result.write.mode("errorifexists").parquet(out)
    vocab.unpersist()
    return spark.read.parquet(out)


def _topic_mix(spark: SparkSession, root: str, out: str, seed: int, tokens_of, keep: list[str], summed) -> DataFrame:
    """Fit the corpus topics, write their terms to ``<out>/topics``, and write what ``summed`` makes of the shares to ``<out>/shares``."""
    tokens, counts = _corpus_counts(spark, root)
    terms = topics.vocabulary_terms(vocabulary.build_vocabulary(counts))
    if terms:
        model = topics.fit_topic_model(tokens, terms, "doc_id", seed)
        topics.describe_topics(model, terms).write.parquet(f"{out}/topics")
        shares = topics.topic_shares(model, tokens_of(tokens), terms, keep)
    else:
        spark.createDataFrame([], "topic int, rank int, term string, weight double").write.parquet(f"{out}/topics")
        shares = tokens_of(tokens).select(*keep, F.lit(0).alias("topic"), F.lit(0.0).alias("weight")).limit(0)
    summed(shares).write.parquet(f"{out}/shares")
    return spark.read.parquet(f"{out}/shares")


def status_topic_mix(spark: SparkSession, root: str, out: str | None = None, seed: int = topics.DEFAULT_SEED) -> DataFrame:
    """Each stored status's share of each corpus topic.

    The topics that the numbers stand for are written to ``<out>/topics``, the shares to ``<out>/shares``.
    """
    return _topic_mix(spark, root, out or work_path(spark, "status_topic_mix"), seed, lambda tokens: tokens, ["doc_id", "userid"], lambda shares: shares)


def topic_trends(spark: SparkSession, root: str, out: str | None = None, seed: int = topics.DEFAULT_SEED) -> DataFrame:
    """Each corpus topic's mean share of the landed statuses, by UTC day of posting.

    A redelivered status counts once.  Folders as in ``status_topic_mix``.
    """
    statuses = read_table(spark, root, "statuses").select("status_id", "created_at", "text").distinct()
    stop = _stop(spark, root, "corpus")
    landed = statuses.select(
        F.to_date(F.to_utc_timestamp("created_at", F.current_timezone())).alias("day"),
        remove_stopwords(tokenize(normalize_status(F.col("text"))), stop).alias("tokens"),
    )

    def per_day(shares: DataFrame) -> DataFrame:
        return shares.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("statuses"), F.avg("weight").alias("share"))

    return _topic_mix(spark, root, out or work_path(spark, "topic_trends"), seed, lambda _: landed, ["day"], per_day)


# -- community text -------------------------------------------------------------

def _membership(spark: SparkSession, root: str) -> DataFrame:
    """Members of communities of two or more; singletons are dropped before any text is read."""
    return comm.community_membership(community_labels(spark, root))


def member_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored status of every member of a community of two or more."""
    statuses = comm.member_statuses(_membership(spark, root), read_table(spark, root, "userdata"))
    return statuses.select("community_id", "userid", "status")


def community_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Members and all their stored statuses per community."""
    labels = community_labels(spark, root).persist()
    members = comm.community_members(labels)
    statuses = comm.member_statuses(comm.community_membership(labels), read_table(spark, root, "userdata"))
    return comm.community_corpus(members, statuses)


def community_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per community: size, members with a status, documents and usable tokens."""
    labels = community_labels(spark, root).persist()
    members = comm.community_members(labels)
    statuses = comm.member_statuses(comm.community_membership(labels), read_table(spark, root, "userdata"))
    return comm.community_summary(members, statuses, _stop(spark, root, "community"))


def community_hashtags(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most used hashtags of each community's members."""
    return comm.community_hashtags(_membership(spark, root), read_table(spark, root, "userdata"), k)


def _community_documents(
    spark: SparkSession, root: str, labels: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Community documents' term counts, per-community vocabularies and document counts."""
    membership = comm.community_membership(labels) if labels is not None else _membership(spark, root)
    statuses = comm.member_statuses(membership, read_table(spark, root, "userdata"))
    docs = comm.clean_tokens(statuses, _stop(spark, root, "community")).select(
        "community_id", F.concat_ws("/", F.col("userid").cast("string"), "_id").alias("doc"), "tokens"
    )
    counts = vocabulary.term_counts(docs, ["community_id", "doc"])
    vocab = vocabulary.group_vocabularies(counts, ["community_id"])
    doc_counts = docs.groupBy("community_id").agg(F.count(F.lit(1)).alias("n_docs"))
    return counts, vocab, doc_counts


def community_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """A separate vocabulary for each community's documents."""
    _, vocab, _ = _community_documents(spark, root)
    return vocab


def community_topic_terms(
    spark: SparkSession, root: str, out: str | None = None, seed: int = topics.DEFAULT_SEED
) -> DataFrame:
    """A separate ten-topic model per community, all fitted in one grouped job.

    The topic table is written to ``out`` and returned from there.
    """
    counts, vocab, doc_counts = _community_documents(spark, root)
    out = out or work_path(spark, "community_topic_terms")
    _fit_communities(counts, vocab, doc_counts, seed, lambda fitted: fitted.write.parquet(out))
    return spark.read.parquet(out)


def _fit_communities(counts: DataFrame, vocab: DataFrame, doc_counts: DataFrame, seed: int, sink) -> None:
    """Fit every community's model and hand the result to ``sink``.

    The inputs are each read several times by the fit, so they are cached
    for its duration and released once ``sink`` has consumed the result.
    """
    cached = [counts.persist(), vocab.persist(), doc_counts.persist()]
    counts, vocab, doc_counts = cached
    vectors = vocabulary.count_vectors(counts, vocab, ["community_id", "doc"], group=["community_id"]).persist()
    cached.append(vectors)
    try:
        sink(topics.fit_group_topics(vectors, vocab, doc_counts, seed))
    finally:
        for df in cached:
            df.unpersist()


def community_topics(spark: SparkSession, root: str, out: str | None = None, seed: int = topics.DEFAULT_SEED) -> DataFrame:
    """Flagship: communities of two or more labelled with their topic words.

    The graph size before pruning is written to ``<out>/graph_stats`` and
    logged, singletons are dropped before any text is read, and the
    community terms are written to ``<out>/terms``, which is returned.
    """
    out = out or work_path(spark, "community_topics")
    edges = graph.follower_edges(read_table(spark, root, "tweets")).persist()
    graph.graph_stats(edges).write.mode("errorifexists").parquet(f"{out}/graph_stats")
    log.info("community_topics graph before pruning: %s", spark.read.parquet(f"{out}/graph_stats").first().asDict())
    labels = graph.detect_communities(graph.undirected_edges(edges)).persist()
    members = comm.community_members(labels)
    counts, vocab, doc_counts = _community_documents(spark, root, labels)
    _fit_communities(
        counts, vocab, doc_counts, seed,
        lambda fitted: topics.flatten_topic_terms(members, fitted).write.parquet(f"{out}/terms"),
    )
    labels.unpersist()
    edges.unpersist()
    return spark.read.parquet(f"{out}/terms")

LOAD_STOPWORDS_SQL = """
SELECT DISTINCT lower(trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS word
FROM stopwords
WHERE trim(word, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""

_FEED_NOISE_SQL = ", ".join(f"('{w}')" for w in sw.FEED_NOISE_WORDS)

EXTEND_STOPWORDS_SQL = f"""
WITH base AS ({LOAD_STOPWORDS_SQL}),
noise(word) AS (VALUES {_FEED_NOISE_SQL})
SELECT DISTINCT variant, word FROM (
  SELECT 'community' AS variant, word FROM base UNION ALL SELECT 'corpus', word FROM base
  UNION ALL SELECT 'community', word FROM noise UNION ALL SELECT 'corpus', word FROM noise
  UNION ALL SELECT 'community', 'ctto' UNION ALL SELECT 'corpus', 'today'
  UNION ALL SELECT 'corpus', 'turn'
) x
"""

STATUS_CORPUS_SQL = """
WITH p AS (
  SELECT _id, userid, string_split(lower(coalesce(status, ' ')), chr(10) || chr(10)) AS parts FROM userdata
), k AS (
  SELECT *, len(parts) - coalesce(nullif(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), 0),
                                  len(parts) + 1) + 1 AS keep
  FROM p
)
SELECT _id AS doc_id, userid, array_to_string(list_filter(parts, lambda x, i: i >= 2 AND i <= keep), ' ') AS corpus
FROM k
"""

STATUS_TOKENS_SQL = f"""
WITH c AS ({STATUS_CORPUS_SQL}),
stop AS (SELECT list(word) AS words FROM ({EXTEND_STOPWORDS_SQL}) s WHERE variant = 'corpus')
SELECT doc_id, userid,
       list_filter(regexp_split_to_array(lower(corpus), '[^a-z0-9]+'),
                   lambda t: length(t) >= 4 AND NOT list_contains(stop.words, t)) AS tokens
FROM c, stop
"""

BUILD_VOCABULARY_SQL = f"""
WITH t AS (SELECT doc_id, unnest(tokens) AS term FROM ({STATUS_TOKENS_SQL}) s),
s AS (SELECT term, count(*)::BIGINT AS tf, count(DISTINCT doc_id)::BIGINT AS df FROM t GROUP BY term)
SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_index, term, tf, df
FROM s WHERE df >= 5 ORDER BY tf DESC, term LIMIT 10000
"""

COUNT_VECTORS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(tokens) AS term FROM ({STATUS_TOKENS_SQL}) s),
v AS ({BUILD_VOCABULARY_SQL})
SELECT doc_id, term_index, count(*)::BIGINT AS count FROM t JOIN v USING (term) GROUP BY doc_id, term_index
"""

_MEMBERSHIP_SQL = f"""
SELECT userid, community_id FROM ({graph_sql.DETECT_COMMUNITIES_SQL}) l
WHERE community_id IN (
  SELECT community_id FROM ({graph_sql.DETECT_COMMUNITIES_SQL}) c GROUP BY community_id HAVING count(*) >= 2
)
"""

MEMBER_STATUSES_SQL = f"""
SELECT m.community_id, m.userid, lower(coalesce(u.status, ' ')) AS status
FROM ({_MEMBERSHIP_SQL}) m JOIN userdata u USING (userid)
"""

COMMUNITY_CORPUS_SQL = f"""
WITH docs AS (
  SELECT m.community_id, list(lower(coalesce(u.status, ' ')) ORDER BY m.userid, u._id) AS statuses
  FROM ({_MEMBERSHIP_SQL}) m JOIN userdata u USING (userid) GROUP BY m.community_id
)
SELECT c.community_id, c.members, coalesce(d.statuses, []) AS statuses
FROM ({graph_sql.COMMUNITY_MEMBERS_SQL}) c LEFT JOIN docs d USING (community_id)
"""

COMMUNITY_HASHTAGS_SQL = f"""
WITH tags AS (
  SELECT m.community_id, lower(t) AS hashtag
  FROM ({_MEMBERSHIP_SQL}) m JOIN userdata u USING (userid),
       unnest(list_filter(string_split(u.hashtags, ' '), lambda p: p <> '')) AS x(t)
), counts AS (
  SELECT community_id, hashtag, count(*)::BIGINT AS uses FROM tags GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY community_id ORDER BY uses DESC, hashtag) AS rank FROM counts
)
SELECT community_id, rank::INT AS rank, hashtag, uses FROM ranked WHERE rank <= 5
"""

_COMMUNITY_DOCS_SQL = f"""
WITH d AS (
  SELECT m.community_id, m.userid, u._id,
         string_split(lower(coalesce(u.status, ' ')), chr(10) || chr(10)) AS parts
  FROM ({_MEMBERSHIP_SQL}) m JOIN userdata u USING (userid)
), k AS (
  SELECT *, len(parts) - coalesce(nullif(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), 0),
                                  len(parts) + 1) + 1 AS keep
  FROM d
), stop AS (SELECT list(word) AS words FROM ({EXTEND_STOPWORDS_SQL}) s WHERE variant = 'community')
SELECT community_id, userid, _id,
       list_filter(regexp_split_to_array(array_to_string(list_filter(parts, lambda x, i: i >= 2 AND i <= keep), ' '),
                                         '[^a-z0-9]+'),
                   lambda t: length(t) >= 4 AND NOT list_contains(stop.words, t)) AS tokens
FROM k, stop
"""

COMMUNITY_VOCABULARIES_SQL = f"""
WITH t AS (SELECT community_id, userid, _id, unnest(tokens) AS term FROM ({_COMMUNITY_DOCS_SQL}) d),
s AS (
  SELECT community_id, term, count(*)::BIGINT AS tf, count(DISTINCT (userid, _id))::BIGINT AS df
  FROM t GROUP BY community_id, term
), r AS (
  SELECT *, row_number() OVER (PARTITION BY community_id ORDER BY tf DESC, term) AS rk FROM s
)
SELECT community_id, (rk - 1)::INT AS term_index, term, tf, df FROM r WHERE rk <= 1000
"""

COMMUNITY_SUMMARY_SQL = f"""
WITH d AS ({_COMMUNITY_DOCS_SQL}),
per AS (
  SELECT community_id, count(DISTINCT userid)::BIGINT AS members_with_status, count(*)::BIGINT AS documents,
         sum(len(tokens))::BIGINT AS tokens
  FROM d GROUP BY community_id
)
SELECT c.community_id, c.size, coalesce(per.members_with_status, 0)::BIGINT AS members_with_status,
       coalesce(per.documents, 0)::BIGINT AS documents, coalesce(per.tokens, 0)::BIGINT AS tokens
FROM ({graph_sql.COMMUNITY_MEMBERS_SQL}) c LEFT JOIN per USING (community_id)
"""
