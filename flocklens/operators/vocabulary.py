"""Topic corpus, tokens, vocabularies and term-count vectors.

Everything is in long form, ``(document, term, count)``, so the work is
spread by Spark's shuffles; a vocabulary is a small table ordered by total
count (ties by term), which makes it independent of partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions import normalize_status, remove_stopwords, strip_header, tokenize
from flocklens.operators.communities import top_per_group

GLOBAL_VOCAB_SIZE = 10_000
GLOBAL_MIN_DF = 5
COMMUNITY_VOCAB_SIZE = 1_000
COMMUNITY_MIN_DF = 1


def status_corpus(userdata: DataFrame) -> DataFrame:
    """``(doc_id, userid, corpus)``: one lower-cased, header-stripped document per userdata row."""
    return userdata.select(
        F.col("_id").alias("doc_id"), "userid", strip_header(normalize_status(F.col("status"))).alias("corpus")
    )


def status_tokens(userdata: DataFrame, stopwords: list[str]) -> DataFrame:
    """``(doc_id, userid, tokens)`` of the status corpus, stop words removed."""
    return status_corpus(userdata).select(
        "doc_id", "userid", remove_stopwords(tokenize(F.col("corpus")), stopwords).alias("tokens")
    )


def term_counts(tokens: DataFrame, doc_cols: list[str]) -> DataFrame:
    """``(*doc_cols, term, count)``: occurrences of each term in each document."""
    return (
        tokens.select(*doc_cols, F.explode("tokens").alias("term"))
        .groupBy(*doc_cols, "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def _term_stats(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.groupBy(*group, "term").agg(
        F.sum("count").cast("bigint").alias("tf"), F.count(F.lit(1)).cast("bigint").alias("df")
    )


def build_vocabulary(counts: DataFrame, size: int = GLOBAL_VOCAB_SIZE, min_df: int = GLOBAL_MIN_DF) -> DataFrame:
    """``(term_index, term, tf, df)``: the ``size`` most frequent terms with ``df >= min_df``.

    ``orderBy().limit()`` runs as a per-task top-k merged once, so only
    ``size`` rows per task travel; numbering them is a window over at most
    ``size`` rows.
    """
    top = _term_stats(counts, []).where(F.col("df") >= min_df).orderBy(F.desc("tf"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("tf"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "tf", "df")


def group_vocabularies(
    counts: DataFrame, group: list[str], size: int = COMMUNITY_VOCAB_SIZE, min_df: int = COMMUNITY_MIN_DF
) -> DataFrame:
    """``(*group, term_index, term, tf, df)``: a separate vocabulary per group."""
    stats = _term_stats(counts, group).where(F.col("df") >= min_df)
    ranked = top_per_group(stats, group, [F.desc("tf"), F.asc("term")], size, rank_col="_rank")
    return ranked.select(*group, (F.col("_rank") - 1).cast("int").alias("term_index"), "term", "tf", "df")


def count_vectors(counts: DataFrame, vocabulary: DataFrame, doc_cols: list[str], group: list[str] | None = None) -> DataFrame:
    """``(*doc_cols, term_index, count)``: counts of vocabulary terms only.

    A global vocabulary has at most ``size`` rows, so it is broadcast; group
    vocabularies grow with the number of groups and are joined by shuffle.
    """
    group = list(group or [])
    vocab = vocabulary.select(*group, "term", "term_index")
    if not group:
        vocab = F.broadcast(vocab)
    return counts.join(vocab, [*group, "term"]).select(*doc_cols, "term_index", "count")
