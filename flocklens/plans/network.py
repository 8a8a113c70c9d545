"""Jobs over who follows whom: influence, shared audiences, circles, reach and suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators import audience, communities, cores, distance, graph, suggestions
from flocklens.operators import influence as infl
from flocklens.operators.enrich import clean_tweets, enrich_followers
from flocklens.sources.collections import tweets_storage_form
from flocklens.sources.tables import read_table, stored


def influential_users(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every user in follows: a follower counts for more the more influential it is (PageRank)."""
    return infl.influence(read_table(spark, root, "follows"))


def follower_overlap_between_authors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every author of a stored tweet, the k other authors whose follower sets overlap most."""
    return audience.closest_audiences(read_table(spark, root, "follows"), read_table(spark, root, "tweets").select("userid"), k)


def crawl_distance(spark: SparkSession, root: str) -> DataFrame:
    """How many rounds of fetching followers each user is away from the stored authors, and the nearest of them."""
    return distance.crawl_distance(read_table(spark, root, "follows"), read_table(spark, root, "tweets").select("userid"))


def core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """How firmly each user is tied into a circle of mutual links, of either direction."""
    return cores.core_numbers(read_table(spark, root, "follows"))


def whom_to_follow(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every user who follows somebody, k more accounts that it may want to follow."""
    return suggestions.whom_to_follow(read_table(spark, root, "follows"), k)


def community_changes(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Whether the follower communities hold once missing follower lists are filled."""
    tweets = read_table(spark, root, "tweets")
    # The graph takes each author's latest list; once all are filled, that is the one of the latest tweet that stays.
    clean = clean_tweets(tweets)
    latest = stored(clean.groupBy("userid").agg(F.max("_id").alias("_id")), "tweets-latest")
    newest = clean.join(latest, ["userid", "_id"], "left_semi").select(*tweets.columns)
    filled = stored(tweets_storage_form(enrich_followers(newest, read_table(spark, root, "follows"))), "tweets-enriched")

    def members(of: DataFrame, name: str) -> DataFrame:
        labels = graph.detect_communities(graph.undirected_edges(graph.follower_edges(of)), epsilon=epsilon)
        return stored(communities.community_membership(stored(labels, f"labels-{name}")), f"members-{name}")

    return communities.community_changes(members(tweets, "before"), members(filled, "after"))


FOLLOWER_OVERLAP_SQL = """
WITH links AS (
  SELECT DISTINCT follower_id AS u, followee_id AS a FROM follows
  WHERE follower_id <> followee_id AND followee_id IN (SELECT userid FROM tweets)
), sizes AS (
  SELECT a, count(*) AS n FROM links GROUP BY a
), pairs AS (
  SELECT x.a AS a, y.a AS b, count(*) AS common FROM links x JOIN links y USING (u) WHERE x.a <> y.a GROUP BY ALL
), scored AS (
  SELECT a, b, common, common / (sa.n + sb.n - common)::DOUBLE AS jaccard
  FROM pairs JOIN sizes sa USING (a) JOIN sizes sb ON sb.a = b
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, common DESC, b) AS rank FROM scored
)
SELECT a AS userid, rank::INT AS rank, b AS other_userid, common::BIGINT AS common, jaccard FROM ranked WHERE rank <= 10
"""
