"""Jobs over the follower graph: edges, similarity, communities and degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators import communities as comm
from flocklens.operators import graph, relations, stats
from flocklens.operators.enrich import distinct_follows
from flocklens.operators.ingest import filter_and_project
from flocklens.sources.tables import read_table, stored

SWEEP_EPSILONS = [round(0.1 * i, 1) for i in range(1, 10)]


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.follower_edges(read_table(spark, root, "tweets"))


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    edges = _edges(spark, root)
    return graph.undirected_edges(edges), graph.graph_vertices(edges)


def community_labels(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON, closed: bool = True) -> DataFrame:
    """``(userid, community_id)`` of the tweets' follower graph."""
    return graph.detect_communities(graph.undirected_edges(_edges(spark, root)), epsilon=epsilon, closed=closed)


def follower_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed follower graph of the tweets collection: follower to author, weight one."""
    return _edges(spark, root)


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every id at either end of a follower edge."""
    return graph.graph_vertices(_edges(spark, root))


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Edges (parallel ones counted) and vertices of the follower graph before pruning."""
    return graph.graph_stats(_edges(spark, root))


def undirected_edges(spark: SparkSession, root: str) -> DataFrame:
    """Simple undirected follower graph: each linked pair once."""
    return graph.undirected_edges(_edges(spark, root))


def structural_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Closed-neighbourhood structural similarity of every follower-graph edge."""
    return graph.structural_similarity(undirected_edges(spark, root))


def prune_edges(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Follower-graph edges whose similarity reaches epsilon, compared exactly."""
    return graph.prune_edges(structural_similarity(spark, root), epsilon)


def detect_communities(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """SCAN communities of the follower graph (closed neighbourhoods), one label per vertex."""
    return community_labels(spark, root, epsilon, closed=True)


def detect_communities_open(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """SCAN communities with open neighbourhoods; edges in no triangle never survive."""
    return community_labels(spark, root, epsilon, closed=False)


def community_members(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Communities of two or more members with sorted member lists and sizes."""
    return comm.community_members(community_labels(spark, root, epsilon))


def community_size_histogram(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """How many communities have each size, singletons included."""
    return comm.size_histogram(community_labels(spark, root, epsilon))


def epsilon_sweep(spark: SparkSession, root: str, epsilons: list[float] | None = None) -> DataFrame:
    """Community counts and largest size at each threshold, all solved in one component run."""
    undirected, vertices = _graph(spark, root)
    labels = graph.communities_by_epsilon(undirected, vertices, epsilons or SWEEP_EPSILONS)
    return comm.sweep_summary(labels)


def follows_communities(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """SCAN communities over the whole follows graph, one label per id in follows."""
    undirected, vertices = graph.follows_graph(read_table(spark, root, "follows"))
    return graph.detect_communities(undirected, vertices, epsilon, closed=True)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of the follows graph, ignoring direction."""
    undirected, vertices = graph.follows_graph(read_table(spark, root, "follows"))
    labels = graph.connected_components(vertices, undirected)
    return labels.select(F.col("id").alias("userid"), "component")


def follower_communities(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Communities formed by the followers of public English hashtag authors.

    Authors come from the archive ingest of the landed statuses (rows with a
    non-empty hashtag list); each author's followers come from ``follows``.
    """
    tweets = filter_and_project(read_table(spark, root, "statuses"))
    authors = tweets.where(F.size("hashtags") > 0).select(F.col("userid").alias("followee_id")).distinct()
    authors = stored(authors, "authors")
    links = distinct_follows(read_table(spark, root, "follows")).join(authors, "followee_id", "left_semi")
    edges = links.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    labels = graph.detect_communities(graph.undirected_edges(edges), epsilon=epsilon)
    return comm.community_members(labels)


def community_activity_timeline(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Posts and active authors per follower community and day, from landed statuses."""
    return comm.community_activity(community_labels(spark, root, epsilon), read_table(spark, root, "statuses"))


def mention_graph(spark: SparkSession, root: str) -> DataFrame:
    """Weighted, directed graph of who mentions whom in the stored tweets."""
    return relations.mention_graph(read_table(spark, root, "tweets"))


def _stored_membership(spark: SparkSession, root: str, epsilon: float) -> DataFrame:
    return stored(comm.community_membership(stored(community_labels(spark, root, epsilon), "labels")), "membership")


def community_cohesion(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Links inside each follower community against links leaving it."""
    membership = _stored_membership(spark, root, epsilon)
    return relations.community_cohesion(comm.community_sizes(membership), membership, undirected_edges(spark, root))


def community_mention_flows(spark: SparkSession, root: str, epsilon: float = graph.DEFAULT_EPSILON) -> DataFrame:
    """Mentions within and between follower communities."""
    return relations.community_mention_flows(_stored_membership(spark, root, epsilon), mention_graph(spark, root))


def follower_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct followers and followings of every id in follows, self-follows ignored."""
    return stats.follower_degrees(read_table(spark, root, "follows"))


def top_followed_authors(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most-followed users, ties by smaller id."""
    return stats.top_followed(follower_degrees(spark, root), k)


def approx_structural_similarity(spark: SparkSession, root: str, sample_size: int = 1024) -> DataFrame:
    """Structural similarity from consistent neighbourhood samples; exact for low degrees."""
    return graph.approx_structural_similarity(undirected_edges(spark, root), sample_size)


def approx_follower_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of per-user follower counts."""
    return stats.degree_quantiles(follower_degrees(spark, root))


FOLLOWER_EDGES_SQL = """
WITH latest AS (
  SELECT userid, arg_max(followers, _id) AS followers
  FROM tweets WHERE followers IS NOT NULL GROUP BY userid
), pieces AS (
  SELECT userid, unnest(string_split(followers, ' ')) AS p FROM latest
)
SELECT TRY_CAST(p AS BIGINT) AS src, userid AS dst, 1 AS weight
FROM pieces
WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL
  AND TRY_CAST(p AS BIGINT) <> userid
"""

GRAPH_STATS_SQL = f"""
WITH e AS ({FOLLOWER_EDGES_SQL})
SELECT (SELECT count(*) FROM e)::BIGINT AS num_edges,
       (SELECT count(*) FROM (SELECT src AS id FROM e UNION SELECT dst FROM e))::BIGINT AS num_vertices
"""

UNDIRECTED_EDGES_SQL = f"""
WITH e AS ({FOLLOWER_EDGES_SQL})
SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM e
"""

STRUCTURAL_SIMILARITY_SQL = f"""
WITH ue AS ({UNDIRECTED_EDGES_SQL}),
adj AS (SELECT u AS a, v AS b FROM ue UNION ALL SELECT v, u FROM ue),
deg AS (SELECT a AS id, count(*) AS d FROM adj GROUP BY a),
tri AS (
  SELECT ue.u, ue.v, count(*) AS t
  FROM ue JOIN adj x ON x.a = ue.u JOIN adj y ON y.a = ue.v AND y.b = x.b
  GROUP BY ue.u, ue.v
)
SELECT ue.u, ue.v, (coalesce(tri.t, 0) + 2)::BIGINT AS common,
       (du.d + 1)::BIGINT AS size_u, (dv.d + 1)::BIGINT AS size_v,
       (coalesce(tri.t, 0) + 2) / sqrt((du.d + 1) * (dv.d + 1)) AS similarity
FROM ue JOIN deg du ON du.id = ue.u JOIN deg dv ON dv.id = ue.v
LEFT JOIN tri ON tri.u = ue.u AND tri.v = ue.v
"""

PRUNE_EDGES_SQL = f"""
WITH s AS ({STRUCTURAL_SIMILARITY_SQL})
SELECT u, v FROM s
WHERE CAST(common AS HUGEINT) * common * 4 >= CAST(size_u AS HUGEINT) * size_v
"""

FOLLOWER_DEGREES_SQL = """
WITH l AS (SELECT DISTINCT follower_id, followee_id FROM follows),
ids AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows)
SELECT ids.id AS userid,
       (SELECT count(*) FROM l WHERE l.followee_id = ids.id AND l.follower_id <> ids.id)::BIGINT AS followers,
       (SELECT count(*) FROM l WHERE l.follower_id = ids.id AND l.followee_id <> ids.id)::BIGINT AS following
FROM ids
"""

TOP_FOLLOWED_AUTHORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY followers DESC, userid))::INT AS rank, userid, followers
FROM ({FOLLOWER_DEGREES_SQL}) d
ORDER BY followers DESC, userid LIMIT 100
"""

# Components by recursive reachability over both directions of every link.
CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE adj AS (
  SELECT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id
  UNION SELECT followee_id, follower_id FROM follows WHERE follower_id <> followee_id
), ids AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows),
reach(id, r) AS (
  SELECT id, id FROM ids
  UNION
  SELECT reach.id, adj.b FROM reach JOIN adj ON adj.a = reach.r
)
SELECT id AS userid, min(r) AS component FROM reach GROUP BY id
"""


def _similarity_sql(undirected_sql: str, closed: bool = True) -> str:
    """Structural similarity of every edge of the undirected graph ``undirected_sql``."""
    extra, own = (2, 1) if closed else (0, 0)
    return f"""
WITH ue AS ({undirected_sql}),
adj AS (SELECT u AS a, v AS b FROM ue UNION ALL SELECT v, u FROM ue),
deg AS (SELECT a AS id, count(*) AS d FROM adj GROUP BY a),
tri AS (
  SELECT ue.u, ue.v, count(*) AS t
  FROM ue JOIN adj x ON x.a = ue.u JOIN adj y ON y.a = ue.v AND y.b = x.b
  GROUP BY ue.u, ue.v
)
SELECT ue.u, ue.v, (coalesce(tri.t, 0) + {extra})::BIGINT AS common,
       (du.d + {own})::BIGINT AS size_u, (dv.d + {own})::BIGINT AS size_v
FROM ue JOIN deg du ON du.id = ue.u JOIN deg dv ON dv.id = ue.v
LEFT JOIN tri ON tri.u = ue.u AND tri.v = ue.v
"""


def _communities_sql(undirected_sql: str, vertices_sql: str, closed: bool = True) -> str:
    """SCAN labels at epsilon 1/2: kept edges, then components by recursive reachability."""
    return f"""
WITH RECURSIVE s AS ({_similarity_sql(undirected_sql, closed)}),
kept AS (SELECT u, v FROM s WHERE CAST(common AS HUGEINT) * common * 4 >= CAST(size_u AS HUGEINT) * size_v),
adj AS (SELECT u AS a, v AS b FROM kept UNION SELECT v, u FROM kept),
verts AS ({vertices_sql}),
reach(id, r) AS (
  SELECT id, id FROM verts
  UNION
  SELECT reach.id, adj.b FROM reach JOIN adj ON adj.a = reach.r
)
SELECT id AS userid, min(r) AS community_id FROM reach GROUP BY id
"""


GRAPH_VERTICES_SQL = f"""
WITH e AS ({FOLLOWER_EDGES_SQL}) SELECT src AS id FROM e UNION SELECT dst FROM e
"""

DETECT_COMMUNITIES_SQL = _communities_sql(UNDIRECTED_EDGES_SQL, GRAPH_VERTICES_SQL)

DETECT_COMMUNITIES_OPEN_SQL = _communities_sql(UNDIRECTED_EDGES_SQL, GRAPH_VERTICES_SQL, closed=False)


def _members_sql(labels_sql: str) -> str:
    return f"""
SELECT community_id, count(*)::INT AS size, list_sort(list(userid)) AS members
FROM ({labels_sql}) l GROUP BY community_id HAVING count(*) >= 2
"""


COMMUNITY_MEMBERS_SQL = _members_sql(DETECT_COMMUNITIES_SQL)

COMMUNITY_SIZE_HISTOGRAM_SQL = f"""
SELECT size::INT AS size, count(*)::BIGINT AS communities
FROM (SELECT community_id, count(*) AS size FROM ({DETECT_COMMUNITIES_SQL}) l GROUP BY community_id) c
GROUP BY size
"""

FOLLOWS_COMMUNITIES_SQL = _communities_sql(
    "SELECT DISTINCT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v "
    "FROM follows WHERE follower_id <> followee_id",
    "SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows",
)

_AUTHOR_LINKS_SQL = """
SELECT DISTINCT f.follower_id AS src, f.followee_id AS dst
FROM follows f
WHERE f.follower_id <> f.followee_id AND f.followee_id IN (
  SELECT "user".id FROM statuses
  WHERE lang = 'en' AND "user".followers_count > 3 AND "user".protected = false
    AND contains(text, '#') AND len(entities.hashtags) > 0
)
"""

FOLLOWER_COMMUNITIES_SQL = _members_sql(
    _communities_sql(
        f"SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM ({_AUTHOR_LINKS_SQL}) l",
        f"SELECT src AS id FROM ({_AUTHOR_LINKS_SQL}) l UNION SELECT dst FROM ({_AUTHOR_LINKS_SQL}) l",
    )
)

COMMUNITY_ACTIVITY_TIMELINE_SQL = f"""
WITH labels AS ({DETECT_COMMUNITIES_SQL}),
big AS (SELECT community_id FROM labels GROUP BY community_id HAVING count(*) >= 2),
m AS (SELECT userid, community_id FROM labels WHERE community_id IN (SELECT community_id FROM big)),
p AS (SELECT "user".id AS userid, CAST(created_at AS DATE) AS day, count(*) AS n FROM statuses GROUP BY 1, 2)
SELECT m.community_id, p.day, sum(p.n)::BIGINT AS posts, count(*)::BIGINT AS authors
FROM p JOIN m USING (userid) GROUP BY 1, 2
"""

MENTION_GRAPH_SQL = """
WITH t AS (SELECT row_number() OVER () AS r, userid, unnest(string_split(mentionids, ' ')) AS p FROM tweets)
SELECT userid AS src, TRY_CAST(p AS BIGINT) AS dst, count(*)::BIGINT AS mentions, count(DISTINCT r)::BIGINT AS tweets
FROM t WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) <> userid
GROUP BY ALL
"""

_MEMBERSHIP_SQL = f"SELECT community_id, size, unnest(members) AS userid FROM ({COMMUNITY_MEMBERS_SQL}) c"

COMMUNITY_COHESION_SQL = f"""
WITH m AS ({_MEMBERSHIP_SQL}),
ends AS (
  SELECT a.community_id AS a, b.community_id AS b
  FROM ({UNDIRECTED_EDGES_SQL}) e LEFT JOIN m a ON a.userid = e.u LEFT JOIN m b ON b.userid = e.v
),
c AS (
  SELECT s.community_id, s.size, count(*) FILTER (a = b) AS inner_links, count(*) FILTER (a IS DISTINCT FROM b) AS outer_links
  FROM (SELECT DISTINCT community_id, size FROM m) s JOIN ends ON ends.a = s.community_id OR ends.b = s.community_id
  GROUP BY ALL
)
SELECT *, inner_links / (size * (size - 1) / 2) AS density, outer_links / (2 * inner_links + outer_links) AS outer_share FROM c
"""

COMMUNITY_MENTION_FLOWS_SQL = f"""
WITH m AS ({_MEMBERSHIP_SQL})
SELECT a.community_id AS from_community, b.community_id AS to_community, sum(g.mentions)::BIGINT AS mentions,
       count(DISTINCT g.src)::BIGINT AS authors, count(DISTINCT g.dst)::BIGINT AS mentioned
FROM ({MENTION_GRAPH_SQL}) g JOIN m a ON a.userid = g.src JOIN m b ON b.userid = g.dst GROUP BY ALL
"""
