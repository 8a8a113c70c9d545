"""Follower graph and structural clustering (SCAN).

The graph is made simple and undirected.  With ``N(x)`` the neighbours of
``x`` plus ``x`` itself (closed) or without it (open), each edge scores
``sigma(u, v) = |N(u) & N(v)| / sqrt(|N(u)| * |N(v)|)``.  Edges with
``sigma >= epsilon`` are kept and the communities are the connected
components of what remains, each labelled by its smallest id.

Scale notes:

* Triangles are listed once each by orienting every edge from the lower to
  the higher ``(degree, id)`` end and intersecting the two ends' out-lists.
  A vertex's out-list only holds higher-degree neighbours, so it stays short
  even for accounts followed by a large share of users; no group emits all
  its pairs.
* The threshold test is exact: for ``epsilon = p/q`` an edge is kept when
  ``common^2 * q^2 >= p^2 * size_u * size_v`` in ``decimal(38,0)``.
* Connected components use alternating large-star / small-star rounds
  (Kiveris et al., SoCC 2014), O(log^2 n) rounds.  Every step is written
  to the shared folder, so a lost executor only costs the current step.
* What is aggregated per vertex is written before it is joined, so that
  adaptive execution can split the rows of a hub over many tasks.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions import parse_id_list
from flocklens.sources.tables import stored

DEFAULT_EPSILON = 0.5
MAX_COMPONENT_ROUNDS = 200


# -- graph construction -------------------------------------------------------

def follower_edges(tweets: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: one edge from each listed follower to the author.

    An author's list is the one of its latest tweet (greatest ``_id``) that
    has a list.  Repeated ids give parallel edges; self-follows are dropped.
    """
    latest = (
        tweets.where(F.col("followers").isNotNull())
        .groupBy("userid")
        .agg(F.max_by("followers", "_id").alias("followers"))
    )
    return (
        latest.select(F.col("userid").alias("dst"), F.explode(parse_id_list(F.col("followers"))).alias("src"))
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst", F.lit(1).alias("weight"))
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: edges (parallel ones counted) and distinct vertices, in one pass."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("e")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("e")),
            )
        ).alias("end")
    )
    return ends.agg(
        F.sum("end.e").cast("bigint").alias("num_edges"),
        F.count_distinct("end.id").cast("bigint").alias("num_vertices"),
    )


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(u, v)`` with ``u < v``: each linked pair once, self-links dropped."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .distinct()
    )


def follows_graph(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Simple undirected graph of the follows table and its vertex set.

    Vertices are all ids in either column, so a user who only follows itself
    is a vertex without edges.
    """
    vertices = follows.select(F.explode(F.array("follower_id", "followee_id")).alias("id")).distinct()
    return undirected_edges(follows, "follower_id", "followee_id"), vertices


# -- structural similarity ----------------------------------------------------

def degrees(undirected: DataFrame) -> DataFrame:
    """``(id, deg)`` of a simple undirected graph."""
    return (
        undirected.select(F.explode(F.array("u", "v")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("deg"))
    )


def _join_degrees(undirected: DataFrame, deg: DataFrame) -> DataFrame:
    return (
        undirected.join(deg.select(F.col("id").alias("u"), F.col("deg").alias("deg_u")), "u")
        .join(deg.select(F.col("id").alias("v"), F.col("deg").alias("deg_v")), "v")
    )


def _with_degrees(undirected: DataFrame) -> DataFrame:
    """Edges with both ends' degrees, written once, since every later step reads them two or three times."""
    return stored(_join_degrees(undirected, stored(degrees(undirected), "degrees")), "edges-with-degrees")


def edge_triangles(with_deg: DataFrame) -> DataFrame:
    """``(u, v, triangles)`` for every edge lying in at least one triangle."""
    u_first = (F.col("deg_u") < F.col("deg_v")) | (
        (F.col("deg_u") == F.col("deg_v")) & (F.col("u") < F.col("v"))
    )
    oriented = with_deg.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"),
    )
    out = stored(oriented.groupBy("a").agg(F.collect_list("b").alias("out")), "out-lists")
    out_a = out.select(F.col("a"), F.col("out").alias("out_a"))
    out_b = out.select(F.col("a").alias("b"), F.col("out").alias("out_b"))
    # Each triangle a < b < c (in degree order) is found once, on edge (a, b).
    tri = (
        oriented.join(out_a, "a")
        .join(out_b, "b")
        .select("a", "b", F.explode(F.array_intersect("out_a", "out_b")).alias("c"))
    )

    def pair(x: str, y: str) -> Column:
        return F.struct(F.least(x, y).alias("u"), F.greatest(x, y).alias("v"))

    credits = tri.select(F.explode(F.array(pair("a", "b"), pair("a", "c"), pair("b", "c"))).alias("e"))
    return credits.groupBy(F.col("e.u").alias("u"), F.col("e.v").alias("v")).agg(
        F.count(F.lit(1)).alias("triangles")
    )


def structural_similarity(undirected: DataFrame, closed: bool = True) -> DataFrame:
    """``(u, v, common, size_u, size_v, similarity)`` for every undirected edge.

    Closed neighbourhoods count the vertex itself, so ``common`` is the
    number of triangles on the edge plus two; open ones leave both ends out.
    """
    with_deg = _with_degrees(undirected)
    tri = edge_triangles(with_deg)
    extra = 2 if closed else 0
    own = 1 if closed else 0
    scored = with_deg.join(tri, ["u", "v"], "left").select(
        "u",
        "v",
        (F.coalesce(F.col("triangles"), F.lit(0)) + extra).cast("bigint").alias("common"),
        (F.col("deg_u") + own).cast("bigint").alias("size_u"),
        (F.col("deg_v") + own).cast("bigint").alias("size_v"),
    )
    return scored.withColumn(
        "similarity",
        F.col("common") / F.sqrt(F.col("size_u").cast("double") * F.col("size_v").cast("double")),
    )


def epsilon_fraction(epsilon: float) -> Fraction:
    """``epsilon`` as ``p/q`` in lowest terms (0.5 -> 1/2, 0.1 -> 1/10).

    The exact comparison has room for a ``q`` of up to a million: six decimals,
    or a ``Fraction`` such as 1/3.  Other values are refused, not rounded.
    """
    frac = Fraction(str(epsilon))
    if frac.denominator > 1_000_000:
        raise ValueError(f"epsilon needs at most six decimals, or a Fraction with a denominator of at most a million, got {epsilon}")
    if frac < 0 or frac > 1:
        raise ValueError(f"epsilon must lie in [0, 1], got {epsilon}")
    return frac


def reaches_epsilon(epsilon: float) -> Column:
    """Exact ``common / sqrt(size_u * size_v) >= epsilon`` in integers."""
    frac = epsilon_fraction(epsilon)
    big = "decimal(38,0)"
    lhs = F.col("common").cast(big) * F.col("common").cast(big) * F.lit(frac.denominator**2).cast(big)
    rhs = F.lit(frac.numerator**2).cast(big) * F.col("size_u").cast(big) * F.col("size_v").cast(big)
    return lhs >= rhs


def prune_edges(similarity: DataFrame, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """``(u, v)`` edges whose similarity reaches ``epsilon``, compared exactly."""
    return similarity.where(reaches_epsilon(epsilon)).select("u", "v")


# -- connected components -----------------------------------------------------

def _linked_to_smallest(e: DataFrame, smallest: DataFrame, keys: list[str]) -> DataFrame:
    """Large star: every pointer ``x -> y`` goes on to ``y``'s smallest neighbour, if ``y`` has a smaller one (``further``)."""
    return e.join(smallest.select(*keys, F.col("x").alias("y"), "m"), [*keys, "y"], "left").select(
        *keys, "x", F.coalesce("m", "y").alias("y"), F.col("m").isNotNull().alias("further")
    )


def _small_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Small star: a vertex and its smaller neighbours are linked to the smallest of them."""
    smallest = stored(links.groupBy(*keys, "x").agg(F.min("y").alias("m")), "component-smallest")
    ends = F.array(F.struct(F.col("x").alias("x"), F.col("m").alias("y")), F.struct(F.col("y").alias("x"), F.col("m").alias("y")))
    pairs = links.join(smallest, [*keys, "x"]).select(*keys, F.explode(ends).alias("p"))
    return pairs.select(*keys, "p.x", "p.y").where(F.col("x") != F.col("y")).distinct()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    keys: list[str] | None = None,
    max_rounds: int = MAX_COMPONENT_ROUNDS,
) -> DataFrame:
    """``(*keys, id, component)``: each vertex labelled by its component's smallest id.

    ``vertices`` has ``id`` (and ``keys``); ``edges`` has ``u, v`` (and
    ``keys``) in any orientation.  ``keys`` label independent graphs that are
    solved together in the same rounds, such as one graph per threshold.
    Raises if the rounds do not converge rather than return partial labels.
    """
    keys = list(keys or [])
    e = stored(
        edges.where(F.col("u") != F.col("v"))
        .select(*keys, F.greatest("u", "v").alias("x"), F.least("u", "v").alias("y"))
        .distinct(),
        "component-pointers",
    )
    for _ in range(max_rounds):
        smallest = stored(e.groupBy(*keys, "x").agg(F.min("y").alias("m"), F.count(F.lit(1)).alias("c")), "component-smallest")
        links = stored(_linked_to_smallest(e, smallest, keys), "component-links")
        # Each vertex with one pointer, and none to a vertex that points further: all components are labelled.
        if smallest.where("c > 1").isEmpty() and links.where("further").isEmpty():
            break
        e = stored(_small_star(links, keys), "component-pointers")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    pointers = e.select(*keys, F.col("x").alias("id"), F.col("y").alias("root"))
    return vertices.select(*keys, "id").join(pointers, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce("root", "id").alias("component")
    )


def detect_communities(
    undirected: DataFrame,
    vertices: DataFrame | None = None,
    epsilon: float = DEFAULT_EPSILON,
    closed: bool = True,
) -> DataFrame:
    """``(userid, community_id)``: SCAN communities, singletons included.

    Without ``vertices`` they are the ends of the edges.
    """
    undirected = stored(undirected, "undirected-edges")
    if vertices is None:
        vertices = undirected.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    kept = prune_edges(structural_similarity(undirected, closed), epsilon)
    labels = connected_components(vertices, kept)
    return labels.select(F.col("id").alias("userid"), F.col("component").alias("community_id"))


def communities_by_epsilon(
    undirected: DataFrame, vertices: DataFrame, epsilons: list[float], closed: bool = True
) -> DataFrame:
    """``(epsilon, userid, community_id)`` for several thresholds in one component run.

    The similarity is computed once; each threshold's kept edges form their
    own graph, keyed by ``epsilon``, and all graphs share the same rounds.
    """
    reached = F.array_compact(F.array(*[F.when(reaches_epsilon(e), F.lit(float(e))) for e in epsilons]))
    kept = structural_similarity(undirected, closed).select(F.explode(reached).alias("epsilon"), "u", "v")
    keyed_vertices = F.explode(F.array(*[F.lit(float(e)) for e in epsilons]))
    all_vertices = vertices.select(keyed_vertices.alias("epsilon"), "id")
    labels = connected_components(all_vertices, kept, keys=["epsilon"])
    return labels.select("epsilon", F.col("id").alias("userid"), F.col("component").alias("community_id"))


# -- approximate similarity ---------------------------------------------------

def _unit_hash(c: Column) -> Column:
    """A hash of ``c`` spread uniformly over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(c), 11).cast("double") / float(2**53)


def approx_structural_similarity(undirected: DataFrame, sample_size: int = 1024) -> DataFrame:
    """``(u, v, similarity_estimate)`` with per-edge work bounded by ``sample_size``.

    Each vertex keeps the neighbours whose hash falls below
    ``p_x = min(1, sample_size / deg_x)`` (a consistent sample).  For an edge
    the shared neighbours other than its ends are counted in both samples
    below ``p = min(p_u, p_v)`` and scaled by ``1/p``; the two ends always
    belong to both closed neighbourhoods.  Vertices with at most
    ``sample_size`` neighbours keep them all, so low-degree edges are exact.
    """
    deg = degrees(undirected)
    rate = deg.select("id", "deg", F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("deg")).alias("p"))
    adj = undirected.select(
        F.explode(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("w")),
                          F.struct(F.col("v").alias("id"), F.col("u").alias("w")))).alias("e")
    ).select("e.id", "e.w")
    sampled = (
        adj.join(rate, "id")
        .withColumn("h", _unit_hash(F.col("w")))
        .where(F.col("h") < F.col("p"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("h", "w")).alias("s"))
    )
    su = rate.select(F.col("id").alias("u"), F.col("deg").alias("deg_u"), F.col("p").alias("p_u"))
    sv = rate.select(F.col("id").alias("v"), F.col("deg").alias("deg_v"), F.col("p").alias("p_v"))
    edges = (
        undirected.join(su, "u").join(sv, "v")
        .join(sampled.select(F.col("id").alias("u"), F.col("s").alias("s_u")), "u", "left")
        .join(sampled.select(F.col("id").alias("v"), F.col("s").alias("s_v")), "v", "left")
        .withColumn("p", F.least("p_u", "p_v"))
    )

    def below(s: str) -> Column:
        return F.transform(
            F.filter(F.coalesce(F.col(s), F.array()),
                     lambda x: (x["h"] < F.col("p")) & (x["w"] != F.col("u")) & (x["w"] != F.col("v"))),
            lambda x: x["w"],
        )

    shared = F.size(F.array_intersect(below("s_u"), below("s_v")))
    common = F.lit(2.0) + shared / F.col("p")
    size = F.sqrt((F.col("deg_u") + 1).cast("double") * (F.col("deg_v") + 1).cast("double"))
    return edges.select("u", "v", F.least(F.lit(1.0), common / size).alias("similarity_estimate"))
