"""Follower-graph communities against a union-find brute force, and hand-worked graphs."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from flocklens.operators import communities as comm
from flocklens.operators import graph
from flocklens.plans import graph as gj
from flocklens.sources.tables import stored
from tests.conftest import duck_for, spark_rows


def union_find_labels(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def scan_labels(pairs, vertices, epsilon, closed=True):
    """Brute-force SCAN: exact similarity from neighbour sets, then union-find."""
    nbr = defaultdict(set)
    for u, v in pairs:
        if u != v:
            nbr[u].add(v)
            nbr[v].add(u)
    eps = Fraction(epsilon).limit_denominator(1_000_000)
    kept = []
    for u, v in {(min(a, b), max(a, b)) for a, b in pairs if a != b}:
        nu = nbr[u] | ({u} if closed else set())
        nv = nbr[v] | ({v} if closed else set())
        c = len(nu & nv)
        if Fraction(c * c) >= eps * eps * len(nu) * len(nv):
            kept.append((u, v))
    return union_find_labels(vertices, kept)


def tweet_graph(root):
    con = duck_for(root)
    edges = con.execute(gj.FOLLOWER_EDGES_SQL).fetchall()
    pairs = [(s, d) for s, d, _ in edges]
    vertices = {x for p in pairs for x in p}
    return pairs, vertices


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("closed", [True, False])
def test_detect_communities_brute_force(spark, data_root, folder, closed):
    root = f"{data_root}/{folder}"
    pairs, vertices = tweet_graph(root)
    want = scan_labels(pairs, vertices, 0.5, closed)
    job = gj.detect_communities if closed else gj.detect_communities_open
    got = {r.userid: r.community_id for r in job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_community_members_and_histogram(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    pairs, vertices = tweet_graph(root)
    labels = scan_labels(pairs, vertices, 0.5)
    groups = defaultdict(list)
    for v, c in labels.items():
        groups[c].append(v)
    want = sorted((c, len(m), tuple(sorted(m))) for c, m in groups.items() if len(m) >= 2)
    got = sorted((r.community_id, r.size, tuple(r.members)) for r in gj.community_members(spark, root).collect())
    assert got == want
    hist = Counter(len(m) for m in groups.values())
    got_hist = {r.size: r.communities for r in gj.community_size_histogram(spark, root).collect()}
    assert got_hist == dict(hist)


def test_epsilon_sweep_brute_force_and_law(spark, sf001):
    pairs, vertices = tweet_graph(sf001)
    rows = {r.epsilon: r for r in gj.epsilon_sweep(spark, sf001).collect()}
    assert sorted(rows) == [round(0.1 * i, 1) for i in range(1, 10)]
    previous = 0
    for eps in sorted(rows):
        sizes = Counter(scan_labels(pairs, vertices, eps).values())
        r = rows[eps]
        assert r.communities == sum(1 for s in sizes.values() if s >= 2)
        assert r.singletons == sum(1 for s in sizes.values() if s == 1)
        assert r.largest == max(sizes.values())
        assert r.communities + r.singletons >= previous
        previous = r.communities + r.singletons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follows_communities_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    pairs = duck_for(root).execute("SELECT follower_id, followee_id FROM follows").fetchall()
    vertices = {x for p in pairs for x in p}
    want = scan_labels(pairs, vertices, 0.5)
    got = {r.userid: r.community_id for r in gj.follows_communities(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_communities_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck_for(root)
    authors = {r[0] for r in con.execute(
        """SELECT DISTINCT "user".id FROM statuses
           WHERE lang = 'en' AND "user".followers_count > 3 AND "user".protected = false
             AND contains(text, '#') AND len(entities.hashtags) > 0""").fetchall()}
    follows = con.execute("SELECT DISTINCT follower_id, followee_id FROM follows").fetchall()
    pairs = [(a, b) for a, b in follows if b in authors and a != b]
    vertices = {x for p in pairs for x in p}
    labels = scan_labels(pairs, vertices, 0.5)
    groups = defaultdict(list)
    for v, c in labels.items():
        groups[c].append(v)
    want = sorted((c, len(m), tuple(sorted(m))) for c, m in groups.items() if len(m) >= 2)
    got = sorted((r.community_id, r.size, tuple(r.members)) for r in gj.follower_communities(spark, root).collect())
    assert got == want


def _labels(spark, pairs, epsilon, closed=True):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    und = graph.undirected_edges(edges)
    return {r.userid: r.community_id for r in
            graph.detect_communities(und, graph.graph_vertices(edges), epsilon, closed).collect()}


def test_two_triangles_and_a_bridge(spark):
    pairs = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (3, 4)]
    sim = graph.structural_similarity(graph.undirected_edges(spark.createDataFrame(pairs, "src long, dst long")))
    by_edge = {(r.u, r.v): r.similarity for r in sim.collect()}
    assert by_edge[(1, 2)] == pytest.approx(1.0)
    assert by_edge[(1, 3)] == pytest.approx(3 / math.sqrt(12))
    assert by_edge[(3, 4)] == pytest.approx(0.5)
    assert set(_labels(spark, pairs, 0.5).values()) == {1}
    assert _labels(spark, pairs, 0.6) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}


def test_stars_survive_up_to_seven_leaves(spark):
    seven = [(100 + i, 1) for i in range(7)]
    assert set(_labels(spark, seven, 0.5).values()) == {1}
    eight = [(100 + i, 1) for i in range(8)]
    labels = _labels(spark, eight, 0.5)
    assert len(labels) == 9 and all(k == v for k, v in labels.items())


def test_open_neighbourhoods_dissolve_stars(spark):
    labels = _labels(spark, [(100 + i, 1) for i in range(3)], 0.5, closed=False)
    assert all(k == v for k, v in labels.items())


def test_edges_on_the_threshold_stay(spark):
    # A path a-b-c: sigma(a, b) = 2 / sqrt(2 * 3) < 1; with epsilon equal to it exactly the edge stays.
    pairs = [(1, 2), (2, 3)]
    sim = graph.structural_similarity(graph.undirected_edges(spark.createDataFrame(pairs, "src long, dst long")))
    s = {(r.u, r.v): (r.common, r.size_u, r.size_v) for r in sim.collect()}
    assert s[(1, 2)] == (2, 2, 3)
    kept = graph.prune_edges(sim, 0.5)
    # 2 / sqrt(6) = 0.816 >= 0.5 keeps both; an exact-on-threshold case: common 2, sizes 2 and 8 -> 0.5
    assert kept.count() == 2
    star = [(10 + i, 1) for i in range(7)]
    sim = graph.structural_similarity(graph.undirected_edges(spark.createDataFrame(star, "src long, dst long")))
    assert all(r.common * r.common * 4 == r.size_u * r.size_v for r in sim.collect())
    assert graph.prune_edges(sim, 0.5).count() == 7


def test_long_path_is_one_component(spark):
    n = 1000
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "u long, v long")
    vertices = spark.range(n).select("id")
    labels = graph.connected_components(vertices, edges, max_rounds=40)
    assert labels.select("component").distinct().collect()[0].component == 0
    assert labels.count() == n


def test_components_ignore_direction_repeats_and_partitioning(spark):
    pairs = [(5, 1), (1, 5), (5, 1), (2, 3), (3, 2), (7, 7), (9, 8)]
    vertices = spark.createDataFrame([(x,) for x in {1, 2, 3, 5, 7, 8, 9}], "id long")
    for parts in (1, 3, 7):
        edges = spark.createDataFrame(pairs, "u long, v long").repartition(parts)
        got = {r.id: r.component for r in graph.connected_components(vertices, edges).collect()}
        assert got == {1: 1, 5: 1, 2: 2, 3: 2, 7: 7, 8: 8, 9: 8}


def test_approx_similarity_is_close(spark, sf001):
    exact = {(r.u, r.v): r.similarity for r in gj.structural_similarity(spark, sf001).collect()}
    approx = {(r.u, r.v): r.similarity_estimate for r in gj.approx_structural_similarity(spark, sf001).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for e, s in exact.items() if abs(approx[e] - s) <= 0.05)
    assert close >= 0.95 * len(exact)
    assert all(0.0 <= s <= 1.0 for s in approx.values())


def test_approx_similarity_on_a_sampled_hub(spark):
    # A hub with 3,000 leaves and dense groups around it: the hub's list is sampled.
    pairs = [(1, 10_000 + i) for i in range(3000)]
    pairs += [(10_000 + i, 10_000 + i + 1) for i in range(0, 3000, 2)]
    und = graph.undirected_edges(spark.createDataFrame(pairs, "src long, dst long"))
    exact = {(r.u, r.v): r.similarity for r in graph.structural_similarity(und).collect()}
    approx = {(r.u, r.v): r.similarity_estimate for r in graph.approx_structural_similarity(und).collect()}
    close = sum(1 for e, s in exact.items() if abs(approx[e] - s) <= 0.05)
    assert close >= 0.95 * len(exact)


def test_graph_stats_counts_parallel_edges(spark):
    edges = spark.createDataFrame([(2, 1, 1), (2, 1, 1), (3, 1, 1)], "src long, dst long, weight int")
    r = graph.graph_stats(edges).first()
    assert (r.num_edges, r.num_vertices) == (3, 3)


def test_follower_edges_use_latest_list(spark):
    # Made-up stored tweets: author 1 has two rows with lists, the later one wins.
    tweets = spark.createDataFrame(
        [("a1", 1, "2 1 2"), ("a0", 1, "9"), ("b", 4, None), ("c", 5, ""), ("d", 6, "6")],
        "_id string, userid long, followers string",
    )
    got = sorted(spark_rows(graph.follower_edges(tweets)))
    assert got == [(2, 1, 1), (2, 1, 1)]


def test_sizes_of_communities(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "userid long, community_id long")
    assert sorted(spark_rows(comm.size_histogram(labels))) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_community_activity_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    labels = {r.userid: r.community_id for r in gj.detect_communities(spark, root).collect()}
    sizes = Counter(labels.values())
    rows = duck_for(root).execute('SELECT "user".id, CAST(created_at AS DATE) FROM statuses').fetchall()
    posts, authors = Counter(), defaultdict(set)
    for u, day in rows:
        c = labels.get(u)
        if c is not None and sizes[c] >= 2:
            posts[(c, day)] += 1
            authors[(c, day)].add(u)
    want = sorted((c, d, n, len(authors[(c, d)])) for (c, d), n in posts.items())
    got = sorted((r.community_id, r.day, r.posts, r.authors) for r in gj.community_activity_timeline(spark, root).collect())
    assert got == want
