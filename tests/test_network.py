"""Jobs over who follows whom against brute-force versions and exact solutions."""

import random
from fractions import Fraction

import numpy as np
import pytest

from flocklens.operators.audience import closest_audiences
from flocklens.operators.distance import crawl_distance
from flocklens.operators.communities import community_changes
from flocklens.operators.graph import follower_edges
from flocklens.operators.influence import influence
from flocklens.operators.suggestions import whom_to_follow
from flocklens.plans import graph as gj
from flocklens.plans import network as nj
from flocklens.sources.tables import stored, stored_by
from tests.conftest import assert_same_rows, duck_for

FOLLOWS = "follower_id long, followee_id long"


def random_follows(rng, users, links):
    """Links with repeats, self-follows, an account followed by all and one that follows all."""
    rows = [(rng.randrange(users), rng.randrange(users)) for _ in range(links)]
    return rows + rows[: links // 5] + [(u, 0) for u in range(users)] + [(1, u) for u in range(users)]


def exact_influence(rows):
    users = sorted({u for r in rows for u in r})
    at = {u: i for i, u in enumerate(users)}
    n = len(users)
    m = np.zeros((n, n))
    for u, v in set(rows):
        if u != v:
            m[at[v], at[u]] = 1
    out = m.sum(axis=0)
    m[:, out == 0] = 1 / n
    m /= np.where(out == 0, 1, out)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def chain(n):
    """A crowd behind one account, whose influence reaches the end of a long chain last."""
    return [(1000 + u, 0) for u in range(300)] + [(u, u + 1) for u in range(n)] + [(7000, 7000)]


@pytest.mark.parametrize("rows", [random_follows(random.Random(1), 60, 200), chain(40), [(1, 2), (2, 1)], [(5, 5)]])
def test_influence_is_within_a_hundredth_of_the_exact_solution(spark, rows):
    got = {r.userid: r.score for r in influence(spark.createDataFrame(rows, FOLLOWS)).collect()}
    want = exact_influence(rows)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[u] / want[u] - 1) for u in want) < 0.01
    followed = {v for u, v in rows if u != v}
    assert len({got[u] for u in want if u not in followed}) <= 1


def test_influence_takes_few_steps_that_move_only_what_arrives(spark, monkeypatch, capsys):
    """Also where influence circulates in small circles for long, and the links are never shuffled again."""
    rng = random.Random(2)
    rows = [(u, u // 10 * 10 + rng.randrange(10)) for u in range(200) for _ in range(6)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(40)]
    plans = []

    def planned(df, name, key):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored_by(df, name, key)

    monkeypatch.setattr("flocklens.operators.influence.stored_by", planned)
    got = {r.userid: r.score for r in influence(spark.createDataFrame(rows, FOLLOWS)).collect()}
    want = exact_influence(rows)
    assert max(abs(got[u] / want[u] - 1) for u in want) < 0.01
    steps = plans[2:]
    assert 2 < len(steps) < 30 and all(p.count("Exchange") == 1 for p in steps)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("flocklens_")]


def test_influence_of_the_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/follows.parquet").select("follower_id", "followee_id").collect()]
    want = exact_influence(rows)
    got = {r.userid: r.score for r in nj.influential_users(spark, sf001).collect()}
    assert max(abs(got[u] / want[u] - 1) for u in want) < 0.01 and len(got) == len(want)
    assert influence(spark.createDataFrame([], FOLLOWS)).count() == 0


def closest(rows, authors, k):
    fans = {a: {u for u, v in rows if v == a and u != a} for a in authors}
    out = []
    for a in authors:
        found = [(-Fraction(len(fans[a] & fans[b]), len(fans[a] | fans[b])), -len(fans[a] & fans[b]), b) for b in authors if b != a and fans[a] & fans[b]]
        out += [(a, i + 1, b, -c, float(-j)) for i, (j, c, b) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("paired", [1, 3, 500])
def test_closest_audiences(spark, paired):
    """However few authors a user may follow to be counted pair by pair, the result is the same."""
    rng = random.Random(4)
    rows = random_follows(rng, 40, 90) + [(2, v) for v in range(0, 40, 2)] + [(3, v) for v in range(30)] + [(u, v) for u in range(50, 53) for v in range(20, 32)]
    authors = list(range(5, 45))
    given = spark.createDataFrame([(a,) for a in authors + [7]], "userid long")
    got = closest_audiences(spark.createDataFrame(rows, FOLLOWS), given, 4, paired).collect()
    assert sorted(map(tuple, got)) == closest(set(rows), authors, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_overlap_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(nj.follower_overlap_between_authors(spark, root), duck_for(root), nj.FOLLOWER_OVERLAP_SQL)


def hops_by_search(rows, starts):
    found = {a: (0, a) for a in starts}
    frontier, hops = dict(found), 0
    while frontier:
        hops, last = hops + 1, frontier
        frontier = {}
        for u, v in rows:
            if v in last and u not in found:
                frontier[u] = min(frontier.get(u, (hops, last[v][1])), (hops, last[v][1]))
        found |= frontier
    return sorted((u, h, a) for u, (h, a) in found.items())


def test_crawl_distance(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(300), rng.randrange(300)) for _ in range(330)] + [(1000 + i, 1001 + i) for i in range(24)] + [(4, 4)]
    starts = [3, 3, 8, 200, 1024, 5555]
    got = crawl_distance(spark.createDataFrame(rows + rows[:9], FOLLOWS), spark.createDataFrame([(a,) for a in starts], "userid long")).collect()
    assert sorted(map(tuple, got)) == hops_by_search(rows, starts)
    assert crawl_distance(spark.createDataFrame([], FOLLOWS), spark.createDataFrame([], "userid long")).count() == 0


def cores_by_peeling(rows):
    near = {u: set() for r in rows for u in r}
    for u, v in rows:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    core, k = {}, 0
    while near:
        u = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[u]))
        core[u] = k
        for v in near.pop(u):
            near[v].discard(u)
    return core


def test_core_numbers_of_the_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/follows.parquet").select("follower_id", "followee_id").collect()]
    assert {r.userid: r.core for r in nj.core_numbers(spark, sf001).collect()} == cores_by_peeling(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_distance_of_the_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    follows = [tuple(r) for r in spark.read.parquet(f"{root}/follows.parquet").select("follower_id", "followee_id").collect()]
    starts = [r.userid for r in spark.read.parquet(f"{root}/tweets.parquet").select("userid").collect()]
    assert sorted(map(tuple, nj.crawl_distance(spark, root).collect())) == hops_by_search(follows, starts)


def test_suggestions_beat_the_most_followed_accounts(spark, data_root):
    """Of links taken away, the suggestions bring back more than lists of the most-followed accounts do."""
    rows = spark.read.parquet(f"{data_root}/sf0.01/follows.parquet").select("follower_id", "followee_id").collect()
    links = sorted({tuple(r) for r in rows if r[0] != r[1]})
    taken = set(random.Random(1).sample(links, len(links) // 10))
    left = [x for x in links if x not in taken]
    follows, fans = {}, {}
    for u, v in left:
        follows.setdefault(u, set()).add(v)
        fans[v] = fans.get(v, 0) + 1
    popular = sorted(fans, key=lambda v: (-fans[v], v))
    got = {}
    for r in whom_to_follow(spark.createDataFrame(left, FOLLOWS)).orderBy("userid", "rank").collect():
        got.setdefault(r.userid, []).append((r.rank, r.suggested_id, r.score))
    assert got.keys() == follows.keys()
    found = plain = 0
    for u, rows in got.items():
        ids = [v for _, v, _ in rows]
        assert [r for r, _, _ in rows] == list(range(1, 11)) and len(set(ids)) == 10
        assert not follows[u] & set(ids) and u not in ids and fans.keys() >= set(ids)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        found += len({(u, v) for v in ids} & taken)
        plain += len({(u, v) for v in [v for v in popular if v != u and v not in follows[u]][:10]} & taken)
    assert found > 2 * plain


def test_suggestions_are_gathered_in_one_shuffle(spark, monkeypatch, capsys):
    """Links and lists meet, then all goes to its user once: three exchanges in all."""
    plans = {}

    def planned(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return stored(df, name)

    monkeypatch.setattr("flocklens.operators.suggestions.stored", planned)
    whom_to_follow(spark.createDataFrame(random_follows(random.Random(6), 40, 120), FOLLOWS))
    assert plans["suggestions"].count("Exchange") == 3


def test_short_suggestion_lists_take_whoever_is_left(spark):
    """With few accounts about, everyone is suggested all that it neither is nor follows, also who follows nearly all."""
    rows = [(0, v) for v in range(1, 9)] + [(u, (u * 3) % 9) for u in range(9)] + [(20, 9), (20, 20), (21, 21)]
    got = {}
    for r in whom_to_follow(spark.createDataFrame(rows, FOLLOWS), 4).collect():
        got.setdefault(r.userid, set()).add(r.suggested_id)
    links = {(u, v) for u, v in rows if u != v}
    followed = {v for _, v in links}
    assert got.keys() == {u for u, _ in links if followed - {u} - {v for w, v in links if w == u}}
    for u, ids in got.items():
        left = followed - {u} - {v for w, v in links if w == u}
        assert ids <= left and len(ids) == min(4, len(left))


def test_community_changes(spark):
    side = lambda groups: spark.createDataFrame([(min(g), u) for g in groups for u in g], "community_id long, userid long")
    before, after = [{1, 2, 3, 4}, {5, 6}, {7, 8, 9}, {20, 21}], [{1, 2}, {3, 4, 5, 6}, {7, 8, 9}, {30, 31, 32}]
    got = sorted(map(tuple, community_changes(side(before), side(after)).collect()), key=repr)
    want = [(min(b), min(a), len(b), len(a), len(a & b)) for b in before for a in after if a & b] + [(20, None, 2, None, 0), (None, 30, None, 3, 0)]
    assert got == sorted(want, key=repr)


def test_community_changes_of_the_tables(spark, sf001):
    before = {r.community_id: r.size for r in gj.community_members(spark, sf001).collect()}
    rows = nj.community_changes(spark, sf001).collect()
    assert {r.before_id: r.before_size for r in rows if r.before_id is not None} == before
    assert all(sum(r.shared for r in rows if r.before_id == b) <= size for b, size in before.items())
