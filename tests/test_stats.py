"""Approximate statistics against exact answers computed in DuckDB."""

import math

import pytest

from flocklens.plans import feed as fj
from flocklens.plans import graph as gj
from tests.conftest import duck_for

EXACT_USERS_SQL = """
SELECT count(DISTINCT id) FROM (
  SELECT "user".id AS id FROM statuses
  UNION ALL SELECT unnest(entities.user_mentions).id FROM statuses
  UNION ALL SELECT follower_id FROM follows UNION ALL SELECT followee_id FROM follows
  UNION ALL SELECT userid FROM tweets UNION ALL SELECT userid FROM profiles
  UNION ALL SELECT userid FROM userdata
) WHERE id IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_two_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = duck_for(root).execute(EXACT_USERS_SQL).fetchone()[0]
    est = fj.approx_distinct_users(spark, root).first().users
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck_for(root)
    exact = dict(con.execute(
        "SELECT lower(h.text) AS t, count(*) FROM (SELECT unnest(entities.hashtags) AS h FROM statuses) "
        "WHERE h.text IS NOT NULL GROUP BY t"
    ).fetchall())
    n = sum(exact.values())
    got = {r.hashtag: r.uses_estimate for r in fj.approx_top_hashtags(spark, root).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {t for t in got if exact.get(t, 0) < 0.005 * n}
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_degree_quantiles_within_rank_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    values = sorted(r.followers for r in gj.follower_degrees(spark, root).collect())
    n = len(values)
    for r in gj.approx_follower_degree_quantiles(spark, root).collect():
        target = math.ceil(r.q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert r.followers in {float(v) for v in values[lo - 1:hi]}
