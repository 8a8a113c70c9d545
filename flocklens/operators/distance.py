"""How far users are from a set of starting accounts in the follow graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.enrich import distinct_follows
from flocklens.sources.tables import stored


def crawl_distance(follows: DataFrame, starts: DataFrame) -> DataFrame:
    """``(userid, hops, nearest_author)`` for each id in ``starts`` and every user from whom follow links lead to one.

    ``hops`` is the fewest links to a start, ``nearest_author`` the smallest start that many links away.
    All starts are searched from at once.  Each round fetches the followers of the users
    found in the last one, as a crawler would, and ends when they are all known.
    """
    links = stored(distinct_follows(follows).where("follower_id <> followee_id"), "distance-links")
    frontier = stored(starts.select("userid").distinct().select("userid", F.lit(0).alias("hops"), F.col("userid").alias("nearest_author")), "distance")
    rounds = [frontier]
    while not frontier.isEmpty():
        reached = links.join(frontier.withColumnRenamed("userid", "followee_id"), "followee_id")
        found = reached.groupBy(F.col("follower_id").alias("userid")).agg((F.max("hops") + 1).alias("hops"), F.min("nearest_author").alias("nearest_author"))
        known = reduce(DataFrame.unionAll, [r.select("userid") for r in rounds])
        frontier = stored(found.join(known, "userid", "left_anti"), "distance")
        rounds.append(frontier)
        if len(rounds) % 20 == 0:
            rounds = [stored(reduce(DataFrame.unionAll, rounds), "distance-known")]
    return reduce(DataFrame.unionAll, rounds)
