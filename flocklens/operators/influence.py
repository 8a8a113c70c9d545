"""Influence in the follow graph: PageRank with a guaranteed accuracy."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flocklens.operators.enrich import distinct_follows
from flocklens.sources.tables import stored, stored_by

DAMPING = 0.85
ACCURACY = 0.01
MAX_STEPS = 500
# Estimates that each step combines.
KEPT = 3


def influence(follows: DataFrame, damping: float = DAMPING, accuracy: float = ACCURACY) -> DataFrame:
    """``(userid, score)`` for every id in ``follows``; the scores sum to 1 and each is within ``accuracy`` of the exact one.

    A user passes ``damping`` of its score on to those it follows, in equal parts;
    the score of users who follow nobody is shared out among all.

    What is shared out to all is the same for everybody.  So up to a common factor a
    score is 1 plus what arrives from the followers, and the factor follows from the total.
    Each user keeps its last estimates ``y`` and what each of them missed, ``r``: how much
    more than ``y`` the followers' estimates would give it.  A step mixes these estimates so
    that as little as possible is missed, adds that, and passes it on along the links, which
    tells what the new estimate misses.  (This is Anderson's acceleration; adding up link by
    link would take about twice the steps.)

    Links and estimates are written in buckets by user, so only what arrives is
    shuffled, and a much-followed user's sum is formed in parts.  Steps end when what is
    missed is, for each user, so small a part of the estimate that nothing
    that may still follow from it exceeds ``accuracy``.
    """
    users = follows.select(F.explode(F.array("follower_id", "followee_id")).alias("id")).distinct()
    links = stored(distinct_follows(follows).where("follower_id <> followee_id"), "influence-links")
    degrees = links.groupBy("follower_id").agg((F.lit(damping) / F.count(F.lit(1))).alias("part"))
    links = stored_by(links, "influence-links", "follower_id")
    state = stored_by(users.join(degrees.withColumnRenamed("follower_id", "id").hint("merge"), "id", "left").select(
        "id", "part", F.lit(0.0).cast("float").alias("y0"), F.lit(1.0).cast("float").alias("r0")), "influence", "id")
    # A remainder of one part in r grows to at most r times this many steps' worth before it dies out.
    reach = 2 + math.log(max(state.count(), 1) / (1 - damping) ** 2) / -math.log(damping)
    enough = accuracy / reach

    weights = np.ones(1)
    for _ in range(MAX_STEPS):
        missed = _mixed(weights, "r")
        sent = state.where("part IS NOT NULL").select(F.col("id").alias("follower_id"), (missed * F.col("part")).cast("float").alias("sent"))
        arrived = links.join(sent.hint("shuffle_hash"), "follower_id").groupBy(F.col("followee_id").alias("id")).agg(F.sum("sent").alias("arrived"))
        older = [F.col(f"{c}{i}").alias(f"{c}{i + 1}") for i in range(min(len(weights), KEPT - 1)) for c in "yr"]
        step = state.join(arrived.hint("shuffle_hash"), "id", "left").select(
            "id", "part", (_mixed(weights, "y") + missed).cast("float").alias("y0"), F.coalesce("arrived", F.lit(0.0)).cast("float").alias("r0"), *older
        )
        seen = Observation()
        kept = 1 + len(older) // 2
        scale = F.greatest(F.abs("y0"), F.lit(1.0))
        products = [F.sum(F.col(f"r{i}") / scale * (F.col(f"r{j}") / scale)).alias(f"p{i}{j}") for i in range(kept) for j in range(i + 1)]
        # Exact scores are at least 1 here, so an estimate near or below 0 is never good enough.
        left = F.max(F.abs("r0") / F.greatest("y0", F.lit(1e-9))).alias("left")
        state = stored_by(step.observe(seen, left, *products), "influence", "id")
        error = seen.get
        if error["left"] is None or error["left"] <= enough:
            break
        weights = _least(np.array([[error[f"p{max(i, j)}{min(i, j)}"] for j in range(kept)] for i in range(kept)]))
    else:
        raise RuntimeError(f"influence did not settle in {MAX_STEPS} steps")
    whole = state.agg(F.sum("y0")).first()[0]
    return state.select(F.col("id").alias("userid"), (F.col("y0") / F.lit(whole)).alias("score"))


def _mixed(weights: np.ndarray, column: str) -> Column:
    """The sum of the kept ``column`` values, each times its weight."""
    return sum((F.col(f"{column}{i}").cast("double") * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def _least(products: np.ndarray) -> np.ndarray:
    """Weights with a sum of 1 for which the mixed remainder is least, given the products of each two remainders."""
    size = len(products)
    weights = np.linalg.pinv(products / np.trace(products) + 1e-13 * np.eye(size), hermitian=True) @ np.ones(size)
    return weights / weights.sum()
