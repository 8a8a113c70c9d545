"""Which authors share an audience: the closest others of each, by exact Jaccard similarity of their follower sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flocklens.operators.enrich import distinct_follows
from flocklens.sources.tables import stored

# Authors that a user may follow to have all their pairs counted one by one.
PAIRED_AUTHORS = 500


def _closest(pairs: DataFrame, of: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows per ``of`` with the greatest Jaccard similarity of ``common`` and ``either``, numbered by ``rank``.

    The quotient has 19 decimals, so different fractions of up to three billion users stay apart.
    """
    exact = F.col("common").cast("decimal(19,0)") / F.col("either").cast("decimal(19,0)")
    order = Window.partitionBy(of).orderBy(F.desc(exact), F.desc("common"), F.asc(other))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def closest_audiences(follows: DataFrame, authors: DataFrame, k: int = 10, paired_authors: int = PAIRED_AUTHORS) -> DataFrame:
    """``(userid, rank, other_userid, common, jaccard)``: for each id in ``authors``, the ``k`` others that share most followers.

    Ties go to the greater ``common``, then to the smaller id; an author never counts
    as its own follower.  Nobody is left out, yet no step lists all pairs of authors:

    * Users who follow at most ``paired_authors`` authors report each pair of them; these counts add up per pair.
    * The few users who follow more would report too many pairs.  As far as they go,
      authors with the same such followers and the same audience size are all alike.
      Similarities are computed between these kinds of authors, and each kind keeps
      its ``k + 1`` closest authors.  Anyone else has ``k`` better partners already.
    """
    audience = distinct_follows(follows).where("follower_id <> followee_id").join(
        authors.select(F.col("userid").alias("followee_id")).distinct(), "followee_id", "left_semi"
    )
    links = stored(audience.select(F.col("follower_id").alias("u"), F.col("followee_id").alias("a")), "audience-links")
    follows_many = stored(links.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > paired_authors).select("u"), "audience-hubs")
    usual, many = links.join(follows_many, "u", "left_anti"), links.join(follows_many, "u", "left_semi")

    # Kinds of authors: who of the busy users follows them (as a 128-bit digest of the set), and how many users in all.
    digest = [F.bit_xor(F.xxhash64("u")).alias("d1"), F.bit_xor(F.xxhash64("u", F.lit(1))).alias("d2")]
    sizes = stored(links.groupBy("a").agg(F.count(F.lit(1)).alias("size")), "audience-sizes")
    profiles = stored(many.groupBy("a").agg(*digest).join(sizes, "a"), "audience-profiles")
    kinds = stored(profiles.groupBy("d1", "d2", "size").agg(F.min("a").alias("kind")), "audience-kinds")
    of_kind = stored(profiles.join(kinds, ["d1", "d2", "size"]).select("a", "kind", "size"), "audience-of-kind")
    first = Window.partitionBy("kind").orderBy("a")
    members = of_kind.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).select("kind", F.col("a").alias("b"))
    followed = stored(many.join(kinds.select(F.col("kind").alias("a"), "size"), "a").select("u", F.col("a").alias("kind"), "size"), "audience-kind-links")
    alike = stored(
        followed.join(followed.select("u", F.col("kind").alias("other"), F.col("size").alias("other_size")), "u")
        .groupBy("kind", "other", "size", "other_size").agg(F.count(F.lit(1)).alias("common"))
        .withColumn("either", F.col("size") + F.col("other_size") - F.col("common")),
        "audience-alike",
    )
    near = _closest(alike, "kind", "other", k + 1).select("kind", F.col("other"), "common", "either")
    near = _closest(near.join(members.withColumnRenamed("kind", "other"), "other"), "kind", "b", k + 1)
    near = of_kind.select("a", "kind").join(stored(near, "audience-near"), "kind").where("a <> b").select("a", "b", "common", "either")

    # Sizes go along with the pairs, which are many more than the links.
    sized = stored(usual.join(sizes, "a"), "audience-sized")
    one, two = sized.withColumnRenamed("size", "size_a"), sized.select("u", F.col("a").alias("b"), F.col("size").alias("size_b"))
    shared = stored(one.join(two, "u").where("a < b").groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("common")), "audience-shared")
    nobody_busy = follows_many.isEmpty()
    if not nobody_busy:
        side = lambda name, s: of_kind.select(F.col("a").alias(name), F.col("kind").alias(f"kind_{s}"))
        busy = alike.select(F.col("kind").alias("kind_a"), F.col("other").alias("kind_b"), F.col("common").alias("busy"))
        shared = shared.join(side("a", "a"), "a", "left").join(side("b", "b"), "b", "left").join(busy, ["kind_a", "kind_b"], "left")
        shared = shared.withColumn("common", F.col("common") + F.coalesce("busy", F.lit(0)))
    shared = shared.select("a", "b", "common", (F.col("size_a") + F.col("size_b") - F.col("common")).alias("either"))
    both = shared.select(F.explode(F.array(F.struct("a", "b", "common", "either"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "common", "either"))).alias("p"))
    pairs = both.select("p.*")
    if not nobody_busy:
        # A pair found both ways has its full count here and a lower one there.
        pairs = pairs.unionAll(near).groupBy("a", "b").agg(F.max("common").alias("common"), F.min("either").alias("either"))
    return _closest(pairs, "a", "b", k).select(
        F.col("a").alias("userid"), "rank", F.col("b").alias("other_userid"), "common", (F.col("common") / F.col("either")).alias("jaccard")
    )
