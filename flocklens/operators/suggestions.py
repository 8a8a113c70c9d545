"""Accounts to follow, suggested by whom similar accounts are followed by."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.audience import closest_audiences
from flocklens.operators.enrich import distinct_follows
from flocklens.sources.tables import stored

# Accounts with the most similar audience that each followed account brings up.
SIMILAR = 50


def whom_to_follow(follows: DataFrame, k: int = 10, similar: int = SIMILAR) -> DataFrame:
    """``(userid, rank, suggested_id, score)``: ``k`` accounts for every user who follows somebody.

    Each account a user follows speaks for the ``similar`` accounts whose followers overlap most
    with its own, as strongly as they do; ``score`` sums this up.  Users with too few such
    accounts get the most-followed ones after them, with a score of 0.  Nobody is suggested
    to themselves or where already followed, and a list is shorter than ``k`` only if nobody is left.

    The work grows with the number of links: a user looks through ``similar``
    accounts per link, and through one popular account per link more than it needs.
    """
    links = stored(distinct_follows(follows).where("follower_id <> followee_id").select(F.col("follower_id").alias("userid"), "followee_id"), "suggestion-links")
    followed = links.select(F.col("followee_id").alias("userid")).distinct()
    alike = closest_audiences(links.withColumnRenamed("userid", "follower_id"), followed, similar)
    # Each link carries its account's whole list to the user, where all is added up; equal lists lie together, so they take little room.
    lists = alike.groupBy(F.col("userid").alias("followee_id")).agg(F.sort_array(F.collect_list(F.struct("other_userid", "jaccard"))).alias("near"))
    lists = stored(lists.select("followee_id", F.col("near.other_userid").alias("ids"), F.col("near.jaccard").alias("alike")), "suggestion-lists")
    brought = links.join(lists, "followee_id", "left").repartition("userid")
    # The account itself comes first, without a similarity, since it is followed already.
    ids = F.concat(F.array("followee_id"), F.coalesce("ids", F.array().cast("array<bigint>")))
    strengths = F.concat(F.array(F.lit(None).cast("double")), F.coalesce("alike", F.array().cast("array<double>")))
    told = brought.select("userid", F.explode(F.arrays_zip(ids.alias("suggested_id"), strengths.alias("jaccard"))).alias("t")).select("userid", "t.suggested_id", "t.jaccard")
    scores = told.where("userid <> suggested_id").groupBy("userid", "suggested_id").agg(F.sum("jaccard").alias("score"), F.count_if(F.col("jaccard").isNull()).alias("followed"))
    new = scores.where("followed = 0").select("userid", "suggested_id", "score")
    best = Window.partitionBy("userid").orderBy(F.desc("score"), "suggested_id")
    learned = stored(new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "suggestions")

    # Of the first accounts by followers, one more than a user follows or was given leaves one to suggest.
    popular = links.groupBy("followee_id").agg(F.count(F.lit(1)).alias("n"))
    popular = stored(_numbered(popular), "suggestion-popular")
    given = learned.groupBy("userid").agg(F.count(F.lit(1)).alias("given"))
    short = links.groupBy("userid").agg(F.count(F.lit(1)).alias("links")).join(given, "userid", "left").withColumn("given", F.coalesce("given", F.lit(0))).where(F.col("given") < k)
    looked = stored(short.select("userid", "given", F.explode(F.sequence(F.lit(1).cast("long"), F.col("links") + k + 1)).alias("place")), "suggestion-places")
    taken = links.unionAll(learned.select("userid", "suggested_id")).withColumnRenamed("followee_id", "suggested_id")
    filling = looked.join(popular, "place").where("userid <> suggested_id").join(taken, ["userid", "suggested_id"], "left_anti")
    rank = (F.col("given") + F.row_number().over(Window.partitionBy("userid").orderBy("place"))).cast("int")
    filled = filling.select("userid", rank.alias("rank"), "suggested_id", F.lit(0.0).alias("score")).where(F.col("rank") <= k)
    return learned.select("userid", "rank", "suggested_id", "score").unionAll(filled)


def _numbered(popular: DataFrame) -> DataFrame:
    """``(place, suggested_id)``: accounts numbered from 1 by followers; equally popular ones in a fixed order.

    They are numbered in 1,024 parts for each follower count, so that not even the
    many accounts with one follower form one group.
    """
    parts = popular.withColumn("part", F.pmod(F.xxhash64("followee_id"), F.lit(1024)))
    sizes = parts.groupBy("n", "part").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy(F.desc("n"), "part")) - F.col("size")
    sizes = stored(sizes.withColumn("before", before).select("n", "part", "before"), "suggestion-sizes")
    place = F.col("before") + F.row_number().over(Window.partitionBy("n", "part").orderBy("followee_id"))
    return parts.join(sizes, ["n", "part"]).select(place.alias("place"), F.col("followee_id").alias("suggested_id"))
