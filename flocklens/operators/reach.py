"""How large a mentioned account was known to be when it was mentioned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follower_sightings(statuses: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(userid, at, followers_count)``: every time at which a user's follower count was seen, the greatest if several were."""
    posted = statuses.select(F.col("user.id").alias("userid"), F.col("created_at").alias("at"), F.col("user.followers_count").alias("followers_count"))
    fetched = profiles.select("userid", F.col("fetched_at").alias("at"), "followers_count")
    seen = posted.unionAll(fetched).where("userid is not null and at is not null and followers_count is not null")
    return seen.groupBy("userid", "at").agg(F.max("followers_count").alias("followers_count"))


def mentions(statuses: DataFrame) -> DataFrame:
    """``(status_id, mentioned_id, posted_at)``: each mention once, from the earliest copy of its status."""
    listed = statuses.select("status_id", "created_at", F.explode("entities.user_mentions.id").alias("mentioned_id"))
    return listed.where("mentioned_id is not null").groupBy("status_id", "mentioned_id").agg(F.min("created_at").alias("posted_at"))


def latest_before(mentioned: DataFrame, sightings: DataFrame) -> DataFrame:
    """``(status_id, mentioned_id, posted_at, seen_at, followers_count)``: each mention with the last sighting up to its time.

    Sightings and mentions are put in order of time day by day, and each day
    starts with what was known at the end of the one before.  The days of an account
    go to different tasks, so one that posts or is mentioned all the time is no hot spot.
    """
    day = lambda at: F.date_trunc("day", at)
    known = F.struct(F.col("at").alias("seen_at"), "followers_count")
    seen = sightings.select("userid", day("at").alias("day"), "at", known.alias("known"))
    asked = mentioned.select(F.col("mentioned_id").alias("userid"), day("posted_at").alias("day"), F.col("posted_at").alias("at"), "status_id")

    # One row per account and day with something to order: the last sighting of all days before.
    days = seen.groupBy("userid", "day").agg(F.max("known").alias("known")).unionByName(asked.select("userid", "day").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("userid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = days.groupBy("userid", "day").agg(F.max("known").alias("known")).withColumn("known", F.max("known").over(earlier)).where("known is not null")

    # Among equal times sightings come first; what earlier days left has no time of its own and opens the day.
    rows = start.unionByName(seen, allowMissingColumns=True).withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("userid", "day").orderBy(F.asc_nulls_first("at"), "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("last", F.last("known", ignorenulls=True).over(so_far)).where("asks = 1")
    return found.select("status_id", F.col("userid").alias("mentioned_id"), F.col("at").alias("posted_at"), "last.seen_at", "last.followers_count")
