"""User lookups: which users are known, which still need a lookup, and their
latest usable status.

``profiles`` holds the results of user lookups, possibly several per user.
A user's latest lookup is the row with the greatest ``fetched_at``, then the
greatest status id (null lowest).  It is usable when the user is public and
has a status with text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.functions import hashtag_list, parse_id_list


def all_user_ids(tweets: DataFrame) -> DataFrame:
    """Distinct ids of authors and of every id in their stored follower lists."""
    authors = tweets.select("userid")
    followers = tweets.select(F.explode(parse_id_list(F.col("followers"))).alias("userid"))
    return authors.unionByName(followers).distinct()


def unknown_users(tweets: DataFrame, userdata: DataFrame) -> DataFrame:
    """Known ids not yet stored in userdata, whatever the stored status."""
    return all_user_ids(tweets).join(userdata.select("userid"), "userid", "left_anti")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the latest lookup.

    ``max`` over a struct orders by its fields in turn with nulls lowest; as an
    aggregate it combines map-side, so a user looked up very often costs no
    more than one looked up once.
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("status.id").alias("status_id"),
            F.col("protected"),
            F.col("status"),
        )
    )
    return profiles.groupBy("userid").agg(latest.alias("p")).select(
        "userid",
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.protected").alias("protected"),
        F.col("p.status").alias("status"),
    )


def usable_profiles(profiles: DataFrame) -> DataFrame:
    """``(userid, status, hashtags)`` of users whose latest lookup is usable."""
    latest = latest_profiles(profiles)
    usable = F.coalesce(~F.col("protected"), F.lit(False)) & F.col("status.text").isNotNull()
    return latest.where(usable).select(
        "userid",
        F.lower(F.col("status.text")).alias("status"),
        hashtag_list(F.col("status.hashtags"), lowercase=False).alias("hashtags"),
    )


def build_userdata(tweets: DataFrame, profiles: DataFrame, userdata: DataFrame) -> DataFrame:
    """New userdata rows: usable latest statuses of known users not yet stored."""
    return unknown_users(tweets, userdata).join(usable_profiles(profiles), "userid", "inner")


def full_userdata_lookup(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Usable latest statuses of every known user, stored or not."""
    return all_user_ids(tweets).join(usable_profiles(profiles), "userid", "inner")


def upsert_userdata(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per user: the fresh row when there is one, else the stored one.

    ``stored`` is typed userdata (``_id, userid, status, hashtags`` array); for
    a user stored more than once the row with the greatest ``_id`` counts.
    The result carries ``source`` = ``inserted``, ``replaced`` or ``kept``.
    """
    latest_stored = stored.groupBy("userid").agg(
        F.max_by(F.struct("status", "hashtags"), F.col("_id")).alias("s")
    )
    merged = fresh.select(
        "userid", F.struct("status", "hashtags").alias("f")
    ).join(latest_stored, "userid", "full")
    source = (
        F.when(F.col("f").isNull(), "kept")
        .when(F.col("s").isNull(), "inserted")
        .otherwise("replaced")
    )
    row = F.coalesce(F.col("f"), F.col("s"))
    return merged.select(
        "userid", row["status"].alias("status"), row["hashtags"].alias("hashtags"), source.alias("source")
    )


def collection_counts(tweets: DataFrame, userdata: DataFrame) -> DataFrame:
    """One row of progress counters over the collections as stored.

    The three sources are tagged and unioned so that one aggregation, with
    partial aggregation on every task, yields all counters.
    """
    rows = (
        tweets.select(F.lit("tweet").alias("k"), "userid", F.col("followers").isNull().alias("pending"))
        .unionByName(userdata.select(F.lit("stored").alias("k"), "userid", F.lit(None).cast("boolean").alias("pending")))
        .unionByName(
            unknown_users(tweets, userdata).select(
                F.lit("todo").alias("k"), "userid", F.lit(None).cast("boolean").alias("pending")
            )
        )
    )
    k = F.col("k")
    return rows.agg(
        F.count_if(k == "tweet").cast("bigint").alias("tweets_stored"),
        F.count_distinct(F.when(k == "tweet", F.col("userid"))).cast("bigint").alias("authors"),
        F.count_distinct(F.when((k == "tweet") & F.col("pending"), F.col("userid"))).cast("bigint").alias("pending_authors"),
        F.count_distinct(F.when(k == "stored", F.col("userid"))).cast("bigint").alias("users_stored"),
        F.count_if(k == "todo").cast("bigint").alias("users_to_look_up"),
    )


__all__ = [
    "all_user_ids",
    "build_userdata",
    "collection_counts",
    "full_userdata_lookup",
    "latest_profiles",
    "unknown_users",
    "upsert_userdata",
    "usable_profiles",
]


# Outcomes that answer a lookup, the one that wins between answers of the same time last.
ANSWERS = ("not_found", "suspended", "found")


def lookup_backlog(unknown: DataFrame, lookups: DataFrame) -> DataFrame:
    """``(userid, state, attempts, last_attempt, look_up)`` of every id in ``unknown``.

    The latest answer decides the state; a user with attempts but no answer is
    ``failed``, one never tried is ``new``, and both are to be looked up.
    Repeated rows of ``lookups`` count once.
    """
    place = F.array_position(F.array(*[F.lit(a) for a in ANSWERS]), F.col("outcome"))
    tried = lookups.select("userid", "attempted_at", "outcome").distinct().groupBy("userid").agg(
        F.max(F.when(place > 0, F.struct("attempted_at", place.alias("place"), "outcome"))).alias("answer"),
        F.count(F.lit(1)).alias("attempts"), F.max("attempted_at").alias("last_attempt"),
    )
    state = F.coalesce("answer.outcome", F.when(F.col("attempts") > 0, "failed").otherwise("new"))
    return unknown.join(tried, "userid", "left").select(
        "userid", state.alias("state"), F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_attempt",
        state.isin("new", "failed").alias("look_up"),
    )
