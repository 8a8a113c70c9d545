"""Posting sessions: posts of an author without a long pause between them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_parts(statuses: DataFrame, gap: timedelta) -> DataFrame:
    """``(userid, slot, first, last, posts)``: an author's posts in one stretch of time as long as ``gap``.

    They always belong to one session, so a stream needs to keep no more than this per
    author and slot, however busy the author is and however late a post arrives.
    """
    micros = F.unix_micros("created_at")
    slot = micros - F.pmod(micros, F.lit(max(gap // timedelta(microseconds=1), 1)))
    return (
        statuses.where("user.id is not null")
        .groupBy(F.col("user.id").alias("userid"), slot.alias("slot"))
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.collect_set("status_id").alias("posts"))
    )


def join_sessions(parts: DataFrame, gap: timedelta) -> DataFrame:
    """``(userid, session_start, session_end, posts)``: parts at most ``gap`` apart joined; ``posts`` counts distinct statuses."""
    author = Window.partitionBy("userid").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(author))
    begins = F.when(pause <= gap // timedelta(microseconds=1), 0).otherwise(1)
    numbered = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(author))
    times = numbered.groupBy("userid", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"))
    # A status delivered with two posting times may lie in two parts of a session.
    posts = numbered.select("userid", "session", F.explode("posts").alias("post")).distinct()
    counts = posts.groupBy("userid", "session").agg(F.count(F.lit(1)).alias("posts"))
    return times.join(counts, ["userid", "session"]).select("userid", "session_start", "session_end", "posts")
