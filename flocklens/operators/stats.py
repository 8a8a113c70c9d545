"""Feed statistics: hashtag rankings, author activity, follow degrees, and
bounded-memory estimates of distinct users, heavy-hitter tags and degree
quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.enrich import distinct_follows


def hashtag_uses(statuses: DataFrame) -> DataFrame:
    """One row per hashtag entity, lower-cased; repeats and repeated rows count."""
    return statuses.select(F.explode("entities.hashtags").alias("h")).select(
        F.lower(F.col("h.text")).alias("hashtag")
    )


def top_hashtags(statuses: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, hashtag, uses)``: the ``k`` most used tags, ties by tag."""
    counts = hashtag_uses(statuses).groupBy("hashtag").agg(F.count(F.lit(1)).cast("bigint").alias("uses"))
    top = counts.orderBy(F.desc("uses"), F.asc("hashtag")).limit(k)
    w = Window.orderBy(F.desc("uses"), F.asc("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "uses")


def author_activity(statuses: DataFrame) -> DataFrame:
    """Per author: posts, distinct posts, hashtag uses, first and last posting time."""
    return statuses.groupBy(F.col("user.id").alias("userid")).agg(
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
        F.count_distinct("status_id").cast("bigint").alias("distinct_statuses"),
        F.sum(F.coalesce(F.size("entities.hashtags"), F.lit(0))).cast("bigint").alias("hashtag_uses"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
    )


def follower_degrees(follows: DataFrame) -> DataFrame:
    """``(userid, followers, following)`` from distinct links, self-follows ignored.

    Every id in follows has a row, also one that only follows itself.
    """
    links = distinct_follows(follows)
    other = F.col("follower_id") != F.col("followee_id")
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("followee_id").alias("userid"), other.cast("int").alias("in"), F.lit(0).alias("out")),
                F.struct(F.col("follower_id").alias("userid"), F.lit(0).alias("in"), other.cast("int").alias("out")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.userid").alias("userid")).agg(
        F.sum("e.in").cast("bigint").alias("followers"), F.sum("e.out").cast("bigint").alias("following")
    )


def top_followed(degrees: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, userid, followers)``: most-followed users, ties by smaller id."""
    top = degrees.orderBy(F.desc("followers"), F.asc("userid")).limit(k)
    w = Window.orderBy(F.desc("followers"), F.asc("userid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "userid", "followers")


def every_user_id(statuses: DataFrame, follows: DataFrame, tweets: DataFrame, profiles: DataFrame, userdata: DataFrame) -> DataFrame:
    """All user ids named anywhere, repeats kept (ids inside tweet strings excluded)."""
    return (
        statuses.select(F.col("user.id").alias("id"))
        .unionByName(statuses.select(F.explode("entities.user_mentions.id").alias("id")))
        .unionByName(follows.select(F.explode(F.array("follower_id", "followee_id")).alias("id")))
        .unionByName(tweets.select(F.col("userid").alias("id")))
        .unionByName(profiles.select(F.col("userid").alias("id")))
        .unionByName(userdata.select(F.col("userid").alias("id")))
    )


def approx_distinct(ids: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """One row ``users``: HyperLogLog++ estimate of distinct ids.

    ``rsd = 0.0075`` selects 2^15 registers, whose standard error is
    1.04 / sqrt(2^15) = 0.57%, so a 2% bound is 3.5 standard errors.  Each
    task keeps one fixed-size sketch (about 26 KB) whatever the data size.
    """
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("users"))


def heavy_hitter_tags(statuses: DataFrame, report_share: float = 0.0075, candidate_share: float = 0.005) -> DataFrame:
    """``(hashtag, uses_estimate)`` of tags with at least ``report_share`` of all uses.

    Candidates come from Spark's frequent-items sketch, which keeps a fixed
    number of counters per task and returns every tag above
    ``candidate_share`` (at most ``1 / candidate_share`` tags, so the list is
    small).  Their uses are then counted exactly in one more pass with the
    candidate set broadcast.
    """
    uses = hashtag_uses(statuses).where(F.col("hashtag").isNotNull())
    found = uses.stat.freqItems(["hashtag"], support=candidate_share).first()[0]
    candidates = uses.sparkSession.createDataFrame([(t,) for t in found], "hashtag string")
    counted = uses.join(F.broadcast(candidates), "hashtag").groupBy("hashtag").agg(
        F.count(F.lit(1)).cast("bigint").alias("uses_estimate")
    )
    total = uses.count()
    return counted.where(F.col("uses_estimate") >= F.lit(report_share * total))


def degree_quantiles(degrees: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """``(q, followers)``: approximate quantiles of follower counts (rank error ~1/accuracy)."""
    approx = degrees.agg(F.percentile_approx("followers", list(qs), accuracy).alias("v"))
    return approx.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("followers"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.followers").cast("double").alias("followers"))
