"""Communities of the follower graph and the text of their members.

Singleton communities are dropped before any text is fetched, and member
text is joined in long form (one row per member status); arrays are built
only for the final per-community rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions import normalize_status, parse_tag_list, remove_stopwords, strip_header, tokenize
from flocklens.sources.tables import stored


def community_sizes(labels: DataFrame) -> DataFrame:
    """``(community_id, size)`` of every community, singletons included."""
    return labels.groupBy("community_id").agg(F.count(F.lit(1)).cast("int").alias("size"))


def community_membership(labels: DataFrame, min_size: int = 2) -> DataFrame:
    """Long form ``(community_id, userid)`` of communities with at least ``min_size`` members."""
    big = stored(community_sizes(labels).where(F.col("size") >= min_size).select("community_id"), "communities")
    return labels.join(big, "community_id", "left_semi").select("community_id", "userid")


def community_members(labels: DataFrame, min_size: int = 2) -> DataFrame:
    """``(community_id, size, members)`` with members ascending, singletons dropped."""
    return (
        labels.groupBy("community_id")
        .agg(F.sort_array(F.collect_list("userid")).alias("members"))
        .withColumn("size", F.size("members"))
        .where(F.col("size") >= min_size)
        .select("community_id", "size", "members")
    )


def size_histogram(labels: DataFrame) -> DataFrame:
    """``(size, communities)``: how many communities have each size."""
    return community_sizes(labels).groupBy("size").agg(F.count(F.lit(1)).cast("bigint").alias("communities"))


def sweep_summary(labels_by_epsilon: DataFrame) -> DataFrame:
    """``(epsilon, communities, singletons, largest)`` from labels keyed by ``epsilon``."""
    sizes = labels_by_epsilon.groupBy("epsilon", "community_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("epsilon").agg(
        F.count_if(F.col("size") >= 2).cast("bigint").alias("communities"),
        F.count_if(F.col("size") == 1).cast("bigint").alias("singletons"),
        F.max("size").cast("bigint").alias("largest"),
    )


def community_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(before_id, after_id, before_size, after_size, shared)``: which communities of two runs have members in common.

    Both sides are ``(community_id, userid)``, best as written tables.  A community without a common member
    on the other side has one row, with null there and 0 in ``shared``.
    """
    one = before.select("userid", F.col("community_id").alias("before_id"))
    two = after.select("userid", F.col("community_id").alias("after_id"))
    both = F.count_if(F.col("before_id").isNotNull() & F.col("after_id").isNotNull())
    pairs = one.join(two, "userid", "full").groupBy("before_id", "after_id").agg(both.alias("shared"))
    # Members who are in no community of the other run make a row of their own; it only counts if it is all there is.
    sizes = lambda side, name: community_sizes(side).select(F.col("community_id").alias(f"{name}_id"), F.col("size").alias(f"{name}_size"))
    matched = stored(pairs, "community-pairs")
    found = matched.where("shared > 0")
    alone = matched.where("shared = 0").join(found.select("before_id").distinct(), "before_id", "left_anti").join(
        found.select("after_id").distinct(), "after_id", "left_anti"
    )
    rows = found.unionByName(alone)
    return rows.join(sizes(before, "before"), "before_id", "left").join(sizes(after, "after"), "after_id", "left").select(
        "before_id", "after_id", "before_size", "after_size", "shared"
    )


def member_statuses(membership: DataFrame, userdata: DataFrame) -> DataFrame:
    """``(community_id, userid, _id, status)``: every stored status of every member.

    The status is lower-cased, a null one is kept as a single space.  A
    member without stored rows adds nothing but stays a member.
    """
    return membership.join(userdata.select("_id", "userid", "status"), "userid", "inner").select(
        "community_id", "userid", "_id", normalize_status(F.col("status")).alias("status")
    )


def community_corpus(members: DataFrame, statuses: DataFrame) -> DataFrame:
    """``(community_id, members, statuses)``; statuses by userid then ``_id``, ``[]`` if none."""
    docs = statuses.groupBy("community_id").agg(
        F.sort_array(F.collect_list(F.struct("userid", "_id", "status"))).alias("d")
    )
    return members.join(docs, "community_id", "left").select(
        "community_id",
        "members",
        F.coalesce(F.transform("d", lambda x: x["status"]), F.array().cast("array<string>")).alias("statuses"),
    )


def clean_tokens(status: DataFrame, stopwords: list[str]) -> DataFrame:
    """Adds ``tokens``: header removed, tokenised, stop words removed."""
    return status.withColumn("tokens", remove_stopwords(tokenize(strip_header(F.col("status"))), stopwords))


def community_summary(members: DataFrame, statuses: DataFrame, stopwords: list[str]) -> DataFrame:
    """Per community: size, members with a status, documents and usable tokens."""
    per = clean_tokens(statuses, stopwords).groupBy("community_id").agg(
        F.count_distinct("userid").cast("bigint").alias("members_with_status"),
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.sum(F.size("tokens")).cast("bigint").alias("tokens"),
    )
    zero = F.lit(0).cast("bigint")
    return members.join(per, "community_id", "left").select(
        "community_id",
        "size",
        F.coalesce("members_with_status", zero).alias("members_with_status"),
        F.coalesce("documents", zero).alias("documents"),
        F.coalesce("tokens", zero).alias("tokens"),
    )


def top_per_group(counts: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows per group with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a partial top-k before
    the shuffle (window group limit), so a large group sends only ``k`` rows
    per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def community_hashtags(membership: DataFrame, userdata: DataFrame, k: int = 5) -> DataFrame:
    """``(community_id, rank, hashtag, uses)``: members' most used tags, lower-cased."""
    tags = membership.join(userdata.select("userid", "hashtags"), "userid", "inner").select(
        "community_id", F.explode(parse_tag_list(F.col("hashtags"))).alias("tag")
    )
    counts = tags.groupBy("community_id", F.lower("tag").alias("hashtag")).agg(
        F.count(F.lit(1)).cast("bigint").alias("uses")
    )
    ranked = top_per_group(counts, ["community_id"], [F.desc("uses"), F.asc("hashtag")], k)
    return ranked.select("community_id", F.col("rank").cast("int"), "hashtag", "uses")


def community_activity(labels: DataFrame, statuses: DataFrame, min_size: int = 2) -> DataFrame:
    """``(community_id, day, posts, authors)``: landed posts of each community's members per day.

    Posts are first counted per author and day, so an author who posts a
    large share of the feed becomes one row per day before the join with
    the community labels.
    """
    per_author = statuses.groupBy(
        F.col("user.id").alias("userid"), F.to_date("created_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    members = community_membership(labels, min_size)
    return (
        per_author.join(members, "userid")
        .groupBy("community_id", "day")
        .agg(F.sum("n").cast("bigint").alias("posts"), F.count(F.lit(1)).cast("bigint").alias("authors"))
    )
