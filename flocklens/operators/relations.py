"""Who mentions whom, how closely communities hold together, and whether they talk to each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.functions import parse_id_list


def mention_graph(tweets: DataFrame) -> DataFrame:
    """``(src, dst, mentions, tweets)``: how often, and in how many rows, an author mentions another user.

    Rows without an author or mentions add nothing; repeated rows count each time.
    """
    listed = tweets.select(F.col("userid").alias("src"), parse_id_list(F.col("mentionids")).alias("ids"))
    per_row = listed.select("src", "ids", F.explode(F.array_distinct("ids")).alias("dst")).where("src <> dst")
    times = F.size(F.filter("ids", lambda i: i == F.col("dst")))
    return per_row.groupBy("src", "dst").agg(F.sum(times).alias("mentions"), F.count(F.lit(1)).alias("tweets"))


def community_cohesion(sizes: DataFrame, membership: DataFrame, undirected: DataFrame) -> DataFrame:
    """``(community_id, size, inner_links, outer_links, density, outer_share)`` of each community in ``sizes``.

    ``membership`` is ``(community_id, userid)`` with one community per user,
    best as a written table, so that a hub's links can be split over tasks.
    """
    own = lambda end, name: membership.select(F.col("userid").alias(end), F.col("community_id").alias(name))
    ends = undirected.join(own("u", "a"), "u", "left").join(own("v", "b"), "v", "left")
    inner = F.equal_null("a", "b")
    links = ends.select(
        inner.alias("inner"), F.explode(F.when(inner, F.array("a")).otherwise(F.array("a", "b"))).alias("community_id")
    ).where("community_id is not null")
    counts = links.groupBy("community_id").agg(F.count_if("inner").alias("inner_links"), F.count_if(~F.col("inner")).alias("outer_links"))
    size = F.col("size").cast("double")
    return sizes.join(counts, "community_id").select(
        "community_id", "size", "inner_links", "outer_links",
        (F.col("inner_links") / (size * (size - 1) / 2)).alias("density"),
        (F.col("outer_links") / (2 * F.col("inner_links") + F.col("outer_links"))).alias("outer_share"),
    )


def community_mention_flows(membership: DataFrame, mentions: DataFrame) -> DataFrame:
    """``(from_community, to_community, mentions, authors, mentioned)`` between members of communities."""
    own = lambda end, name: membership.select(F.col("userid").alias(end), F.col("community_id").alias(name))
    return (
        mentions.join(own("src", "from_community"), "src").join(own("dst", "to_community"), "dst")
        .groupBy("from_community", "to_community")
        .agg(F.sum("mentions").alias("mentions"), F.count_distinct("src").alias("authors"), F.count_distinct("dst").alias("mentioned"))
    )
