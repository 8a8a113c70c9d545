"""Hashtags over time and together: bursts of use, and rules of the kind "these mostly come with that"."""

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reaches(count: Column, share: Fraction, of: Column) -> Column:
    """Exact ``count >= share * of`` for whole numbers."""
    big = lambda c: c.cast("decimal(38,0)")
    return big(count) * F.lit(share.denominator).cast("decimal(19,0)") >= big(of) * F.lit(share.numerator).cast("decimal(19,0)")


def tag_baskets(statuses: DataFrame) -> DataFrame:
    """``(status_id, tags)``: the lower-cased tags of each status that has any, over all of its copies, each once."""
    tags = statuses.select("status_id", F.explode("entities.hashtags.text").alias("tag")).where("tag is not null")
    return tags.groupBy("status_id").agg(F.collect_set(F.lower("tag")).alias("tags"))


def frequent_tag_sets(baskets: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    """``(tags, statuses)``: every set of tags that at least two baskets, and ``min_support`` of all, contain."""
    share = Fraction(str(min_support))
    # The search rounds its limit, so it gets one half a basket lower; the exact limit follows.
    limit = min(1.0, max(float(share) * n_baskets - 0.5, 1.5) / max(n_baskets, 1))
    growth = FPGrowth(itemsCol="tags", minSupport=limit, minConfidence=1.0)
    found = growth.fit(baskets).freqItemsets
    return found.where((F.col("freq") >= 2) & reaches(F.col("freq"), share, F.lit(n_baskets))).select(F.array_sort("items").alias("tags"), F.col("freq").alias("statuses"))


def tag_rules(sets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """``(antecedent, consequent, statuses, confidence, lift)`` from all frequent sets and their counts.

    Each part of a frequent set is frequent too, so its count is there to join.
    """
    whole = sets.where(F.size("tags") > 1).select("tags", "statuses", F.explode("tags").alias("consequent"))
    whole = whole.withColumn("antecedent", F.array_remove("tags", F.col("consequent")))
    given = sets.select(F.col("tags").alias("antecedent"), F.col("statuses").alias("given"))
    single = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("consequent"), F.col("statuses").alias("usual"))
    rules = whole.join(given, "antecedent").join(single, "consequent").where(reaches(F.col("statuses"), Fraction(str(min_confidence)), F.col("given")))
    confidence = F.col("statuses") / F.col("given")
    return rules.select("antecedent", "consequent", "statuses", confidence.alias("confidence"), (confidence / (F.col("usual") / F.lit(n_baskets))).alias("lift"))


def bursts(uses: DataFrame, min_uses: int = 3, factor: float = 5, history_hours: int = 168, first_hours: int = 24) -> DataFrame:
    """``(hashtag, burst_start, uses, usual)``: the first of each run of hours in which a tag is used far more than usual.

    ``uses`` has one row ``(hashtag, first_seen)`` per use.  An hour is hot with at least
    ``min_uses`` uses and more than ``factor`` times the mean of the ``history_hours`` before it, or of all hours
    since the tag's first one if these are fewer, but at least ``first_hours``.  Uses are added up per hour first, so a
    tag has one short row per hour to look back on.
    """
    hour = F.floor(F.unix_seconds("first_seen") / 3600)
    hourly = uses.groupBy("hashtag", hour.alias("hour")).agg(F.count(F.lit(1)).alias("uses"))
    tag = Window.partitionBy("hashtag").orderBy("hour")
    history = hourly.withColumn("before", F.coalesce(F.sum("uses").over(tag.rangeBetween(-history_hours, -1)), F.lit(0))).withColumn(
        "age", F.col("hour") - F.min("hour").over(tag.rowsBetween(Window.unboundedPreceding, 0))
    )
    hours, times = F.least("age", F.lit(history_hours)), Fraction(str(factor))
    more = F.col("uses") * hours * times.denominator > F.col("before") * times.numerator
    judged = history.withColumn("hot", (F.col("age") >= first_hours) & (F.col("uses") >= min_uses) & more)
    last = lambda c: F.lag(c).over(tag)
    goes_on = F.coalesce(last("hot") & (last("hour") == F.col("hour") - 1), F.lit(False))
    return judged.withColumn("goes_on", goes_on).where("hot and not goes_on").select(
        "hashtag", F.timestamp_seconds(F.col("hour") * 3600).alias("burst_start"), "uses", (F.col("before") / hours).alias("usual")
    )
