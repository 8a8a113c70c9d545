"""Which archived posts have been withdrawn since: deleted, or by an author who is private now."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.sources.tables import stored


def with_reason(archive: DataFrame, notices: DataFrame, profiles: DataFrame) -> DataFrame:
    """``archive`` with ``reason``: ``deleted``, ``private``, or null for a post that may be kept.

    ``notices`` names deleted posts by ``status_id``.  An author is private if a latest row in
    ``profiles`` says so; authors without a profile are not.
    """
    deleted = stored(notices.where("status_id is not null").select("status_id").distinct(), "deleted-posts")
    latest = profiles.groupBy("userid").agg(F.max(F.struct("fetched_at", "protected")).alias("p"))
    private = stored(latest.where("p.protected").select("userid"), "private-authors")
    marked = archive.join(deleted.withColumn("gone", F.lit(True)), "status_id", "left").join(private.withColumn("hidden", F.lit(True)), "userid", "left")
    reason = F.when(F.col("gone"), "deleted").when(F.col("hidden"), "private")
    return marked.select(*archive.columns, reason.alias("reason"))
