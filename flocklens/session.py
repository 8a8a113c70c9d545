"""A SparkSession configured for these jobs."""

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "flocklens", **conf: str) -> SparkSession:
    """Session with adaptive execution on and static broadcast joins off.

    Broadcasts are then chosen only by adaptive execution from the measured
    size of a finished stage, never from an estimate; skewed join
    partitions are split at run time.  Explicit ``broadcast()`` hints are
    used only for tables with a fixed bound (a vocabulary, a stop list).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
