"""flocklens: social-feed analytics on Spark.

Ingests landed statuses, enriches authors with their followers and latest
statuses, builds the follower graph, finds its communities by structural
similarity (SCAN), and describes each community, or the whole corpus, with
LDA topics.  Every step is a DataFrame, Structured Streaming or Spark ML job.
"""

__version__ = "0.1.0"
