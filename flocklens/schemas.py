"""Declared schemas of the tables the jobs read and write.

Nothing is inferred at read time: streams and JSON need a declared schema,
and declaring the batch schemas too keeps column pruning and nested-field
pushdown predictable.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("protected", T.BooleanType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
])

# Landed status records: the stream source.
STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER),
    T.StructField("entities", ENTITIES),
])

FOLLOWS = T.StructType([
    T.StructField("follower_id", T.LongType()),
    T.StructField("followee_id", T.LongType()),
])

# The stored tweet collection in its storage form (space-joined lists).
TWEETS_STORED = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("followersCount", T.IntegerType()),
    T.StructField("friendsCount", T.IntegerType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("mentionids", T.StringType()),
    T.StructField("followers", T.StringType()),
])

PROFILE_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
])

PROFILES = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("protected", T.BooleanType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("status", PROFILE_STATUS),
])

# The stored per-user status collection in its storage form.
USERDATA_STORED = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("hashtags", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STOPWORDS = T.StructType([T.StructField("word", T.StringType())])

TABLE_SCHEMAS = {
    "statuses": STATUSES,
    "follows": FOLLOWS,
    "tweets": TWEETS_STORED,
    "profiles": PROFILES,
    "userdata": USERDATA_STORED,
    "feed_lines": FEED_LINES,
    "stopwords": STOPWORDS,
}

# Typed tweet rows, as the analytics read them.
TWEET_COLUMNS = [
    "text", "userid", "screen_name", "followers_count", "friends_count",
    "hashtags", "location", "mention_ids",
]
