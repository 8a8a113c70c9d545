"""Batch jobs over landed statuses and raw feed lines."""

from pyspark.sql import DataFrame, SparkSession

from flocklens.operators import hashtags, ingest, reach, stats
from flocklens.sources import feed
from flocklens.sources.tables import read_table, stored, work_path


def flatten_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed status in the flat tweet shape, nothing filtered."""
    return ingest.flatten_statuses(read_table(spark, root, "statuses"))


def ingest_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each of the four ingest tests, in order."""
    return ingest.ingest_filter_counts(read_table(spark, root, "statuses"))


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows per one-second landing batch and the running total."""
    return ingest.running_count(read_table(spark, root, "statuses"))


def top_hashtags(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most used hashtags of the landed statuses, case-insensitive."""
    return stats.top_hashtags(read_table(spark, root, "statuses"), k)


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct posts, hashtag uses and first and last post time per author."""
    return stats.author_activity(read_table(spark, root, "statuses"))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct user ids across all tables."""
    ids = stats.every_user_id(*(read_table(spark, root, t) for t in ("statuses", "follows", "tweets", "profiles", "userdata")))
    return stats.approx_distinct(ids)


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter hashtags from a frequent-items sketch, with exact counts."""
    return stats.heavy_hitter_tags(read_table(spark, root, "statuses"))


def hashtags_used_together(
    spark: SparkSession, root: str, min_support: float = 0.001, min_confidence: float = 0.5, out: str | None = None
) -> DataFrame:
    """Rules of the kind "statuses with these tags mostly carry that one too".

    All frequent tag sets and their counts are written to ``<out>/sets``, the rules to ``<out>/rules``.
    """
    out = out or work_path(spark, "hashtags_used_together")
    baskets = stored(hashtags.tag_baskets(read_table(spark, root, "statuses")), "tag-baskets")
    n = baskets.count()
    hashtags.frequent_tag_sets(baskets, n, min_support).write.parquet(f"{out}/sets")
    hashtags.tag_rules(spark.read.parquet(f"{out}/sets"), n, min_confidence).write.parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def mention_reach(spark: SparkSession, root: str) -> DataFrame:
    """How large each mentioned account was known to be when it was mentioned."""
    statuses = read_table(spark, root, "statuses")
    return reach.latest_before(reach.mentions(statuses), reach.follower_sightings(statuses, read_table(spark, root, "profiles")))


def ingest_feed_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse raw feed lines; write valid statuses, quarantined lines and delete notices.

    Returns the valid statuses.
    """
    out = out or work_path(spark, "feed_ingest")
    parsed = feed.parse_feed_lines(read_table(spark, root, "feed_lines")).persist()
    try:
        feed.quarantine(parsed).write.parquet(f"{out}/quarantine")
        feed.delete_notices(parsed).write.parquet(f"{out}/deletes")
        feed.valid_statuses(parsed).write.parquet(f"{out}/statuses")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/statuses")


FLATTEN_STATUSES_SQL = """
SELECT status_id, created_at, received_at, lang, text, "user".id AS userid,
       "user".screen_name AS screen_name, "user".followers_count AS followers_count,
       "user".friends_count AS friends_count,
       coalesce(list_transform(entities.hashtags, lambda h: lower(h.text)), []) AS hashtags,
       "user".location AS location,
       coalesce(list_transform(entities.user_mentions, lambda m: m.id), []) AS mention_ids
FROM statuses
"""

INGEST_FILTER_COUNTS_SQL = """
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE lang = 'en')::BIGINT AS after_lang,
       count(*) FILTER (WHERE lang = 'en' AND "user".followers_count > 3)::BIGINT AS after_followers,
       count(*) FILTER (WHERE lang = 'en' AND "user".followers_count > 3
                        AND "user".protected = false)::BIGINT AS after_public,
       count(*) FILTER (WHERE lang = 'en' AND "user".followers_count > 3
                        AND "user".protected = false AND contains(text, '#'))::BIGINT AS after_hash
FROM statuses
"""

RUNNING_COUNT_SQL = """
WITH b AS (
  SELECT date_trunc('second', received_at) AS batch_start,
         count(*) FILTER (WHERE lang = 'en' AND "user".followers_count > 3
                          AND "user".protected = false AND contains(text, '#'))::BIGINT AS n
  FROM statuses GROUP BY 1
)
SELECT batch_start, n, (sum(n) OVER (ORDER BY batch_start))::BIGINT AS total FROM b
"""

TOP_HASHTAGS_SQL = """
WITH u AS (SELECT lower(unnest(entities.hashtags).text) AS hashtag FROM statuses),
c AS (SELECT hashtag, count(*)::BIGINT AS uses FROM u GROUP BY hashtag)
SELECT (row_number() OVER (ORDER BY uses DESC, hashtag))::INT AS rank, hashtag, uses
FROM c ORDER BY uses DESC, hashtag LIMIT 100
"""

AUTHOR_ACTIVITY_SQL = """
SELECT "user".id AS userid, count(*)::BIGINT AS statuses,
       count(DISTINCT status_id)::BIGINT AS distinct_statuses,
       sum(coalesce(len(entities.hashtags), 0))::BIGINT AS hashtag_uses,
       min(created_at) AS first_post, max(created_at) AS last_post
FROM statuses GROUP BY 1
"""

# Valid status lines of feed_lines with their typed fields, as a CTE named
# ``parsed``: a JSON object (after trimming white space) that is not a delete
# notice and has a string text, a created_at in feed format, a user object with
# an integer id, and a status id (decimal id_str, else integer id).  Fields of
# the wrong JSON type are null.
FEED_STATUSES_CTE_SQL = """
trimmed AS (
  SELECT file_name, line_no,
         trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
  FROM feed_lines
),
obj AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(s, '{') AND json_valid(s) THEN s::JSON END AS v
  FROM trimmed
),
fields AS (
  SELECT file_name, line_no, v,
         CASE WHEN json_type(v, '$.id_str') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(v, '$.id_str'), '[0-9]+')
              THEN try_cast(json_extract_string(v, '$.id_str') AS BIGINT) END AS id_from_str,
         CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(v, '$.id') AS BIGINT) END AS id_from_int,
         CASE WHEN json_type(v, '$.created_at') = 'VARCHAR'
              THEN json_extract_string(v, '$.created_at') END AS created_raw,
         CASE WHEN json_type(v, '$.text') = 'VARCHAR'
              THEN json_extract_string(v, '$.text') END AS text,
         CASE WHEN json_type(v, '$.user.id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(v, '$.user.id') AS BIGINT) END AS user_id
  FROM obj WHERE v IS NOT NULL AND coalesce(json_type(v, '$.delete'), '') <> 'OBJECT'
),
parsed AS (
  SELECT file_name, line_no,
         coalesce(id_from_str, id_from_int) AS status_id,
         CASE WHEN regexp_full_match(created_raw,
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) '
                || '[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}')
              THEN try_strptime(substr(created_raw, 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at,
         CASE WHEN json_type(v, '$.lang') = 'VARCHAR' THEN json_extract_string(v, '$.lang') END AS lang,
         text,
         {'id': user_id,
          'screen_name': CASE WHEN json_type(v, '$.user.screen_name') = 'VARCHAR'
                              THEN json_extract_string(v, '$.user.screen_name') END,
          'followers_count': CASE WHEN json_type(v, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
                                  THEN try_cast(json_extract_string(v, '$.user.followers_count') AS INTEGER) END,
          'friends_count': CASE WHEN json_type(v, '$.user.friends_count') IN ('BIGINT', 'UBIGINT')
                                THEN try_cast(json_extract_string(v, '$.user.friends_count') AS INTEGER) END,
          'location': CASE WHEN json_type(v, '$.user.location') = 'VARCHAR'
                           THEN json_extract_string(v, '$.user.location') END,
          'protected': CASE WHEN json_type(v, '$.user.protected') = 'BOOLEAN'
                            THEN json_extract_string(v, '$.user.protected') = 'true' END} AS "user",
         CASE WHEN json_type(v, '$.entities') = 'OBJECT' THEN
           {'hashtags': CASE WHEN json_type(v, '$.entities.hashtags') = 'ARRAY'
                             THEN from_json(json_extract(v, '$.entities.hashtags'), '[{"text": "VARCHAR"}]') END,
            'user_mentions': CASE WHEN json_type(v, '$.entities.user_mentions') = 'ARRAY'
                                  THEN from_json(json_extract(v, '$.entities.user_mentions'), '[{"id": "BIGINT"}]') END}
         END AS entities
  FROM fields
  WHERE text IS NOT NULL AND user_id IS NOT NULL AND json_type(v, '$.user') = 'OBJECT'
)
"""

INGEST_FEED_LINES_SQL = f"""
WITH {FEED_STATUSES_CTE_SQL}
SELECT file_name, line_no, status_id, created_at, lang, text, "user", entities
FROM parsed WHERE status_id IS NOT NULL AND created_at IS NOT NULL
"""

MENTION_REACH_SQL = """
WITH asked AS (
  SELECT status_id, m.id AS mentioned_id, min(created_at) AS posted_at
  FROM (SELECT status_id, created_at, unnest(entities.user_mentions) AS m FROM statuses) WHERE m.id IS NOT NULL GROUP BY ALL
), seen AS (
  SELECT "user".id AS userid, created_at AS seen_at, "user".followers_count AS followers_count FROM statuses
  UNION ALL SELECT userid, fetched_at, followers_count FROM profiles
), known AS (
  SELECT userid, seen_at, max(followers_count) AS followers_count FROM seen WHERE followers_count IS NOT NULL GROUP BY ALL
)
SELECT status_id, mentioned_id, posted_at, k.seen_at, k.followers_count
FROM asked a ASOF LEFT JOIN known k ON a.mentioned_id = k.userid AND a.posted_at >= k.seen_at
"""
