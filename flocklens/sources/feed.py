"""Raw landed feed lines to typed statuses.

Each line should be one JSON status object as a feed service emits it.  Lines
are parsed into Spark's ``VARIANT`` type, which keeps each value's JSON type,
so a field of the wrong type can be told apart from a missing one without
leaving the JVM.  Lines that are not valid status records go to a quarantine
table with a reason; delete notices are kept apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.schemas import ENTITIES

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# 'EEE MMM dd HH:mm:ss +0000 yyyy' with English names, always UTC.
_CREATED_AT_SHAPE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"
)
# Spark parses no day names, so the day is checked by the shape above and
# the rest of the text is parsed.
_CREATED_AT_PATTERN = "MMM dd HH:mm:ss xx yyyy"


def _json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _typed(v: Column, path: str, json_types: list[str], spark_type: str) -> Column:
    """The value at ``path`` when its JSON type is one of ``json_types``, else null."""
    return F.when(_json_type(v, path).isin(json_types), F.try_variant_get(v, path, spark_type))


def _is_object(v: Column, path: str) -> Column:
    return F.coalesce(_json_type(v, path).startswith("OBJECT"), F.lit(False))


def _whole_json(text: Column) -> Column:
    """The parsed text, or null unless all of it is one JSON value.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first of two array elements; the second is a hash of
    the text, which trailing text can't put in its place.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(alone & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parse: ``file_name, line_no, kind, reason`` plus status fields.

    ``line`` keeps the raw text of invalid lines only.

    ``kind`` is ``status``, ``delete`` or ``invalid``; ``reason`` explains an
    invalid line.  Use :func:`valid_statuses`, :func:`quarantine` and
    :func:`delete_notices` to split the result; persist it first when taking
    more than one part, so the lines are parsed once for all of them.
    """
    # A repeated key is valid JSON; its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    v = F.col("_v")
    id_str = _typed(v, "$.id_str", ["STRING"], "string")
    status_id = F.coalesce(
        F.when(id_str.rlike(r"^[0-9]+\z"), id_str.try_cast("bigint")),
        _typed(v, "$.id", _INTEGER_TYPES, "bigint"),
    )
    created_raw = _typed(v, "$.created_at", ["STRING"], "string")
    created_at = F.when(
        created_raw.rlike(_CREATED_AT_SHAPE),
        F.try_to_timestamp(F.substring(created_raw, 5, 100), F.lit(_CREATED_AT_PATTERN)),
    )
    text = _typed(v, "$.text", ["STRING"], "string")
    user_id = _typed(v, "$.user.id", _INTEGER_TYPES, "bigint")
    user = F.struct(
        user_id.alias("id"),
        _typed(v, "$.user.screen_name", ["STRING"], "string").alias("screen_name"),
        _typed(v, "$.user.followers_count", _INTEGER_TYPES, "int").alias("followers_count"),
        _typed(v, "$.user.friends_count", _INTEGER_TYPES, "int").alias("friends_count"),
        _typed(v, "$.user.location", ["STRING"], "string").alias("location"),
        _typed(v, "$.user.protected", ["BOOLEAN"], "boolean").alias("protected"),
    )
    hashtags = F.when(
        _json_type(v, "$.entities.hashtags").startswith("ARRAY"),
        F.transform(
            F.try_variant_get(v, "$.entities.hashtags", "array<variant>"),
            lambda x: F.struct(_typed(x, "$.text", ["STRING"], "string").alias("text")),
        ),
    )
    mentions = F.when(
        _json_type(v, "$.entities.user_mentions").startswith("ARRAY"),
        F.transform(
            F.try_variant_get(v, "$.entities.user_mentions", "array<variant>"),
            lambda x: F.struct(_typed(x, "$.id", _INTEGER_TYPES, "bigint").alias("id")),
        ),
    )
    entities = F.when(
        _is_object(v, "$.entities"),
        F.struct(hashtags.alias("hashtags"), mentions.alias("user_mentions")),
    ).cast(ENTITIES)
    is_object = trimmed.startswith("{") & v.isNotNull()
    is_delete = is_object & _is_object(v, "$.delete")
    reason = (
        F.when(trimmed == "", "empty line")
        .when(~is_object, "not a JSON object")
        .when(is_delete, None)
        .when(text.isNull(), "text missing or not a string")
        .when(created_raw.isNull(), "created_at missing or not a string")
        .when(created_at.isNull(), "created_at not in feed format")
        .when(~_is_object(v, "$.user"), "user missing or not an object")
        .when(user_id.isNull(), "user id missing or not an integer")
        .when(status_id.isNull(), "status id missing or malformed")
    )
    kind = (
        F.when(F.col("_delete"), "delete")
        .when(F.col("reason").isNull(), "status")
        .otherwise("invalid")
    )
    # The parsed value comes out of a one-element explode: a filter on ``kind``
    # cannot be pushed below a generator's output, so the line is parsed once
    # even when the result is split without being persisted.
    parsed = lines.select(
        "file_name", "line_no", "line", F.explode(F.array(_whole_json(trimmed))).alias("_v")
    ).select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        is_delete.alias("_delete"),
        status_id.alias("status_id"),
        created_at.alias("created_at"),
        _typed(v, "$.lang", ["STRING"], "string").alias("lang"),
        text.alias("text"),
        user.alias("user"),
        entities.alias("entities"),
        _typed(v, "$.delete.status.id", _INTEGER_TYPES, "bigint").alias("deleted_status_id"),
        _typed(v, "$.delete.status.user_id", _INTEGER_TYPES, "bigint").alias("deleted_user_id"),
    )
    # Only the quarantine needs the raw text, so valid lines and delete notices
    # drop it: a persisted parse then holds no second copy of the feed.
    return (
        parsed.withColumn("kind", kind)
        .withColumn("line", F.when(F.col("kind") == "invalid", F.col("line")))
        .drop("_delete")
    )


def valid_statuses(parsed: DataFrame) -> DataFrame:
    """Typed statuses of the valid lines, repeats kept."""
    return parsed.where(F.col("kind") == "status").select(
        "file_name", "line_no", "status_id", "created_at", "lang", "text", "user", "entities"
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not status records, with the reason."""
    return parsed.where(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


def delete_notices(parsed: DataFrame) -> DataFrame:
    """Delete notices: the status and user they retract."""
    return parsed.where(F.col("kind") == "delete").select(
        "file_name", "line_no", F.col("deleted_status_id").alias("status_id"),
        F.col("deleted_user_id").alias("user_id"),
    )
