"""Column expressions: list codecs, entity extraction and text cleaning.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""
from flocklens.functions.lists import (
    join_list,
    malformed_id_count,
    parse_id_list,
    parse_tag_list,
)
from flocklens.functions.text import (
    normalize_status,
    remove_stopwords,
    strip_header,
    tokenize,
)

__all__ = [
    "join_list",
    "malformed_id_count",
    "parse_id_list",
    "parse_tag_list",
    "normalize_status",
    "remove_stopwords",
    "strip_header",
    "tokenize",
]
