"""Codec between the collections' space-joined lists and typed arrays.

The stored collections keep lists as one string of pieces joined by a space.
Reading splits at single spaces, skips empty pieces and, for id lists, any
piece that is not a signed 64-bit decimal integer.  Order and repeats are
kept, ``''`` reads as ``[]`` and null stays null (null means "not fetched").
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece is an id when it is an optionally signed run of decimal digits that
# fits in a signed 64-bit integer (the range test is the try_cast below).
_ID_PATTERN = r"^[+-]?[0-9]+\z"


def _pieces(s: Column) -> Column:
    return F.filter(F.split(s, " "), lambda p: p != "")


def parse_tag_list(s: Column) -> Column:
    """Space-joined strings to ``array<string>``, case kept."""
    return _pieces(s)


def _as_id(p: Column) -> Column:
    return F.when(p.rlike(_ID_PATTERN), p.try_cast("bigint"))


def parse_id_list(s: Column) -> Column:
    """Space-joined ids to ``array<bigint>``; malformed pieces are skipped."""
    return F.filter(F.transform(_pieces(s), _as_id), lambda x: x.isNotNull())


def malformed_id_count(s: Column) -> Column:
    """Number of non-empty pieces of an id list that are not valid ids."""
    pieces = _pieces(s)
    return F.coalesce(
        F.size(pieces) - F.size(F.filter(F.transform(pieces, _as_id), lambda x: x.isNotNull())),
        F.lit(0),
    )


def join_list(a: Column) -> Column:
    """Array to its storage form: pieces joined by one space; ``[]`` gives ``''``."""
    return F.array_join(a.cast("array<string>"), " ")
