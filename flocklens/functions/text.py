"""Text cleaning of statuses for topic modelling.

The cleaning is lower-casing, removal of the header block (everything before
the first blank line), tokenising into ASCII letter-digit runs of at least
four characters, and stop-word removal that keeps order and repeats.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters other than ASCII lower-case letters and digits ends a
# token; the text is lower-cased first.
TOKEN_SEPARATOR = "[^a-z0-9]+"
MIN_TOKEN_LENGTH = 4


def normalize_status(s: Column) -> Column:
    """Lower-cased status; a null status becomes a single space."""
    return F.lower(F.coalesce(s, F.lit(" ")))


def strip_header(s: Column) -> Column:
    """Drop the block before the first blank line and join the rest by one space.

    The text is split at every non-overlapping ``\\n\\n`` from left to right,
    trailing empty pieces are removed, the first piece is dropped and the rest
    are joined with a space.  Text without a blank line gives ``''``.
    """
    parts = F.split(s, "\n\n", -1)
    # 1-based position, in the reversed array, of the last non-empty piece.
    last_from_end = F.array_position(F.transform(F.reverse(parts), lambda p: p != ""), True)
    keep = F.when(last_from_end > 0, F.size(parts) - last_from_end + 1).otherwise(0)
    body = F.filter(parts, lambda p, i: (i >= 1) & (i < keep))
    return F.array_join(body, " ")


def tokenize(s: Column, min_length: int = MIN_TOKEN_LENGTH, pattern: str = TOKEN_SEPARATOR) -> Column:
    """Lower-case tokens of at least ``min_length`` characters, split at ``pattern``.

    The default pattern keeps ASCII letter-digit runs only.
    """
    pieces = F.split(F.lower(s), pattern)
    return F.filter(pieces, lambda t: F.length(t) >= min_length)


def remove_stopwords(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens in ``words``; order and repeats of the rest are kept.

    The words become a literal set, which Catalyst turns into a hash lookup
    (``INSET``), so the list must be small; callers check its size.
    """
    stop = sorted(set(words))
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stop))
