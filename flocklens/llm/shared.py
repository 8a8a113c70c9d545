"""Intermediate tables, and vectorised word hashing over Arrow string columns."""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.sources.tables import shuffles_freed, work_path

# Python tasks carry this code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A stored table of at most this many narrow rows may be broadcast (tens of MB).
BROADCAST_ROWS = 500_000
# Texts are hashed in slices of about this many bytes, so arrays stay small and in cache.
SLICE_BYTES = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It cuts the lineage so that a lost executor costs a re-read, and gives
    joins a plain scan on this side, which lets adaptive execution split hot keys.
    """
    path = work_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """A stored table with narrow rows, broadcast if its counted size allows; else a shuffle join is left to Spark."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def join_in_place(wide: DataFrame, narrow: DataFrame, key: str, how: str, rows: int | None = None) -> DataFrame:
    """``wide`` joined with a stored narrow table without a shuffle of its rows, which may hold whole texts.

    A narrow table that is too long for one broadcast is dealt into parts by ``key``, and ``wide`` is read once for each.
    ``rows`` is its length, if its rows should count by their size.
    """
    parts = max(1, -(-(narrow.count() if rows is None else rows) // BROADCAST_ROWS))
    part = lambda df, i: df if parts == 1 else df.where(F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(parts)) == i)
    return reduce(DataFrame.unionAll, [part(wide, i).join(F.broadcast(part(narrow, i)), key, how) for i in range(parts)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any bits of the result can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, offsets of the rows in them)`` for slices of a string column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def char_class(word: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(word, dtype=np.uint8)] = True
    return table


class WordHasher:
    """Hashes every word of a slice of texts at once.

    A word is a maximal run of ``word`` bytes inside one text, with ``A-Z``
    lower-cased unless ``fold_case`` is off.  Its hash is a polynomial over its bytes, read off a running
    sum, so the cost does not depend on the number of words.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, word: np.ndarray, fold_case: bool = True):
        self.word = word
        fold = np.arange(256, dtype=np.uint64)
        if fold_case:
            fold[65:91] += np.uint64(32)
        self.fold = fold + np.uint64(1)
        self.power = self.inverse = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            size = max(n, SLICE_BYTES + 1)
            step = np.full(size, self.BASE, dtype=np.uint64)
            back = np.full(size, pow(self.BASE, -1, 1 << 64), dtype=np.uint64)
            step[0] = back[0] = 1
            self.power, self.inverse = np.cumprod(step), np.cumprod(back)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(hashes, starts, ends, bounds)``: row i has the words ``bounds[i]:bounds[i + 1]``."""
        n = len(data)
        inside = self.word[data]
        cuts = offsets[:-1][offsets[:-1] < n]
        before = np.concatenate(([False], inside[:-1])) if n else inside
        before[cuts] = False
        after = np.concatenate((inside[1:], [False])) if n else inside
        after[cuts[cuts > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return self.between(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)

    def between(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches of ``data`` from ``starts`` to ``ends``."""
        self._grow(len(data) + 1)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(self.fold[data] * self.power[: len(data)])))
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])
