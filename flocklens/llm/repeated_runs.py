"""Finds stretches of a text that repeat themselves, such as looping output or copied menus, and collapses them.

A run is a stretch of words that repeats with some period at least twice and
cannot be made longer.  Stretches of 1, 2, 4, 8 ... words get a name each, equal
stretches the same one, by pairing the names of their halves.  Where a stretch
occurs again within twice its length, the distance is a possible period.
Comparing names, longest first, then shows how far the repetition reaches.
"""

import sys
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.shared import WordHasher, char_class, mix, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = ~char_class(b" \t\n\v\f\r")
MIN_LENGTH = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def _renamed(keys: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """A name for each of ``n`` places: below ``n`` and shared if the key at a place occurs again, else its own."""
    names = np.arange(n, 2 * n)
    _, rank, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[rank] > 1
    names[places[again]] = rank[again]
    return names


def stretch_names(first: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4 ... words from each place on, as long as some stretch occurs twice."""
    n, levels = len(first), [first]
    while True:
        names, half = levels[-1], 1 << (len(levels) - 1)
        places = np.flatnonzero(names[: max(n - half, 0)] < n)
        places = places[names[places + half] < n]
        names = _renamed(names[places] * n + names[places + half], places, n)
        if not (names < n).any():
            return levels
        levels.append(names)


def possible_periods(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, periods)`` at which stretches of ``size`` words occur again within ``2 * size`` words.

    Occurrences at equal distances form a progression.  Within one, only the next
    occurrence can be a new smallest period.  Beyond it, one end of the
    distance can be taken to be the first or last of its progression.
    """
    places = np.flatnonzero(names < len(names))
    places = places[np.argsort(names[places], kind="stable")]
    if len(places) < 2:
        return places[:0], places[:0]
    # Distance to the next occurrence, or 0 if there is none near enough.
    gaps = np.append(np.diff(places), 0)
    gaps[:-1][np.diff(names[places]) != 0] = 0
    gaps[gaps > 2 * size] = 0
    changes = np.diff(gaps, prepend=-1) != 0
    block, starts = np.cumsum(changes) - 1, np.flatnonzero(changes)
    # The last occurrence of the progression that goes on from each one, and the first of that which leads to it.
    here, follows = np.arange(len(places)), gaps > 0
    last = np.where(follows, np.append(starts[1:], 0)[block], here)
    preceded = np.append(False, follows[:-1])
    first = np.where(preceded, starts[np.append(0, block[:-1])], here)

    near = np.flatnonzero(follows)
    found = [(places[near], gaps[near])]
    for goes_on, end, step in ((follows, last, 1), (preceded, first, -1)):
        own = np.flatnonzero(goes_on)
        other = own
        while len(own):
            at_end = end[other] == other
            own, other, at_end = (x[~at_end | goes_on[other]] for x in (own, other, at_end))
            other = np.where(at_end, other + step, end[other])
            distance = np.abs(places[other] - places[own])
            own, other, distance = (x[distance <= 2 * size] for x in (own, other, distance))
            found.append((np.minimum(places[own], places[other]), distance))
    at, period = (np.concatenate(x) for x in zip(*found))
    # Neighbouring places with the same period belong to the same run, so the first of them will do.
    keys = np.unique(period * len(names) + at)
    keys = keys[np.diff(keys, prepend=-2) != 1]
    return keys % len(names), keys // len(names)


def find_runs(first: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period; ``first`` names the single words."""
    levels = stretch_names(first)
    n = len(first)
    at, period = (np.concatenate(x) for x in zip(*[possible_periods(names, 1 << k) for k, names in enumerate(levels)]))
    low, high = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        names, size = levels[k], 1 << k
        ahead = high + period < n
        ahead[ahead] = names[high[ahead]] == names[high[ahead] + period[ahead]]
        high[ahead] += size
        behind = low >= size
        behind[behind] = names[low[behind] - size] == names[low[behind] - size + period[behind]]
        low[behind] -= size
    length = high + period - low
    runs = np.stack([low, length, period], axis=1)[length >= np.maximum(min_length, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats with multiples of its smallest period.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)] if len(runs) else runs


def _scan(min_length: int):
    def run(batches):
        hasher = WordHasher(WORD, fold_case=False)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, bounds = hasher(data, offsets)
                texts = len(bounds) - 1
                # All texts of a slice are searched as one, with a word of its own after each; equal words of different texts differ.
                text = np.repeat(np.arange(texts), np.diff(bounds))
                ends = bounds[1:] + np.arange(texts)
                keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                found = find_runs(_renamed(keys, np.arange(len(hashes)) + text, len(hashes) + texts), min_length)
                of = np.searchsorted(ends, found[:, 0])
                begins = np.append(0, ends[:-1] + 1)

                marks = np.zeros(len(hashes) + texts + 1, dtype=np.int64)
                np.add.at(marks, found[:, 0] + found[:, 2], 1)
                np.add.at(marks, found[:, 0] + found[:, 1], -1)
                kept, collapsed = np.cumsum(marks) == 0, []
                repeats = np.bincount(of, minlength=texts)
                for k in range(texts):
                    words = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    collapsed.append(b" ".join(compress(words, kept[begins[k] : ends[k]].tolist()) if repeats[k] else words))

                columns = [pa.array(x) for x in (found[:, 0] - begins[of], found[:, 1], found[:, 2])]
                runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(repeats)), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts), pa.array(np.diff(bounds)), runs, pa.array(collapsed, pa.string())], names=["id", "n_words", "runs", "collapsed"]
                )

    return run


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``(id_col, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists, by start, the stretches of at least ``min_length`` words that repeat with
    their smallest ``period`` at least twice; ``start`` counts words from 0.  ``collapsed``
    keeps the first period of each run and all words outside runs, joined by single
    spaces.  A null, empty or blank text has no words and no runs.  Words are separated by
    ASCII white space and compared by 64-bit hashes, case included.  Repeated rows
    and rows without an id keep their own result row; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_scan(min_length), f"id long, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
