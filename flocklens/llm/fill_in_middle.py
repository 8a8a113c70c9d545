"""Rearranges documents so that a model learns to fill in a missing middle.

A document is cut at two random places between words, and its parts are written
as prefix, suffix, middle (psm) or suffix, prefix, middle (spm), each after its
mark.  Where the k-th word ends is answered by a learned index: straight lines
that stay within a few characters of all word ends, and the small differences
that are left.  It takes one or two bytes a word instead of eight.
"""

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm.shared import char_class, text_slices
from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
SPACE = char_class(b" \t\n\v\f\r")
# Characters by which a line may miss a word end; the differences then fit into one byte.
MAX_ERROR = 120


class OffsetIndex:
    """Exact offset of the k-th boundary from error-bounded straight lines and stored differences."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        """``offsets`` ascend; each line covers as many of them as stay within ``max_error`` of it."""
        firsts, slopes = [0], []
        n, step = len(offsets), 256
        while firsts[-1] < n:
            first = firsts[-1]
            low, high, last = -np.inf, np.inf, first + 1
            while last < n:
                # Slopes that keep every point so far within the error; they narrow until none is left.
                run = np.arange(1, min(step, n - last) + 1) + (last - 1 - first)
                rise = offsets[last : last + len(run)] - offsets[first]
                lows = np.maximum(np.maximum.accumulate((rise - max_error) / run), low)
                highs = np.minimum(np.minimum.accumulate((rise + max_error) / run), high)
                good = len(run) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
                if good:
                    low, high = lows[good - 1], highs[good - 1]
                last += good
                if good < len(run):
                    break
            slopes.append(0.0 if last == first + 1 else (low + high) / 2)
            firsts.append(last)
        self.firsts, self.slopes = np.array(firsts[:-1], dtype=np.int64), np.array(slopes, dtype=float)
        self.bases = offsets[self.firsts]
        left = offsets - self._predict(np.arange(n))
        self.left = left.astype(np.int8 if max_error < 127 else np.int64)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.left[ranks]


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ends, bounds)``: text i has the units that end at the bytes ``ends[bounds[i]:bounds[i + 1]]``.

    A unit is a word with the white space before it, or white space at the end of the text.
    """
    last = np.zeros(len(data), dtype=bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    space = SPACE[data]
    ends = np.flatnonzero(last | (~space & np.append(space[1:], False))) + 1
    return ends, np.searchsorted(ends, offsets, side="right")


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]


def _arrange(text: str, one: int, two: int, form: str) -> str:
    if form == "psm":
        return "".join((PREFIX, text[:one], SUFFIX, text[two:], MIDDLE, text[one:two]))
    return "".join((SUFFIX, text[two:], PREFIX, text[:one], MIDDLE, text[one:two]))


def _rearrange(seed: int, percent: int, spm_percent: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                ends, bounds = unit_ends(data, offsets)
                # Code points before each byte, since bytes 10xxxxxx only continue one.
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                index, begins = OffsetIndex(points[ends]), points[offsets]
                units = np.diff(bounds)
                draws = np.array([_draws(seed, i) for i in ids[first : first + len(units)]], dtype=np.int64)
                ranks = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
                # A cut after k units lies at the end of the k-th, or at the start of the text.
                cuts = np.zeros_like(ranks)
                cut = ranks > 0
                cuts[cut] = index[(ranks + bounds[:-1, None] - 1)[cut]] - np.broadcast_to(begins[:-1, None], ranks.shape)[cut]
                rows = []
                for k, text in enumerate(batch.column(1).slice(first, len(units)).to_pylist()):
                    if not text or draws[k, 2] % 100 >= percent or any(m in text for m in MARKS):
                        rows.append((int(units[k]), "plain", None, None, text or ""))
                        continue
                    form = "spm" if draws[k, 3] % 100 < spm_percent else "psm"
                    one, two = cuts[k].tolist()
                    rows.append((int(units[k]), form, one, two - one, _arrange(text, one, two, form)))
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(units)), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with the
    suffix first; which ones, and where they are cut, follows from ``seed`` and
    the id alone, so a rerun gives the same texts.  ``n`` counts the units between
    which a text may be cut.  Empty texts and those that contain a mark stay plain;
    a null text counts as empty.  Repeated rows give repeated results, and
    rows without an id are all cut by the same draw.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.mapInArrow(_rearrange(seed, percent, spm_percent), schema).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The document's text before it was rearranged."""
    rest, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after, before = lambda text, mark: F.substring_index(text, mark, -1), lambda text, mark: F.substring_index(text, mark, 1)
    psm = F.concat(after(before(rest, SUFFIX), PREFIX), middle, after(rest, SUFFIX))
    spm = F.concat(after(rest, PREFIX), middle, after(before(rest, PREFIX), SUFFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The form and cuts of every document in ``documents``, with digests of the new text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
