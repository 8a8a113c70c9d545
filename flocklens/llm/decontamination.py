"""Finds benchmark passages in training documents and removes them.

Benchmark texts become windows of ``n`` consecutive words, kept in a hash set
that every task holds.  A document's windows are hashed all at once; those found
in the set are compared word for word before they count.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flocklens.llm.shared import WordHasher, char_class, mix, stored, text_slices
from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Benchmark windows that tasks hold at once; a larger benchmark is scanned for in several rounds.
WINDOWS_AT_ONCE = 300_000
WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
SPANS = "array<struct<first:int,last:int,start:int,end:int>>"
FOUND = f"_words long, _spans {SPANS}, _items array<string>"


def _window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; runs that cross into another text are the caller's to leave out."""
    total = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return mix(total)


def _window_text(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e] for s, e in zip(starts.tolist(), ends.tolist())).lower()


def _benchmark_windows(n: int):
    """Arrow task: ``(item, size, hash, words)`` of every window of the benchmark texts."""

    def run(batches):
        hasher = WordHasher(char_class(WORD_BYTES))
        for batch in batches:
            items = batch.column(0).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                words, starts, ends, bounds = hasher(data, offsets)
                raw, rows = data.tobytes(), []
                for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
                    size = min(n, hi - lo)
                    for k, h in enumerate(_window_hashes(words[lo:hi], size).view(np.int64).tolist() if size else ()):
                        rows.append((items[first + i], size, h, _window_text(raw, starts[lo + k : lo + k + size], ends[lo + k : lo + k + size])))
                if rows:
                    item, size, h, text = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item, pa.string()), pa.array(size, pa.int32()), pa.array(h, pa.int64()), pa.array(text, pa.binary())],
                        names=["item", "size", "hash", "words"],
                    )

    return run


def _merged(spans: list[tuple]) -> list[tuple]:
    """Spans sorted, with overlapping or touching ones joined."""
    out = []
    for s in sorted(spans):
        if out and s[0] <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]), out[-1][2], max(out[-1][3], s[3]))
        else:
            out.append(tuple(s))
    return out


def _scan(windows):
    """Arrow task: adds what these windows hit to the words, spans and items of each row."""

    def run(batches):
        hasher = WordHasher(char_class(WORD_BYTES))
        known: dict[int, dict[bytes, list[str]]] = {}
        for size, text, items in windows.value:
            known.setdefault(size, {})[text] = items
        tables = {}
        for size, texts in known.items():
            joined = [t + b"\n" for t in texts]
            words, _, _, bounds = hasher(np.frombuffer(b"".join(joined), dtype=np.uint8), np.cumsum([0, *map(len, joined)]))
            hashes = np.unique(_window_hashes(words, size)[bounds[:-1]])
            filled = np.zeros(1 << 22, dtype=bool)
            filled[hashes & np.uint64(len(filled) - 1)] = True
            tables[size] = hashes, filled
        for batch in batches:
            previous = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            for first, data, offsets in text_slices(batch.column(1)):
                words, starts, ends, bounds = hasher(data, offsets)
                found: dict[int, tuple[list, set]] = {}
                raw = data.tobytes()
                for size, (hashes, filled) in tables.items():
                    own = _window_hashes(words, size)
                    hits = np.flatnonzero(filled[own & np.uint64(len(filled) - 1)])
                    hits = hits[np.isin(own[hits], hashes)]
                    rows = np.searchsorted(bounds, hits, side="right") - 1
                    inside = hits + size <= bounds[rows + 1]
                    for i, row in zip(hits[inside].tolist(), rows[inside].tolist()):
                        if (items := known[size].get(_window_text(raw, starts[i : i + size], ends[i : i + size]))) is not None:
                            spans, names = found.setdefault(row, ([], set()))
                            spans.append((i - bounds[row], i - bounds[row] + size - 1, starts[i] - offsets[row], ends[i + size - 1] - offsets[row]))
                            names.update(items)
                spans, names = [], []
                for row in range(len(offsets) - 1):
                    old_spans, old_names = previous[first + row]
                    if row in found:
                        # Bytes that continue a character don't count.
                        chars = np.concatenate(([0], np.cumsum((data[offsets[row] : offsets[row + 1]] & 0xC0) != 0x80)))
                        new = [(int(a), int(b), int(chars[s]), int(chars[e])) for a, b, s, e in _merged(found[row][0])]
                        spans.append([dict(zip(("first", "last", "start", "end"), s)) for s in _merged(new + [tuple(s.values()) for s in old_spans or ()])])
                        names.append(sorted(found[row][1].union(old_names or ())))
                    else:
                        spans.append(old_spans or [])
                        names.append(old_names or [])
                span = pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(spans)), pa.array(np.diff(bounds)), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))],
                    names=["_row", "_words", "_spans", "_items"],
                )

    return run


def _with_hits(docs: DataFrame, row: Column, text: Column, items: DataFrame, n: int) -> DataFrame:
    """``(_row, _words, _spans, _items)`` for every row of ``docs``; ``row`` may be any column and need not be unique.

    ``items`` has the benchmark's ``item`` ids and ``text``.
    """
    spark = docs.sparkSession
    windows = stored(
        items.mapInArrow(_benchmark_windows(n), "item string, size int, hash long, words binary")
        .groupBy("size", "hash", "words").agg(F.collect_set("item").alias("items")),
        "benchmark-windows",
    )
    rounds = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    empty = F.lit(None)
    state = docs.select(row.alias("_row"), text.cast("string").alias("_text"), empty.cast(SPANS).alias("_spans"), empty.cast("array<string>").alias("_items"))
    if rounds > 1:  # later rounds add to the rows of the earlier ones, which need a number of their own
        state = state.withColumns({"_id": F.col("_row"), "_row": F.monotonically_increasing_id()})
        state = stored(state, "benchmark-documents")
    schema = StructType([StructField("_row", state.schema["_row"].dataType), *StructType.fromDDL(FOUND)])
    for k in range(rounds):
        block = windows.where(F.pmod("hash", F.lit(rounds)) == k).select("size", "words", "items").collect()
        held = spark.sparkContext.broadcast([(r["size"], bytes(r["words"]), list(r["items"])) for r in block])
        found = state.select("_row", "_text", "_spans", "_items").mapInArrow(_scan(held), schema)
        if rounds > 1:
            found = stored(found, "benchmark-found")
            state = state.drop("_spans", "_items").join(found.select("_row", "_spans", "_items"), "_row")
    if rounds > 1:
        found = found.join(state.select("_row", "_id"), "_row").withColumn("_row", F.col("_id")).drop("_id")
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", n: int = 10) -> DataFrame:
    """``(id_col, n_words, n_hit, items, spans)`` for every row of ``docs``.

    Words are runs of ASCII letters and digits and of all non-ASCII
    characters, with ``A-Z`` lower-cased.  A window is ``n`` consecutive words
    of a benchmark item, or the whole item if it is shorter; a document word
    inside any occurrence of a window is hit.  ``items`` are the sorted ids, as
    strings, of the items that occur, ``spans`` the hit stretches as word numbers
    and character positions.  Null texts have no words.  The windows of an item
    without an id hit words but are not listed.  Rows are never merged or dropped,
    and other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    return _with_hits(docs, F.col(id_col), F.col(text_col), items, n).select(
        F.col("_row").alias(id_col), F.col("_words").alias("n_words"), _hit_words().alias("n_hit"), F.col("_items").alias("items"), F.col("_spans").alias("spans"),
    )


def _hit_words() -> Column:
    return F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", n: int = 10) -> DataFrame:
    """``docs`` without benchmark passages, in its own columns.

    Hit stretches are cut out of the text; a document of which more than
    ``drop_share`` of the words are hit goes as a whole.  Other documents stay as
    they are.  Each row is judged by its own text, so ids may repeat or be missing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    found = _with_hits(docs, F.struct("*"), F.col(text_col), items, n)
    text, spans = F.col("_row")[text_col], F.col("_spans")
    # What stays is the text between one stretch's end and the next one's start.
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    rest = F.transform(F.arrays_zip(begins.alias("b"), stops.alias("s")), lambda x: F.substring(text, x["b"] + 1, x["s"] - x["b"]))
    cleaned = F.when(F.size(spans) == 0, text).otherwise(F.array_join(rest, ""))
    return found.where(_hit_words() <= drop_share * F.col("_words")).select(*[(cleaned if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ``benchmark`` passages, and of which items."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )
