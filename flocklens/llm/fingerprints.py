"""SimHash fingerprints, and the search for fingerprints within a Hamming radius.

The terms of a text (pairs of neighbouring words) vote, weighted by how often they
occur, on each bit of a 128-bit fingerprint, so similar texts differ in few bits.
For the search a fingerprint is cut into blocks.  Within the radius two
fingerprints agree in whole blocks, so every choice of such blocks is a table in
which they share a key.
"""

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.shared import WordHasher, char_class, mix, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 128
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _vote(terms: np.ndarray) -> bytes:
    """Each term votes with all bits of its hash, by 1 + log(uses); a bit is set if more weight is for it."""
    terms, uses = np.unique(terms, return_counts=True)
    bits = np.unpackbits(np.stack([terms, mix(terms ^ np.uint64(0x5851F42D4C957F2D))], axis=1).view(np.uint8), axis=1)
    weights = (1 + np.log(uses)).astype(np.float32)
    return np.packbits(2 * (weights @ bits.astype(np.float32)) > weights.sum()).tobytes()


def _fingerprint(columns: int):
    def run(batches):
        hasher = WordHasher(~char_class(WHITE_SPACE))
        for batch in batches:
            out = [batch.column(0)]
            for k in range(1, columns + 1):
                prints = []
                for _, data, offsets in text_slices(batch.column(k)):
                    words, _, _, bounds = hasher(data, offsets)
                    pairs = mix(words[:-1] * np.uint64(31) + words[1:])
                    prints += [_vote(pairs[lo : hi - 1] if hi - lo > 1 else words[lo:hi]) if hi > lo else bytes(BITS // 8) for lo, hi in zip(bounds[:-1], bounds[1:])]
                out.append(pa.array(prints, pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=["row", *[f"f{k}" for k in range(1, columns + 1)]])

    return run


def with_fingerprints(docs: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """``(key, *names)``: a binary fingerprint for each text column, given as ``{name: column}``.

    Equal texts have equal fingerprints whatever else the row holds.  Words are
    split at ASCII white space and ``A-Z`` lower-cased; a text without words, or a
    null, has the fingerprint of all zeros.  ``key`` may be any column.
    """
    kind = dict(docs.dtypes)[key]
    schema = f"row {kind}, " + ", ".join(f"f{k + 1} binary" for k in range(len(texts)))
    found = docs.select(key, *[F.col(c).cast("string") for c in texts.values()]).mapInArrow(_fingerprint(len(texts)), schema)
    return found.toDF(key, *texts)


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two binary fingerprints."""
    half = lambda f, k: F.conv(F.hex(F.substring(f, 8 * k + 1, 8)), 16, -10).cast("long")
    return sum((F.bit_count(half(a, k).bitwiseXOR(half(b, k))) for k in range(BITS // 64)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the two texts' term weights, from 0 (nothing in common) to 1 (equal)."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(np.pi / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, agreeing: int = 2) -> DataFrame:
    """``(query, print, distance)``: every pair of distinct fingerprints at most ``radius`` bits apart.

    ``queries`` and ``prints`` have one distinct binary column each, ``query``
    and ``print``.  With ``radius + agreeing`` blocks, at least ``agreeing`` of them
    are untouched, so one table per choice of so many blocks finds every pair.
    """
    blocks = radius + agreeing
    cuts = [round(k * BITS / blocks / 4) for k in range(blocks + 1)]  # in hexadecimal digits
    tables = list(combinations(range(blocks), agreeing))

    def keyed(df: DataFrame, column: str) -> DataFrame:
        digits = F.hex(column)
        keys = [F.xxhash64(F.lit(t), *[F.substring(digits, cuts[b] + 1, cuts[b + 1] - cuts[b]) for b in chosen]) for t, chosen in enumerate(tables)]
        return df.select(column, F.explode(F.array(*keys)).alias("key"))

    return (
        keyed(queries, "query").join(keyed(prints, "print"), "key")
        .withColumn("distance", differing_bits(F.col("query"), F.col("print")))
        .where(F.col("distance") <= radius).select("query", "print", "distance").distinct()
    )
