"""Packs tokenised documents into fixed-length training sequences by concatenating and cutting.

The first pass tokenises and counts: every document knows how many tokens
precede it in its partition.  Running sums over the partition totals (one row
per partition) turn that into a place in one endless stream of tokens, which the
second pass cuts every ``length`` tokens.  No token moves between tasks, and
only the very last sequence is short.
"""

import json
import os
import re
import string
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from flocklens.llm.shared import WordHasher, small_side, stored, text_slices
from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distinct word parts whose tokens a worker remembers (about 100 MB).
REMEMBERED = 800_000
# Texts encoded at once where words can't be told apart beforehand.
ROWS = 200
# Kinds of bytes: white space, letters, digits, marks that end a run of letters (an apostrophe may belong to it, as in
# "it's"), and the rest.
SPACE, LETTER, DIGIT, ENDING, OTHER = range(5)
KINDS = np.full(256, OTHER, dtype=np.uint8)
KINDS[33:127], KINDS[39] = ENDING, OTHER
for kind, characters in ((SPACE, string.whitespace), (LETTER, string.ascii_letters), (DIGIT, string.digits)):
    KINDS[list(characters.encode())] = kind


class PartEncoder:
    """Token ids of many texts, with every distinct word part encoded once.

    For a tokenizer that drops white space, a text's ids are those of its words in
    order.  Most such tokenizers also cut where a punctuation mark follows a letter, and around
    digits, and ignore the case of letters.  What holds is probed, and texts are cut into parts
    accordingly; if nothing holds, whole texts are encoded.  Parts are found and told apart by their hashes,
    for about a million bytes at once, so the tokenizer only ever sees new ones.
    """

    def __init__(self, spec: str, end_id: int):
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_str(spec)
        # Special tokens may stretch over several parts; texts that hold any are encoded whole.
        self.special = "|".join(re.escape(t["content"]) for t in json.loads(spec).get("added_tokens") or []) or None
        one, two, both, spaced, upper, lower = self.encode(["a,", "b", "a, b", "\n a, \t b ", "Ab É", "ab É"])
        self.by_word = one + two == both == spaced
        self.fold_case = upper == lower
        self.hasher = WordHasher(KINDS != SPACE, self.fold_case)
        # Whether to cut between two kinds of bytes.
        self.cuts = np.zeros((5, 5), dtype=bool)
        self.cuts[SPACE], self.cuts[:, SPACE] = True, True
        coarse = self.cuts.copy()
        self.cuts[DIGIT], self.cuts[:, DIGIT], self.cuts[LETTER, ENDING] = True, True, True
        self.finer = True
        self._forget()
        probes = ["It's I'LL, don't.' x9.5,a A--b", "''S #1!!a_b a'dd 's'", "3's 12,000th", "naïve, (É)", "e.g. i.e.) [x]"]
        if self.by_word:
            ids, sizes = self.by_part(*next(text_slices(pa.array(probes)))[1:])
            self.finer = ids.tolist() == [i for x in self.encode(probes) for i in (*x, end_id)]
            self.cuts = self.cuts if self.finer else coarse
            self._forget()

    def _forget(self) -> None:
        self.places, self.starts, self.ids = {}, array("q", [0, 1]), array("I", [self.end_id])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> Iterator[list[int]]:
        """Ids of new parts; a run of plain letters needs no more than the tokenizer's model."""
        plain = [self.finer and p.isascii() and p.isalpha() for p in parts]
        others = iter(self.encode([p for p, is_plain in zip(parts, plain) if not is_plain]))
        for part, is_plain in zip(parts, plain):
            yield [t.id for t in self.tokenizer.model.tokenize(part.lower() if self.fold_case else part)] if is_plain else next(others)

    def by_part(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, sizes)``: the ids of all texts, each followed by the end id, and their number per text."""
        if len(self.places) > REMEMBERED:
            self._forget()
        # A part starts where a text does, around white space, and at the finer cuts.
        kinds = KINDS[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = self.cuts.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        filled = kinds[edges[:-1]] != SPACE
        starts, ends = edges[:-1][filled], edges[1:][filled]
        bounds = np.searchsorted(starts, offsets)
        parts, example, which = np.unique(self.hasher.between(data, starts, ends), return_index=True, return_inverse=True)

        parts = parts.tolist()
        new = [k for k, h in enumerate(parts) if h not in self.places]
        texts = [data[starts[k] : ends[k]].tobytes().decode() for k in example[new]]
        for k, ids in zip(new, self._learn(texts)):
            self.places[parts[k]] = len(self.starts) - 1
            self.ids.extend(ids)
            self.starts.append(len(self.ids))

        # The end id has the first place; it goes behind the last part of each text.
        at = np.zeros(len(which) + len(bounds) - 1, dtype=np.int64)
        last = bounds[1:] + np.arange(len(bounds) - 1)
        word = np.ones(len(at), dtype=bool)
        word[last] = False
        at[word] = np.array([self.places[h] for h in parts], dtype=np.int64)[which]
        first = np.array(self.starts)
        sizes = first[at + 1] - first[at]
        ends = np.cumsum(sizes)
        ids = np.array(self.ids)[np.repeat(first[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids.astype("<u4"), np.diff(ends[last], prepend=0)

    def __call__(self, rows: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """``(row ids, token ids, sizes)`` for slices of ``rows``, which have an id and a text; their order may change."""
        texts = rows.column(1).fill_null("")
        whole = pa.array([True] * len(texts)) if not self.by_word else pc.match_substring_regex(texts, self.special) if self.special else pa.array([False] * len(texts))
        named, texts = rows.column(0).filter(pc.invert(whole)), texts.filter(pc.invert(whole))
        for first, data, offsets in text_slices(texts):
            yield named.slice(first, len(offsets) - 1), *self.by_part(data, offsets)
        rows = rows.filter(whole)
        for first in range(0, rows.num_rows, ROWS):
            some = rows.slice(first, ROWS)
            encoded = [ids + [self.end_id] for ids in self.encode(some.column(1).fill_null("").to_pylist())]
            yield some.column(0), np.array([i for ids in encoded for i in ids], dtype="<u4"), np.array([len(ids) for ids in encoded])


def _tokenise(held):
    def run(batches):
        # Broadcast values live as long as their worker; its first task puts the encoder there.
        if "encoder" not in held.value:
            held.value["encoder"] = PartEncoder(held.value["tokenizer"], held.value["end_id"])
        encoder, part, before = held.value["encoder"], TaskContext.get().partitionId(), 0
        for batch in batches:
            for names, ids, sizes in encoder(batch):
                ends = np.cumsum(sizes)
                offsets = np.concatenate(([0], 4 * ends)).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(np.full(len(sizes), part)), pa.array(before + ends - sizes), pa.array(sizes), tokens],
                    names=["id", "part", "before", "doc_tokens", "tokens"],
                )
                before += int(ends[-1])

    return run


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: ``(id_col, start, length, doc_tokens, sequence_id, offset, continues, ids)``.

    ``tokenizer`` is the path of a tokenizer file on the submitting machine.
    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone.  ``start`` counts the document's ids before the piece,
    ``offset`` is the piece's place in its sequence, ``continues`` marks a
    document cut at the end of the sequence, and ``ids`` holds the ids as
    little-endian unsigned 32-bit integers.  Repeated rows and rows without an
    id are packed like any other.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read(), "end_id": end_id})
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    tokens = stored(docs.mapInArrow(_tokenise(held), "id long, part long, before long, doc_tokens long, tokens binary"), "packing-tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    # One row per partition of the input, so a single ordered window is small.
    bases = stored(totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")), "packing-bases")
    size = F.lit(length)
    place = F.col("place")
    final = place + F.col("doc_tokens")

    def piece(k):
        low, high = F.greatest(place, k * size), F.least(final, (k + 1) * size)
        return F.struct(
            (low - place).alias("start"), (high - low).alias("length"), k.alias("sequence_id"), (low - k * size).alias("offset"),
            (high < final).alias("continues"),
            F.substring(F.col("tokens"), (4 * (low - place) + 1).cast("int"), (4 * (high - low)).cast("int")).alias("ids"),
        )

    return (
        tokens.join(small_side(bases), "part").withColumn("place", F.col("base") + F.col("before"))
        .select("id", "doc_tokens", F.explode(F.transform(F.sequence(F.floor(place / size), F.floor((final - 1) / size)), piece)).alias("p"))
        .select(F.col("id").alias(id_col), "p.start", "p.length", "doc_tokens", "p.sequence_id", "p.offset", "p.continues", "p.ids")
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, root, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continues")
