"""Keeps documents worth training on, judged by their text and by where they come from.

Two linear classifiers, fitted on a bounded sample of labelled documents, give each
text the probability that it is well written and that it is toxic.  Their terms
are words, runs of punctuation, and word beginnings that different words of a
text share, which also tell on words too rare to be learned.  Hosts, and the
sections (paths) within them, get the mean probability of their documents, shrunk
towards the level above by as much as their number of documents is small against
the spread between sites.  The site's posterior then takes the place of the
overall rate in the document's own.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flocklens.llm.shared import WordHasher, char_class, mix, small_side, stored, text_slices
from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents that the classifiers are fitted on, at most, unless the caller says otherwise.
SAMPLE = 20_000
# Terms each classifier knows: the most telling ones by chi-square, of those in at least MIN_DOCUMENTS of the sample.
TERMS, MIN_DOCUMENTS = 1_000, 8
# A toxic text let through counts as much as this many others rejected for toxicity.
TOXIC_WEIGHT = 4.0
# Documents whose posterior is below this are rejected.
KEEP_FROM = 0.5
# Letters of a word beginning.
BEGINNINGS = (4, 5, 6)
WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
MARK_BYTES = bytes(b for b in range(0x21, 0x7F) if b not in WORD_BYTES)
SHAPES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!#$%&*|<>{}[]=_~^\\/@+", b"0123456789")


class TermReader:
    """Finds the terms and the shape of every text of a slice at once."""

    def __init__(self, known: np.ndarray | None = None):
        """``known``: the sorted terms to look for; None for all."""
        self.words, self.marks = WordHasher(char_class(WORD_BYTES)), WordHasher(char_class(MARK_BYTES))
        self.shapes = [char_class(s) for s in SHAPES]
        self.known = known
        if known is not None:
            self.filled = np.zeros(1 << 22, dtype=bool)
            self.filled[known & np.uint64(len(self.filled) - 1)] = True

    def _wanted(self, terms: np.ndarray) -> np.ndarray:
        """Positions of known terms."""
        if self.known is None:
            return np.arange(len(terms))
        maybe = np.flatnonzero(self.filled[terms & np.uint64(len(self.filled) - 1)])
        return maybe[np.isin(terms[maybe], self.known)]

    def shape(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: shares of capitals, marks and digits, and the logarithm of its length."""
        n = np.maximum(np.diff(offsets), 1)
        shares = [np.diff(np.concatenate(([0], np.cumsum(s[data])))[offsets]) / n for s in self.shapes]
        return np.stack([*shares, np.log10(n) / 5], axis=1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, term)`` of each text's terms, sorted and distinct."""
        # In UTF-8, accented Latin capitals are 32 below their small letters.
        accented = np.concatenate(([False], data[:-1] == 0xC3)) if len(data) else np.zeros(0, dtype=bool)
        data = data + np.uint8(32) * (accented & (data >= 0x80) & (data < 0x9F))
        words, starts, ends, bounds = self.words(data, offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        marks, _, _, mark_bounds = self.marks(data, offsets)
        mark_rows = np.repeat(np.arange(len(offsets) - 1), np.diff(mark_bounds))
        at, mark_at = self._wanted(words), self._wanted(marks)
        found = [(rows[at], words[at]), (mark_rows[mark_at], marks[mark_at])]
        letter = (data & 0xC0) != 0x80
        letters, number = np.append(np.flatnonzero(letter), len(data)), np.cumsum(letter) - 1
        for n in BEGINNINGS:
            stops = letters[np.minimum(number[starts] + n, len(letters) - 1)]
            longer = np.flatnonzero(stops < ends)
            begun = mix(self.words.between(data, starts[longer], stops[longer]) + np.uint64(n))
            at = self._wanted(begun)
            row, term, word = rows[longer[at]], begun[at], words[longer[at]]
            order = np.lexsort((word, term, row))
            row, term, word = row[order], term[order], word[order]
            same = (row[1:] == row[:-1]) & (term[1:] == term[:-1]) & (word[1:] != word[:-1])
            found.append((row[1:][same], term[1:][same]))
        row, term = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
        return row[new], term[new]


def _features(batches):
    """Arrow task: the columns after the text, then its terms (as strings) and its shape."""
    reader = TermReader()
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(0)):
            row, term = reader(data, offsets)
            n = len(offsets) - 1
            ends = pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32))
            terms = pa.ListArray.from_arrays(ends, pa.array(term.view(np.int64)).cast(pa.string()))
            shape = pa.array(reader.shape(data, offsets).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(c.slice(first, n) for c in batch.columns[1:]), terms, shape], names=["good", "toxic", "terms", "shape"])


@dataclass
class Classifier:
    """Weights of both classifiers, in columns: good quality, toxic. At most ``2 * TERMS`` terms, so tasks can hold it."""

    terms: np.ndarray
    weights: np.ndarray
    shape: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, reader: TermReader, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text, the probability that it is of good quality and not toxic."""
        row, term = reader(data, offsets)
        at = np.searchsorted(self.terms, term)
        sums = [np.bincount(row, self.weights[at, k], len(offsets) - 1) for k in range(2)]
        good, toxic = 1 / (1 + np.exp(-np.clip(np.stack(sums) + (reader.shape(data, offsets) @ self.shape + self.intercepts).T, -30, 30)))
        return good * (1 - toxic)


def _term_uses(rows: DataFrame, least: int) -> DataFrame:
    """``(term, df, good, toxic)``: how many texts have a term, and how many of them have each label."""
    uses = rows.select("good", "toxic", F.explode("terms").alias("term")).groupBy("term")
    return stored(uses.agg(F.count(F.lit(1)).alias("df"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).where(F.col("df") >= least), "quality-terms")


def _telling_terms(uses: DataFrame, label: str, n: int, rate: float) -> list[str]:
    """The ``TERMS`` terms whose presence says most about ``label``, by chi-square; of ``n`` texts a share of ``rate`` has it."""
    df = F.col("df")
    chi = (F.col(label) - df * rate) ** 2 / (df * (rate * (1 - rate)) * (1 - df / n))
    return [r["term"] for r in uses.where(df < n).orderBy(F.desc(chi), "term").limit(TERMS).collect()]


def fit_classifier(labelled: DataFrame, text_col: str = "text", good_col: str = "good", toxic_col: str = "toxic") -> Classifier | None:
    """Logistic regressions on which terms occur and on the text's shape; None without texts of good and of bad quality.

    ``labelled`` is the sample to learn from.  Rows without a quality label are left
    out, those without a toxicity label count as not toxic; without toxic texts
    none is taken for toxic.
    """
    rows = labelled.where(F.col(good_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(good_col).cast("double").alias("good"), F.coalesce(F.col(toxic_col).cast("double"), F.lit(0.0)).alias("toxic")
    )
    rows = stored(rows.mapInArrow(_features, "good double, toxic double, terms array<string>, shape array<double>"), "quality-features")
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("good").alias("good"), F.avg("toxic").alias("toxic")).first()
    if not seen["n"] or seen["good"] in (0, 1):
        return None
    uses = _term_uses(rows, min(MIN_DOCUMENTS, max(1, seen["n"] // 50)))
    labels = [label for label in ("good", "toxic") if 0 < seen[label] < 1]
    chosen = {label: _telling_terms(uses, label, seen["n"], seen[label]) for label in labels}
    vocabulary = sorted(set().union(*chosen.values()), key=lambda t: int(t) % (1 << 64))  # as unsigned numbers
    place = {t: k for k, t in enumerate(vocabulary)}
    weights, intercepts = np.zeros((len(vocabulary), 2)), np.array([0.0, -30.0])
    shape = np.zeros((len(SHAPES) + 1, 2))
    rows = rows.withColumn("shapes", array_to_vector("shape")).withColumn("weight", F.when(F.col("toxic") == 1, TOXIC_WEIGHT).otherwise(1.0))
    assembler = VectorAssembler(inputCols=["counts", "shapes"], outputCol="features")
    for label in labels:
        terms = chosen[label] or ["none"]  # Spark takes no empty vocabulary
        counter = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="counts").setBinary(True)
        regression = LogisticRegression(labelCol=label, regParam=0.0005, maxIter=60, standardization=False)
        if label == "toxic":
            regression.setWeightCol("weight")
        fitted = regression.fit(assembler.transform(counter.transform(rows)))
        found, k = fitted.coefficients.toArray(), ("good", "toxic").index(label)
        weights[[place[t] for t in chosen[label]], k] = found[: len(chosen[label])]
        shape[:, k], intercepts[k] = found[len(terms) :], fitted.intercept
    return Classifier(np.array([int(t) for t in vocabulary], dtype=np.int64).view(np.uint64), weights, shape, intercepts)


def _scored(held):
    """Arrow task: the columns after the text, then the probability that it is good."""

    def run(batches):
        model = held.value
        reader = TermReader(model.terms)
        for batch in batches:
            p = [model.probabilities(reader, data, offsets) for _, data, offsets in text_slices(batch.column(0))]
            if p:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(p))], names=["id", "host", "path", "p"])

    return run


def _between_sites(sites: DataFrame, n: str, mean: str, prior: Column) -> float:
    """Documents' worth of weight that the level above deserves, by the method of moments.

    Sites that differ no more than chance would have them need a strong prior.
    """
    m = sites.select(n, mean, prior.alias("prior")).agg(
        F.sum(F.col(n) * (F.col(mean) - F.col("prior")) ** 2).alias("spread"),
        F.sum(F.col(n) * F.col("prior") * (1 - F.col("prior"))).alias("noise"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("k"),
    ).first()
    if not m["n"] or not m["noise"]:
        return 1.0
    within = m["noise"] / m["n"]
    between = (m["spread"] - m["k"] * within) / m["n"]
    return min(1e6, within / between) if between > 1e-9 else 1e6


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``(host, path, n, host_rate, path_rate, rate)`` from ``(host, path, p)``, in one grouped pass.

    ``host_rate`` is shrunk towards the overall ``rate`` and ``path_rate`` towards
    its host's, so a site with few documents says little.
    """
    paths = stored(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("s")), "quality-paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s")), "quality-hosts")
    total = hosts.agg(F.sum("host_s").alias("s"), F.sum("host_n").alias("n")).first()
    rate = F.lit(min(0.999, max(0.001, total["s"] / total["n"])) if total["n"] else 0.5)
    weight = _between_sites(hosts.withColumn("m", F.col("host_s") / F.col("host_n")), "host_n", "m", rate)
    hosts = hosts.withColumn("host_rate", (F.col("host_s") + weight * rate) / (F.col("host_n") + weight))
    both = paths.join(hosts, F.equal_null(paths["host"], hosts["host"])).drop(hosts["host"])
    weight = _between_sites(both.withColumn("m", F.col("s") / F.col("n")), "n", "m", F.col("host_rate"))
    path_rate = (F.col("s") + weight * F.col("host_rate")) / (F.col("n") + weight)
    return both.select("host", "path", "n", "host_rate", path_rate.alias("path_rate"), rate.alias("rate"))


def quality_scores(docs: DataFrame, model: Classifier | None, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, p, host_rate, path_rate, posterior, keep)`` for every row of ``docs``.

    ``p`` is the probability that the text is good and not toxic, ``posterior`` the
    same after the evidence of its site.  Without a model everything is kept with
    null scores.  A null text is judged as an empty one; null hosts or paths form
    a site of their own.  Repeated rows keep a result row each.  ``id_col`` may be
    any column, also a whole row as a struct.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"))
    none = F.lit(None).cast("double")
    if model is None:
        return rows.select(F.col("id").alias(id_col), *[none.alias(c) for c in ("p", "host_rate", "path_rate", "posterior")], F.lit(True).alias("keep"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([rows.schema["id"], *StructType.fromDDL("host string, path string, p double")])
    scored = stored(rows.mapInArrow(_scored(held), schema), "quality-scores")
    sites = small_side(stored(site_posteriors(scored), "quality-sites"))
    logit = lambda p: F.log(F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6)) / (1 - F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))))
    evidence = logit(F.col("p")) + logit(F.col("path_rate")) - logit(F.col("rate"))
    same_site = F.equal_null(scored["host"], sites["host"]) & F.equal_null(scored["path"], sites["path"])
    return (
        scored.join(sites, same_site).withColumn("posterior", 1 / (1 + F.exp(-evidence)))
        .select(F.col("id").alias(id_col), "p", "host_rate", "path_rate", "posterior", (F.col("posterior") >= KEEP_FROM).alias("keep"))
    )


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """The classifier for ``docs``, from at most ``sample`` labelled ones, chosen by a hash of their id."""
    chosen = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality-labels")
    return fit_classifier(stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good", "toxic"), "quality-sample"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its ``source`` as the host and the language section within it as the path."""
    docs = read_table(spark, root, "documents")
    return quality_scores(docs, fit_on_labels(docs, read_table(spark, root, "labels")), F.col("source"), F.col("lang"))
