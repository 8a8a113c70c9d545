"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as written Parquet.  All but the
last return the columns of ``documents``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.llm import decontamination, line_dedup, near_duplicates, packing, quality
from flocklens.llm.shared import join_in_place, stored
from flocklens.sources.tables import read_table


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after an edit of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), "text", "source", "lang")  # judged row by row, whatever their ids
    return quality.quality_scores(rows, model, F.col("source"), F.col("lang"), id_col="doc").where("keep").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that another one has; those left without text go."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    return _with_lengths(cleaned.where((F.col("removed_chunks") == 0) | (F.trim("text") != "")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = stored(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "pipeline-copies")
    return join_in_place(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _with_lengths(decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2,048; the tokenizer is found in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written to the shared folder first."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
