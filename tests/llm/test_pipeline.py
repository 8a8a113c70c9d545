"""The whole corpus pipeline on a small table with planted rows, all made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """A folder with documents, labels and a benchmark; ids from 10,000,000 on are planted."""
    folder, source = str(tmp_path_factory.mktemp("corpus")), f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    rng = random.Random(17)
    base = [r.text for r in docs.join(spark.read.parquet(f"{source}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id").where("lang = 'en' and n_chars > 1500").orderBy("doc_id").limit(3).collect()]
    passage = sentence(rng, 30)
    planted = [(10_000_000, base[0]), (10_000_001, f"{base[1]}\n{passage}"), (None, f"{base[2]}\n{passage} end"), (10_000_002, None), (10_000_003, "")]
    rows = spark.createDataFrame([(i, t, "en", "src1", len(t or "")) for i, t in planted], docs.schema)
    docs.unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    items.select("item_id", "text").limit(0).unionByName(spark.createDataFrame([("1", passage)], "item_id string, text string").select(F.col("item_id").cast(items.schema["item_id"].dataType), "text")).write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_stages_keep_the_columns_and_their_decisions_take_effect(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        assert 0.3 * before < docs.count() <= before, name
        before = docs.count()
    assert docs.where(F.col("text").contains(passage)).count() == 0
    assert docs.where("n_chars != length(text)").count() == 0
    texts = [r.text for r in docs.where("text != ''").select("text").collect()]
    assert len(set(texts)) == len(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packed_sequences_are_gapless(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus[0])
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in filled] == list(range(len(filled))) and all(r.n == r.end for r in filled)
    assert all(r.n == 2048 for r in filled[:-1])
    documents = pieces.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert documents == sum(r.n for r in filled)
