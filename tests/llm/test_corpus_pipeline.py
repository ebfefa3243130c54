import os

import corpus_pipeline
from corpus_pipeline import known_language, one_of_each_group

from ledgerfold.llm.common import stored


def test_a_copy_with_a_fifth_added_counts_as_near(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[:100]), " ".join(words), "another text of its own words"]
    documents = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "documents")
    kept = {row.doc_id for row in one_of_each_group(spark, documents, "").collect()}
    assert len(kept) == 2 and 2 in kept


def test_only_texts_without_letters_have_no_language(spark):
    texts = ["some words", "один", "12 + 3", "", None]
    for label in (None, "en"):
        rows = [(text, label) for text in texts]
        documents = spark.createDataFrame(rows, "text string, lang string")
        kept = known_language(spark, documents, "").collect()
        assert sorted(kept) == [("some words", label), ("один", label)]


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert kept.where("lang is null").count() == 0, name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0


def test_stages_take_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, stored(docs, "empty"), folder).count() == 0, name
