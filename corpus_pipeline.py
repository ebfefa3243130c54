"""Prepares a corpus for training: five stages from raw documents to a mixture of sources.

Each stage gets the documents that the one before it kept and returns those that it keeps, with
the columns of ``documents``. The last one returns the mixed training text. ``run`` stores every
stage's result in the session's shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.common import broadcast_if_small, stored
from ledgerfold.llm.decontamination import find_benchmark_passages, is_contaminated
from ledgerfold.llm.language_id import UNKNOWN, learn_languages, with_language
from ledgerfold.llm.mixing import mixed_texts
from ledgerfold.llm.ngram_join import similar_texts
from ledgerfold.llm.queries import SOURCE_WEIGHTS, table
from ledgerfold.llm.toxicity import learn_severity, with_toxicity


#: Rows that Spark reads, and hands to Python, at once. Texts can be long, and executors hold several batches.
ROWS_AT_ONCE = 250

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Makes the session read texts, and hand them to Python, in small batches, from this stage on."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", ROWS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters: NULL and empty texts, and those of digits or signs only.

    All others stay, and where ``lang`` is missing it becomes the language of their text. They stay
    too if no document is labelled, so that there is no language to learn.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = with_language(docs, model, into="__language")
    known = labelled.where(F.col("__language.name") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "__language.name")).select(*docs.columns)


@in_small_batches
def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, by a model fitted to the labelled ones. NULL and empty texts stay."""
    model = learn_severity(docs, table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, into="__toxicity").where("not __toxicity.toxic").select(*docs.columns)


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts: those that share 0.8 of their word 5-grams.

    Ids may be missing or repeated, so a row is known by its place in the files of ``docs``,
    which must be a table just read.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("__row")
    groups = similar_texts(docs.select(place, "text"), key="__row", n=5, percent=80)
    others = stored(groups.where("__row <> component").select("__row"), "copies")
    return docs.select("*", place).join(broadcast_if_small(others), "__row", "left_anti").select(*docs.columns)


@in_small_batches
def not_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark passages. NULL and empty texts stay."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), into="__shared")
    return found.where(~is_contaminated(F.col("__shared"))).select(*docs.columns)


@in_small_batches
def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text: blocks of all sources, mixed to their target shares. NULL and empty texts add no words."""
    return mixed_texts(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmarks", not_in_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the mixture."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
