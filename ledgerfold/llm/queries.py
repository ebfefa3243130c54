"""The corpus operators applied to the whole tables of a corpus folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.decontamination import find_benchmark_passages, is_contaminated
from ledgerfold.llm.language_id import is_held_out, learn_languages, with_language
from ledgerfold.llm.license_scan import scan_licenses
from ledgerfold.llm.ngram_join import similar_texts
from ledgerfold.llm.quality import judge_quality
from ledgerfold.llm.substring_dedup import without_repeats
from ledgerfold.llm.token_counts import with_token_count
from ledgerfold.llm.top_k_search import highest_inner_products
from ledgerfold.llm.toxicity import learn_severity, with_toxicity
from ledgerfold.llm.url_filter import UrlRule, judge_urls

#: Verdict, host and start of the path of the URLs whose treatment is settled.
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

#: Weights of the sources of the mixture, in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in passages of 13 words that benchmark items share.

    A document counts as contaminated when at least a twentieth of its words do.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, table(spark, folder, "benchmark"), into="c")
    return found.select(
        "doc_id",
        "c.n_words",
        "c.n_hit",
        F.size("c.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("c.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("c")).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_folder`` holds ``word_bpe_49k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_count(documents, file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page's URL, by the fitting rule or else by its spelling."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and where the fixed phrases stand."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = scan_licenses(documents, into="c")
    starts = F.transform("c.phrases", lambda x: x["first"])
    fixed = F.transform("c.phrases", lambda x: x["label"])
    ruled = F.transform("c.detections", lambda x: x["label"])
    surest = F.array_max(F.transform("c.detections", lambda x: x["confidence"]))
    return found.select(
        "doc_id",
        "c.n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(fixed)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(fixed, ruled)), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(surest, F.lit(0.0))).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted without the held-out quarter."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(documents.where(~is_held_out(F.col("doc_id"))))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        "language.score",
        F.col("language.others").alias("other_langs"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document's text, and whether it counts as toxic."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = learn_severity(documents, table(spark, folder, "labels"))
    return with_toxicity(documents, model).select("doc_id", "toxicity.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of similar texts, named by its smallest id, and number of links."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return similar_texts(documents, count_links=True).withColumnRenamed("component", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return highest_inner_products(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, by its text, its source and its language section there."""
    return judge_quality(
        table(spark, folder, "documents"),
        table(spark, folder, "labels"),
        host=F.col("source"),
        path=F.col("lang"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages that a smaller id has too, and what is left."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(documents, into="d").select(
        "doc_id", "d.n_words", "d.n_removed", F.sha2(F.col("d.kept").cast("binary"), 256).alias("kept_sha256")
    )
