"""Allowing and blocking URLs by rules, and by a classifier where no rule fits.

The URLs that a rule decides are the labelled examples. Gradient-boosted trees learn from
their spelling alone and judge the rest. Everything runs in Spark's own expressions and
its machine learning library.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that the trees are fitted on, at most (about; chosen by the URL's hash).
TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 4

FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio",
    "entropy", "parameters", "hyphens", "has_extension", "suffix_block_rate", "section_block_rate",
]


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host`` with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        inside = (host == self.host) | host.endswith(f".{self.host}")
        return inside & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is NULL or has no ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """Struct (name, verdict) of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
        for rule in ordered
    ]
    nothing = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*found, nothing)


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.length(text), F.lit(1)).cast("double")

    def term(character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / length
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    characters = F.array_distinct(F.split(text, ""))
    return F.aggregate(F.transform(characters, term), F.lit(0.0), lambda a, b: a + b)


def _with_lexical_features(urls: DataFrame) -> DataFrame:
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    length = F.length(url).cast("double")
    return urls.withColumns(
        {
            "url_length": length,
            "host_length": F.length(host).cast("double"),
            "path_length": F.length(path).cast("double"),
            "host_depth": _count(host, r"\."),
            "path_depth": _count(path, "/"),
            "digit_ratio": _count(url, "[0-9]") / F.greatest(length, F.lit(1.0)),
            "entropy": _entropy(url),
            "parameters": _count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "="),
            "hyphens": _count(url, "-"),
            "has_extension": path.rlike(r"\.[a-z]{2,5}\z").cast("double"),
            "suffix": F.substring_index(host, ".", -1),
            "section": F.regexp_extract(path, "(?s)\\A/([^/]*)/", 1),
        }
    )


def _block_rates(labelled: DataFrame, by: str, base: float, weight: float = 20.0) -> DataFrame:
    """Share of blocked URLs for each value of ``by``, drawn towards ``base`` where there are few."""
    rate = (F.sum("label") + weight * base) / (F.count("*") + weight)
    return labelled.groupBy(by).agg(rate.alias(f"{by}_block_rate"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], *, key: str = "page_id", url: str = "url") -> DataFrame:
    """(``key``, host, path, rule, verdict, block_probability) for every row of ``pages``.

    The longest fitting rule decides. Where none fits, ``rule`` is NULL and the trees decide:
    block from a probability of one half. If the rules decide no URLs, or all alike, the
    probability is the share of blocked ones instead, counted with one of each kind added.
    """
    parsed = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"))
    host, path = host_and_path(F.col("url"))
    parsed = parsed.withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path")))
    urls = _with_lexical_features(parsed).withColumn(
        "label", F.when(F.col("rule").isNotNull(), (F.col("rule.verdict") == "block").cast("double"))
    )
    labelled = urls.where(F.col("label").isNotNull())
    total, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = (blocked + 1) / (total + 2)
    if 0 < blocked < total:
        rated = reduce(
            lambda df, by: df.join(_block_rates(labelled, by, base), by, "left"), ("suffix", "section"), urls
        ).fillna(base, [f"{by}_block_rate" for by in ("suffix", "section")])
        rated = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)
        share = min(1.0, TRAINING_ROWS / total)
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, maxBins=32).fit(
            rated.where(F.col("label").isNotNull() & chosen).select("features", "label")
        )
        judged = model.transform(rated).withColumn("block", vector_to_array("probability")[1])
    else:
        judged = urls.withColumn("block", F.lit(base))
    by_model = F.when(F.col("block") >= 0.5, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", by_model).alias("verdict"),
        F.col("block").alias("block_probability"),
    )
