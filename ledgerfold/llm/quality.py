"""The quality of documents, judged by their text and by the sites that they come from.

A classifier gives each text a chance of being good. Its findings are added up by host, and by
path within the host. Both levels get a posterior mean: a site with few documents is drawn
towards the level above it, and hosts towards the share of good documents overall. How strongly
is estimated from how much the hosts differ (empirical Bayes). A document's own evidence is then
combined with its path's posterior as the prior.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import stored, text_function

#: Labelled documents that the classifier is fitted on, at most (about; chosen by the key's hash).
TRAINING_ROWS = 20_000
FEATURES = ["log_words", "distinct", "top_word", "capitals", "marks", "word_length", "lines"]


def _measure():
    def one(value: bytes | None):
        words = value.split() if value else []
        if not words:
            return (0.0,) * len(FEATURES)
        size, n = len(value), len(words)
        counts = Counter(words)
        letters = size - len(value.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        marks = size - len(value.translate(None, b"!|#$%&*+/<=>@[]^_{}~"))
        lines = value.split(b"\n")
        return (
            math.log(n), len(counts) / n**0.9, max(counts.values()) / n, letters / size, marks / size,
            min(size / n, 50.0) / 10, len(set(lines)) / len(lines),
        )

    return one


def _logit(chance: Column) -> Column:
    safe = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def judge_quality(
    documents: DataFrame, labels: DataFrame, *, host: Column, path: Column, key: str = "doc_id",
    text: str = "text", quality: str = "quality",
) -> DataFrame:
    """(``key``, text_quality, site_quality, quality, keep) for every row of ``documents``.

    ``host`` and ``path`` are columns of ``documents``; NULL is a site like others. ``labels``
    marks documents as good (1) or bad (0); one with both marks counts as bad. ``quality`` is
    the chance that a document is good; from one half on, ``keep`` is true. Texts without words
    are judged like any other. Without marks of both kinds all texts have the same quality.
    """
    marks = (
        labels.where(F.col(key).isNotNull() & F.col(quality).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(quality).cast("double").alias("label"))
    )
    share = int(1_000_000 * min(1.0, TRAINING_ROWS / max(1, marks.count())))
    features = text_function(_measure, ", ".join(f"{name} double" for name in FEATURES))
    measured = stored(
        documents.select(
            F.col(key).alias("key"), host.alias("host"), path.alias("path"),
            features(F.col(text).cast("binary")).alias("f"),
        ).select("key", "host", "path", "f.*"),
        "quality-features",
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(measured)
    chosen = marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share)
    sample = vectors.join(chosen, "key").select("features", "label")
    total, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = (good + 1) / (total + 2)
    if 0 < good < total:
        model = LogisticRegression(regParam=1e-4, maxIter=60).fit(sample)
        scored = model.transform(vectors).withColumn("own", vector_to_array("probability")[1])
    else:
        scored = vectors.withColumn("own", F.lit(base))
    scored = scored.select("key", "host", "path", "own")

    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "paths")
    hosts = paths.groupBy(F.col("host").alias("host_name")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    mean, spread, within = (
        hosts.select("host_n", (F.col("host_good") / F.col("host_n")).alias("rate"))
        .agg(
            F.sum(F.col("rate") * F.col("host_n")) / F.sum("host_n"),
            F.coalesce(F.var_samp("rate"), F.lit(0.0)),
            F.avg(1 / F.col("host_n")),
        )
        .first()
    )
    mean = mean if mean is not None else base
    # Variance between hosts beyond what their sizes explain sets the weight of the prior.
    between = max(spread or 0.0, 1e-6) - mean * (1 - mean) * (within or 0.0)
    strength = min(1e4, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1e4
    host_rate = (F.col("host_good") + strength * mean) / (F.col("host_n") + strength)
    path_rate = (F.col("good") + strength * host_rate) / (F.col("n") + strength)
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("host_name"))).select(
        "host_name", F.col("path").alias("path_name"), path_rate.alias("site_quality")
    )
    same = F.col("host").eqNullSafe(F.col("host_name")) & F.col("path").eqNullSafe(F.col("path_name"))
    evidence = _logit(F.col("own")) - _logit(F.lit(mean)) + _logit(F.col("site_quality"))
    chance = 1 / (1 + F.exp(-evidence))
    return scored.join(sites, same).select(
        F.col("key").alias(key),
        F.col("own").alias("text_quality"),
        "site_quality",
        chance.alias("quality"),
        (chance >= 0.5).alias("keep"),
    )
