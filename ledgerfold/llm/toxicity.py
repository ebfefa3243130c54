"""How toxic texts are, by cumulative-link ordinal regression on the words they use.

The chance that a text's severity exceeds grade k is a logistic function of one weighted
sum of its words and word stems minus a threshold for k. All grades share the weights.
Grade 0 is not toxic. Toxic examples are graded 1 to 3 by how many of the features typical
of toxic texts they have for their length.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import match_words, stored, text_function

#: Labelled texts that the model is fitted on, at most (about; chosen by the hash of their id).
TRAINING_TEXTS = 10_000
#: Words and stems that it looks at: those whose use differs most between toxic and other texts.
VOCABULARY = 2_000
MIN_TEXTS = 6
MIN_CHI_SQUARED = 40
#: Bytes of the stems of a word, so that a word is known in forms that no example has.
STEMS = (4, 5, 6, 7, 8)
GRADES = 4
#: Words whose features a Python worker remembers.
REMEMBERED = 50_000


def word_features(word: bytes) -> list[bytes]:
    """The word itself, and its first bytes marked as a stem."""
    return [word, *[word[:n] + b"-" for n in STEMS if len(word) >= n]]


class FeatureFinder:
    """The features of ``vocabulary`` that a text has; what recent words have is remembered."""

    def __init__(self, vocabulary: Collection[bytes]):
        self.vocabulary = vocabulary
        self.known: dict[bytes, tuple[bytes, ...]] = {}

    def find(self, words: list[bytes]) -> set[bytes]:
        known = self.known
        found: set[bytes] = set()
        for word in set(words):
            features = known.get(word)
            if features is None:
                features = tuple([f for f in word_features(word) if f in self.vocabulary])
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = features
            if features:
                found.update(features)
        return found


@dataclass
class SeverityModel:
    """Weights of features, and thresholds between grades in rising order."""

    weights: dict[bytes, float]
    thresholds: list[float]
    #: A text is toxic if the chance of a grade over 0 is at least this.
    cutoff: float = 0.5

    def grades(self, features: Iterable[bytes]) -> list[float]:
        """Probability of each grade."""
        total = sum(sorted(self.weights[f] for f in features))
        above = [1 / (1 + math.exp(min(700.0, t - total))) for t in self.thresholds]
        return [a - b for a, b in zip([1.0, *above], [*above, 0.0], strict=True)]


def fit_severity(
    uses: list[list[bytes]], grades: np.ndarray, vocabulary: list[bytes], *, steps: int = 1_000
) -> SeverityModel:
    """Fit by gradient steps with momentum (Adam) on the likelihood of the grades.

    The weights carry a small penalty.
    """
    place = {w: i for i, w in enumerate(vocabulary)}
    counts = np.array([len(u) for u in uses])
    column = np.array([place[w] for u in uses for w in u], np.int64)
    row = np.repeat(np.arange(len(uses)), counts)
    size = len(vocabulary)
    below = np.array([(grades <= k).sum() for k in range(GRADES - 1)])
    cuts = np.log((below + 0.5) / (len(grades) - below + 0.5))
    values = np.concatenate((np.zeros(size), cuts))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    each = np.arange(len(uses))
    for step in range(1, steps + 1):
        weights, cuts = values[:size], values[size:]
        total = np.bincount(row, weights[column], len(uses))
        chance = 1 / (1 + np.exp(-np.clip(total[:, None] - cuts, -30, 30)))
        # Derivatives of log(P(grade > k - 1) - P(grade > k)) by the sum and the thresholds.
        edges = np.concatenate((np.ones((len(uses), 1)), chance, np.zeros((len(uses), 1))), 1)
        high, low = edges[each, grades], edges[each, grades + 1]
        slope = 1 - high - low
        likely = np.maximum(high - low, 1e-12)
        by_cut = np.zeros_like(chance)
        upper, lower = grades > 0, grades < GRADES - 1
        by_cut[each[upper], grades[upper] - 1] -= (high * (1 - high) / likely)[upper]
        by_cut[each[lower], grades[lower]] += (low * (1 - low) / likely)[lower]
        by_weight = np.bincount(column, slope[row], size) / len(uses) - 1e-5 * weights
        gradient = np.concatenate((by_weight, by_cut.mean(0)))
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient**2 - spread)
        values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
        values[size:] = np.maximum.accumulate(values[size:])
    weights, cuts = values[:size], values[size:]
    model = SeverityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), cuts.tolist())
    # A text without any of the words is never toxic, however common toxic texts are.
    without = float(np.nextafter(1 - model.grades([])[0], 2))
    model.cutoff = max(without, best_cutoff(np.array([1 - model.grades(u)[0] for u in uses]), grades > 0))
    return model


def best_cutoff(chances: np.ndarray, toxic: np.ndarray) -> float:
    """The cutoff, up to one half, with the best F-measure that counts precision twice.

    It lies midway to the next chance below.
    """
    order = np.argsort(-chances, kind="stable")
    ranked = chances[order]
    quality = np.cumsum(toxic[order]) / (np.arange(1, len(order) + 1) + toxic.sum() / 4)
    ends = np.append(ranked[1:] < ranked[:-1], True)
    best = int(np.argmax(np.where(ends, quality, 0)))
    return float(min(0.5, (ranked[best] + ranked[min(best + 1, len(order) - 1)]) / 2))


def learn_severity(
    documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> SeverityModel:
    """Fit a model to ``documents`` that ``labels`` marks as toxic (1) or not (0).

    A document with both marks counts as toxic. Without examples of both kinds, or
    words that tell them apart, the model knows no words and finds nothing toxic.
    """
    marks = (
        labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(toxic).cast("int").alias("toxic"))
    )
    share = int(1_000_000 * min(1.0, TRAINING_TEXTS / max(1, marks.count())))
    chosen = marks.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share)

    def use():
        def one(value: bytes | None):
            words = match_words(value)
            return sorted({f for w in set(words) for f in word_features(w)}), len(words)

        return one

    uses = text_function(use, "features array<binary>, size long")
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    # The chosen marks are about TRAINING_TEXTS small rows.
    sample = stored(
        texts.join(F.broadcast(chosen), "key").select("toxic", uses("text").alias("use")).select("toxic", "use.*"),
        "toxicity-sample",
    )
    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return SeverityModel({}, [30.0] * (GRADES - 1))
    # Chi-squared of the word's presence against the mark.
    expected = F.col("n") * bad / total
    surprise = (F.col("bad") - expected) ** 2 * total / (expected * (total - bad)) * total / (total - F.col("n") + 1)
    telling = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        .where(F.col("n") >= MIN_TEXTS)
        .select("feature", surprise.alias("surprise"), (F.col("bad") > expected).alias("typical"))
        .where(F.col("surprise") > MIN_CHI_SQUARED)
        .orderBy(F.desc("surprise"), "feature")
        .limit(VOCABULARY)
        .collect()
    )
    if not telling:
        return SeverityModel({}, [30.0] * (GRADES - 1))
    vocabulary = {bytes(r.feature): r.typical for r in telling}

    def keep():
        return lambda features: ([f for f in features if f in vocabulary],)

    known = text_function(keep, "features array<binary>")("features").alias("use")
    rows = sorted(
        (r.toxic, r.size, [bytes(f) for f in r.features])
        for r in sample.select("toxic", "size", known).select("toxic", "size", "use.*").collect()
    )
    density = np.array([sum(vocabulary[f] for f in features) / max(1, size) for _, size, features in rows])
    marked = np.array([toxic for toxic, _, _ in rows])
    limits = np.quantile(density[marked == 1], [1 / 3, 2 / 3])
    grades = np.where(marked == 1, 1 + (density[:, None] > limits).sum(1), 0)
    return fit_severity([features for _, _, features in rows], grades, list(vocabulary))


def with_toxicity(
    documents: DataFrame, model: SeverityModel, *, text: str = "text", into: str = "toxicity"
) -> DataFrame:
    """``documents`` with a struct column ``into``: the toxicity of each whole text.

    Its fields: ``severity``, the expected grade from 0 to 3; ``probability`` of any grade
    over 0; ``toxic``, whether that reaches the model's cutoff. A text without words counts as not
    toxic, with severity and probability 0. A column already named ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value
        finder = FeatureFinder(known.weights)

        def one(value: bytes | None):
            words = match_words(value)
            if not words:
                return 0.0, 0.0, False
            grades = known.grades(finder.find(words))
            chance = 1 - grades[0]
            return sum(k * p for k, p in enumerate(grades)), chance, chance >= known.cutoff

        return one

    judge = text_function(make, "severity double, probability double, toxic boolean")
    return documents.withColumn(into, judge(F.col(text).cast("binary")))
