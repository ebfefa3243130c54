"""The language of texts, word by word, by a linear-chain conditional random field.

Every word has a score for each language from its affixes, its character n-grams and the
word itself. Transitions say how likely the language changes from one word to the next.
Forward-backward gives each word's language probabilities in the light of the whole text,
so that texts which switch between languages are told apart from uniform ones. The text's
language is the one with the largest expected share of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.common import text_function

#: Bounds of what the model is fitted on: labelled texts, and consecutive words of each.
TRAINING_TEXTS = 3_000
TRAINING_WORDS = 120
#: Words between changes of language in the training sequences, on average.
STRETCH = 30
FEATURE_BITS = 15
FEATURE_BUCKETS = 1 << FEATURE_BITS
#: Words whose scores a Python worker remembers.
REMEMBERED = 50_000
#: Words whose features are looked up together.
WORDS_AT_ONCE = 5_000
#: Characters of text whose words are labelled together in a Python worker.
CHARACTERS_AT_ONCE = 1_000_000

UNKNOWN = "und"
_LETTERS = regex.compile(r"\p{L}+")
#: Any large odd number spreads the hashes; another keeps whole words apart from their parts.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD_ITSELF = np.uint64(1 << 40)


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' features, one word after the other, and their number by word.

    With a mark before and after it, a word has two features for each character: the pair and the
    triple that start there. Where the word ends too soon for these, the word itself, its
    first three letters and its last three take their places.
    """
    text = "".join(f"^{word}$" for word in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    starts, last = ends - lengths, ends - 1
    powers = np.cumprod(np.full(max(int(lengths.max()), 4), _FACTOR))
    following = np.concatenate((codes, codes[:2]))
    hashes = np.empty((len(codes), 2), np.uint64)
    hashes[:, 0] = codes + following[1:-1] * powers[0]
    hashes[:, 1] = hashes[:, 0] + following[2:] * powers[1]
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    hashes[last, 0] = np.add.reduceat(codes * powers[place], starts) + _WORD_ITSELF
    hashes[last, 1] = hashes[starts, 1] + codes[np.minimum(starts + 3, last)] * powers[2]
    hashes[last - 1, 1] = hashes[last - 2, 1] + codes[np.maximum(last - 3, starts)] * powers[3]
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).ravel(), 2 * lengths


@dataclass
class Lattice:
    """Several word sequences side by side: the first words of all, then the second words, ...

    ``order`` takes words from text order to that order. The sequences stand longest first,
    so the words at step t are those of the first ``active[t]`` sequences.
    """

    order: np.ndarray
    active: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Lattice:
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        starts = np.concatenate(([0], np.cumsum(active)))
        offsets = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        step = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        place = starts[step] + np.repeat(np.arange(len(lengths)), lengths)
        order = np.empty_like(place)
        order[place] = np.arange(len(place))
        return cls(order, active, starts)

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's labels, and expected counts of label pairs."""
        emitted = np.exp(scores - scores.max(1, keepdims=True))
        moves = np.exp(transitions)
        ahead = emitted.copy()
        ahead[: self.active[0]] /= ahead[: self.active[0]].sum(1, keepdims=True)
        for t in range(1, len(self.active)):
            n, at, before = self.active[t], self.starts[t], self.starts[t - 1]
            now = ahead[at : at + n]
            now *= ahead[before : before + n] @ moves
            now /= now.sum(1, keepdims=True)
        behind = np.ones_like(emitted)
        pairs = np.zeros_like(moves)
        for t in range(len(self.active) - 1, 0, -1):
            n, at, before = self.active[t], self.starts[t], self.starts[t - 1]
            later = emitted[at : at + n] * behind[at : at + n]
            back = later @ moves.T
            total = (ahead[before : before + n] * back).sum(1, keepdims=True)
            pairs += moves * (ahead[before : before + n].T @ (later / total))
            behind[before : before + n] = back / back.sum(1, keepdims=True)
        both = ahead * behind
        return both / both.sum(1, keepdims=True), pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature bucket x language
    transitions: np.ndarray  # language before x language after


def fit_language_model(
    examples: list[tuple[list[str], str]], *, epochs: int = 4, seed: int = 5
) -> LanguageModel:
    """Fit to (words, language) by stochastic gradient descent on code-switched sequences.

    The sequences are stretches of the examples in random order, so that transitions between
    all languages occur.
    """
    languages = sorted({language for _, language in examples})
    size = len(languages)
    model = LanguageModel(
        languages, np.zeros((FEATURE_BUCKETS, size), np.float32), np.zeros((size, size), np.float32)
    )
    random = np.random.default_rng(seed)
    stretches = [
        (words[at : at + STRETCH], languages.index(language))
        for words, language in examples
        for at in range(0, len(words), STRETCH)
    ]
    steps = np.full_like(model.weights, 1e-3)
    transition_steps = np.full_like(model.transitions, 1e-3)
    for _ in range(epochs if size > 1 else 0):
        mixed = [stretches[i] for i in random.permutation(len(stretches))]
        for first in range(0, len(mixed), 320):
            sequences = [mixed[i : i + 4] for i in range(first, min(first + 320, len(mixed)), 4)]
            sequences.sort(key=lambda parts: -sum(len(words) for words, _ in parts))
            words = [w for parts in sequences for part, _ in parts for w in part]
            labels = np.array([y for parts in sequences for part, y in parts for _ in part])
            lengths = np.array([sum(len(part) for part, _ in parts) for parts in sequences])
            lattice = Lattice.of(lengths)
            flat, counts = word_features(words)
            scores = np.add.reduceat(model.weights[flat], np.cumsum(counts) - counts)
            found, pairs = lattice.marginals(scores[lattice.order], model.transitions)
            error = np.empty_like(found)
            error[lattice.order] = found
            error[np.arange(len(labels)), labels] -= 1
            inner = np.ones(len(labels), bool)
            inner[np.cumsum(lengths) - lengths] = False
            after = np.flatnonzero(inner)
            np.subtract.at(pairs, (labels[after - 1], labels[after]), 1)
            shares = np.repeat(error / len(sequences), counts, axis=0)
            gradient = np.stack([np.bincount(flat, share, FEATURE_BUCKETS) for share in shares.T], axis=1)
            steps += gradient**2
            model.weights -= 0.2 * gradient / np.sqrt(steps)
            pairs /= len(sequences)
            transition_steps += pairs**2
            model.transitions -= 0.1 * pairs / np.sqrt(transition_steps)
    return model


class WordPlaces(dict):
    """A place for every word asked for, in the order in which new ones come."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


class WordScores:
    """Scores of words by language; those of recent words are remembered.

    Texts are turned into places of their words one by one, since the words themselves take many
    times as much memory.
    """

    def __init__(self, model: LanguageModel):
        self.weights = model.weights
        self.places = WordPlaces()
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def forget_if_many(self) -> None:
        """Forgets all words if there are more than ``REMEMBERED``. Places given before lose their meaning."""
        if len(self.places) > REMEMBERED:
            self.places, self.table = WordPlaces(), self.table[:0].copy()

    def places_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, words), np.int32, len(words))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The scores of the words at ``places``."""
        new = islice(self.places, len(self.table), None)
        tables = [self.table]
        while some := list(islice(new, WORDS_AT_ONCE)):
            features, counts = word_features(some)
            tables.append(np.add.reduceat(self.weights[features], np.cumsum(counts) - counts))
        self.table = np.concatenate(tables)
        return self.table[places]


def language_shares(texts: pd.Series, scores: WordScores, transitions: np.ndarray) -> np.ndarray:
    """Expected share of each language in the words of each text; NaN for texts without words."""
    shares = np.full((len(texts), len(transitions)), np.nan)
    sizes = texts.str.len().fillna(0).to_numpy(np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    groups = np.cumsum(sizes[longest_first]) // CHARACTERS_AT_ONCE
    for group in np.unique(groups):
        rows = longest_first[groups == group]
        shares[rows] = _shares_side_by_side([texts.iloc[row] for row in rows], scores, transitions)
    return shares


def _shares_side_by_side(texts: list[str | None], scores: WordScores, transitions: np.ndarray) -> np.ndarray:
    """``language_shares`` of a few texts, whose words are all labelled together."""
    shares = np.full((len(texts), len(transitions)), np.nan)
    scores.forget_if_many()
    places = [scores.places_of(words_of(text)) for text in texts]
    lengths = np.array([len(p) for p in places])
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i]]
    if not order:
        return shares
    lattice = Lattice.of(lengths[order])
    found = scores.at(np.concatenate([places[i] for i in order])[lattice.order])
    by_step, _ = lattice.marginals(found, transitions)
    by_word = np.empty_like(by_step)
    by_word[lattice.order] = by_step
    firsts = np.cumsum(lengths[order]) - lengths[order]
    shares[order] = np.add.reduceat(by_word, firsts, dtype=np.float64) / lengths[order][:, None]
    return shares


def learn_languages(texts: DataFrame, *, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit a model to a sample of the labelled rows of ``texts``.

    At most about ``TRAINING_TEXTS`` texts, chosen by their hash, with up to
    ``TRAINING_WORDS`` consecutive words of each from a place that the hash sets. A text counts once
    for each language it is labelled with, however often it is repeated.
    """
    labelled = texts.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("hash")
    )
    share = int(1_000_000 * min(1.0, TRAINING_TEXTS / max(1, labelled.count())))

    def make():
        def one(value: str, place: int):
            words = words_of(value)
            at = place % max(1, len(words) - TRAINING_WORDS + 1)
            return (words[at : at + TRAINING_WORDS],)

        return one

    sample = (
        labelled.where(F.pmod("hash", F.lit(1_000_003)) < share)
        .select("language", "hash", text_function(make, "words array<string>")("text", "hash").alias("found"))
        .select("language", "hash", "found.words")
        .dropDuplicates(["language", "hash"])
    )
    rows = sorted((r.words, r.language) for r in sample.toLocalIterator() if r.words)
    return fit_language_model(rows)


def with_language(
    texts: DataFrame, model: LanguageModel, *, text: str = "text", into: str = "language"
) -> DataFrame:
    """``texts`` with a struct column ``into``: the language of each whole text.

    Its fields: ``name``; ``score``, the expected share of words in that language, from 0 to 1;
    ``others``, the languages with a tenth of the words or more besides it. A NULL text or one
    without letters is ``und`` with score 0, as is every text if the model knows no language.
    Ties go to the language that comes first by name. A column named ``into`` is replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, others array<string>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        scores = WordScores(known)
        for batch in batches:
            shares = language_shares(batch, scores, known.transitions) if known.languages else np.empty((len(batch), 0))
            empty = np.isnan(shares).any(1) | (shares.shape[1] == 0)
            filled = np.where(empty[:, None], 0.0, shares) if shares.shape[1] else np.zeros((len(batch), 1))
            best = np.where(empty, len(names) - 1, filled.argmax(1))
            others = [[names[j] for j in np.flatnonzero(row >= 0.1) if j != b] for row, b in zip(filled, best, strict=True)]
            yield pd.DataFrame({"name": names[best], "score": filled.max(1).clip(0, 1), "others": others})

    return texts.withColumn(into, label.asNondeterministic()(F.col(text)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no language model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
