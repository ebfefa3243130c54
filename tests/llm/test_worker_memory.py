"""Memory that a Python worker takes to label texts."""

import random
import tracemalloc

import numpy as np
import pandas as pd

from ledgerfold.llm.language_id import FEATURE_BUCKETS, LanguageModel, WordScores, language_shares


def test_words_of_many_texts_are_not_held_at_once():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(60_000)]
    texts = pd.Series([" ".join(rng.choices(words, k=450)) for _ in range(900)])
    weights = np.random.default_rng(3).random((FEATURE_BUCKETS, 4), np.float32)
    model = LanguageModel(list("abcd"), weights, np.eye(4, dtype=np.float32))
    scores = WordScores(model)
    tracemalloc.start()
    try:
        shares = language_shares(texts, scores, model.transitions)
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert np.allclose(shares.sum(1), 1)
    assert peak < 30, f"{peak:.0f} MB"
