"""Runs of repeated words, compared with a search of every start and period."""

import random

from ledgerfold.llm import coded_words
from ledgerfold.llm.periodic_runs import most_repeated, with_periodic_runs
from pyspark.sql import functions as F


def brute_force_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run: each period's longest stretches, named by the least period."""
    by_stretch = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                by_stretch.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in by_stretch.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    """Texts of few different words, so that runs of all kinds arise by chance and by design."""
    chance = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 4 + "a", "é é é é é é é"]
    for size in (30, 200, 1500):
        for _ in range(60):
            words = chance.choices("abcdefgh"[: chance.randint(1, 8)], k=size)
            for _ in range(chance.randint(0, 4)):
                period = chance.randint(1, size // 4)
                start = chance.randrange(size)
                for i in range(start + period, min(size, start + int(period * chance.uniform(3.5, 7)))):
                    words[i] = words[i - period]
            texts.append(chance.choice((" ", "\n", " \t")).join(words))
    return texts


def test_runs_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, runs string")
    found = with_periodic_runs(documents.repartition(2)).withColumn("best", most_repeated(F.col("repetition.runs")))
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").split()
        expected = brute_force_runs(words)
        assert [tuple(run) for run in row.repetition.runs] == expected
        assert row.repetition.collapsed == collapsed(words, expected)
        assert row.runs == "kept"
        best = max(expected, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (tuple(row.best) if row.best else None) == best


def test_empty_table(spark):
    assert with_periodic_runs(spark.createDataFrame([], "text string")).count() == 0


def test_texts_are_taken_in_pieces(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(coded_words, "BYTES_AT_ONCE", 10)
    texts = pd.Series([b"x" * 4, None, b"x" * 5, b"x" * 50, b"", b"x"])
    assert [(piece.start, piece.stop) for piece in coded_words.in_pieces(texts)] == [(0, 3), (3, 4), (4, 6)]
