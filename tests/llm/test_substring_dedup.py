"""Removal of repeated passages, compared with a dictionary of all windows."""

import random

import pytest
from ledgerfold.llm import substring_dedup
from ledgerfold.llm.substring_dedup import without_repeats


def brute_force(rows: list[tuple]) -> dict[tuple, tuple[int, int, str]]:
    def order(key):
        return (key is None, key or 0)

    first = {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, order(key)), order(key))
    found = {}
    for key, text in rows:
        words = (text or "").split()
        gone = {
            i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < order(key) for k in range(13)
        }
        found[key, text] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return found


def made_up_documents() -> list[tuple]:
    """Texts made up for this test: passages shared in part, copies, repetitions and odd rows."""
    chance = random.Random(3)
    passages = [[f"w{chance.randint(0, 400)}" for _ in range(chance.randint(5, 60))] for _ in range(40)]
    passages += [["again"] * 40, ["one", "two"] * 15]
    rows = []
    for key in range(300):
        words = []
        for _ in range(chance.randint(0, 6)):
            passage = chance.choice(passages)
            begin = chance.choice((0, 0, chance.randint(0, 10)))
            words += passage[begin:] if chance.random() < 0.7 else [f"x{chance.randint(0, 9**6)}" for _ in range(20)]
        rows.append((key * 7 % 300, chance.choice((" ", "\n")).join(words)))
    texts = [text for _, text in rows[:20]]
    return rows + [(None, texts[0]), (None, texts[1]), (5, None), (900, None), (901, ""), (902, " \t"), rows[3], (903, texts[7] * 30)]


@pytest.mark.parametrize("crowded", [False, True])
def test_removed_words_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 20_000)
    if crowded:
        # Most anchors are frequent, so that many windows are named by all their words.
        monkeypatch.setattr(substring_dedup, "FREQUENT_TIMES", 3)
        monkeypatch.setattr(substring_dedup, "FREQUENT_SHARE", 10**9)
        monkeypatch.setattr(substring_dedup, "BROADCAST_PASSAGES", 0)
    rows = made_up_documents()
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, places int").repartition(3)
    expected = brute_force(rows)
    found = without_repeats(documents).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.deduplicated) == expected[row.doc_id, row.text], row.doc_id
    assert sum(removed for _, removed, _ in expected.values()) > 5000


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
