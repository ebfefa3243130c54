import re

import pytest

from ledgerfold.llm import decontamination
from ledgerfold.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items, window=13):
    have = words(text)
    hit, found = set(), set()
    for item, passage in items:
        need = words(passage)
        size = min(window, len(need))
        for i in range(len(need) - size + 1 if size else 0):
            for at in range(len(have) - size + 1):
                if have[at : at + size] == need[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [
    (1, LONG),
    (2, "Two words"),
    (3, "Été déjà VU"),
    (4, None),
    (5, "..."),
    (2, "Two words"),
    (30, "w5 w6"),
]
TEXTS = [
    None,
    "",
    "?!",
    "two, WORDS two words two",
    "été déjà vu; Été Déjà vu",
    "x " + LONG.upper().replace(" ", " -- ") + " y",
    " ".join(f"w{i}" for i in range(12)),
    "a b c " * 20_000 + LONG,
    "two words",
    "two words",
]


@pytest.mark.parametrize("limit", [1_000_000, 40])
def test_matches_brute_force(spark, monkeypatch, limit):
    """Also when the benchmark needs several automata."""
    monkeypatch.setattr(decontamination, "AUTOMATON_TEXT_BYTES", limit)
    documents = spark.createDataFrame(
        [(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, c string, n_words int"
    )
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(documents, benchmark).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        got = row.contamination
        assert (got.n_words, got.n_hit, got["items"]) == by_brute_force(row.text, ITEMS)
        assert row.c == "kept" and row.n_words == 7
        inside = [w for s in got.spans for w in words(row.text[s.start : s.end])]
        assert len(inside) == got.n_hit


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    assert find_benchmark_passages(some, none).first().contamination.n_hit == 0
    assert find_benchmark_passages(none, none).count() == 0


