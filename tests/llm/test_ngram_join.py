import random
import re

from ledgerfold.llm import ngram_join
from ledgerfold.llm.ngram_join import similar_texts


def ngrams(texts, n=4):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return sets


def components(texts, n=4, percent=85):
    sets = ngrams(texts, n)
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_match_brute_force(spark):
    """Chains and large groups of near copies, around the limit of similarity."""
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "one two three four", "one two\tthree four"]
    shared = " ".join(f"s{i}" for i in range(30))
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(80)]
        for _ in range(25):
            words = list(words) if rng.random() < 0.5 else [f"f{family}w{i}" for i in range(80)]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(80)] = f"x{rng.randrange(10**9)}"
            texts.append(" ".join(words))
    texts += [f"{shared} " + " ".join(f"u{i}x{j}" for j in range(20)) for i in range(30)]
    rows = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_shingles, r.component) for r in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == components(texts)


def test_other_lengths_and_limits_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for family in range(8):
        words = [f"f{family}w{i}" for i in range(100)]
        texts += [" ".join(words[: rng.randint(70, 100)]) for _ in range(6)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n, percent in ((5, 80), (2, 95)):
        found = {r.doc_id: (r.n_shingles, r.component) for r in similar_texts(documents, n=n, percent=percent).collect()}
        assert [found[i] for i in range(len(texts))] == components(texts, n, percent)


def test_links_inside_groups_match_brute_force(spark, monkeypatch):
    """Also when a group needs several blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 8_000)
    rng = random.Random(7)
    texts = [None, "", "alone here", "twice here", "twice here"]
    for _ in range(40):
        words = [f"w{i}" for i in range(120)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**9)}"
        texts += [" ".join(words)] * rng.randint(1, 2)
    sets = ngrams(texts)
    expected = [sum(100 * len(a & b) >= 85 * len(a | b) for b in sets if b) - 1 if a else 0 for a in sets]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in similar_texts(documents, count_links=True).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_missing_and_repeated_keys(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (7, "other words stand here"), (None, None)]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component or -1) for r in got) == [
        ("7", 1, 7), ("7", 2, 7), ("7", 2, 7), ("None", 0, -1), ("None", 2, 7),
    ]
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
