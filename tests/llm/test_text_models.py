import random

from pyspark.sql import functions as F

from ledgerfold.llm import top_k_search
from ledgerfold.llm.language_id import learn_languages, with_language
from ledgerfold.llm.quality import judge_quality
from ledgerfold.llm.top_k_search import highest_inner_products
from ledgerfold.llm.toxicity import learn_severity, with_toxicity

# All words below are made up for the tests.
WORDS = {"aa": ["thal", "thorn", "wheth", "onth"], "bb": ["queux", "ouaire", "éaux", "lequé"]}


def prose(rng, language, n=60):
    return " ".join(rng.choice(WORDS[language]) + rng.choice(["", "en", "a"]) for _ in range(n))


def test_languages_and_switches_are_told(spark):
    rng = random.Random(1)
    rows = [(prose(rng, lang), lang) for lang in WORDS for _ in range(60)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = prose(rng, "aa", 60) + " " + prose(rng, "bb", 40)
    texts = [prose(rng, "bb"), mixed, None, "", "12 !?"]
    got = [r.language for r in with_language(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()]
    assert [g.name for g in got] == ["bb", "aa", "und", "und", "und"]
    assert abs(got[1].score - 0.6) < 0.1 and got[1].others == ["bb"] and got[2].score == 0
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert with_language(spark.createDataFrame([("a",)], "text string"), nothing).first().language.name == "und"


def test_repeated_texts_count_once_for_a_language(spark):
    rng = random.Random(3)
    rows = [(prose(rng, lang), lang) for lang in WORDS for _ in range(20)]
    once, often = (
        learn_languages(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 300)
    )
    assert once.languages == often.languages and (once.transitions == often.transitions).all()


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    bad = [i % 4 == 0 for i in range(400)]
    rows = [(i, prose(rng, "aa") + (" zorgface" + rng.choice(["n", "r", ""]) if b else "")) for i, b in enumerate(bad)]
    documents = spark.createDataFrame([*rows, (None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad) if i < 300], "doc_id long, toxic int")
    judged = with_toxicity(documents, learn_severity(documents, labels)).collect()
    assert [r.toxicity.toxic for r in judged] == [*bad, False, False]
    none = learn_severity(documents, labels.limit(0))
    assert not any(r.toxicity.toxic for r in with_toxicity(documents, none).collect())


def test_quality_follows_the_labels(spark):
    rng = random.Random(4)
    rows = [(i, f"h{i % 3}", "junk " * 60 if i % 5 == 0 else prose(rng, "aa")) for i in range(300)]
    documents = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    got = judge_quality(documents, labels, host=F.col("source"), path=F.lit("x")).collect()
    assert len(got) == 301
    assert all(r.keep == (r.doc_id % 5 > 0) for r in got if r.doc_id is not None)


def test_top_k_matches_brute_force(spark):
    rng = random.Random(5)
    vectors = [[rng.randint(-3, 3) / 64 for _ in range(5)] for _ in range(90)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(20, vectors[0]), (20, vectors[0]), (200, [float("nan")] * 5)]
    rows += [(220, None), (240, [None] * 5), (None, vectors[1])]
    got = highest_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=7).collect()
    sound = [(i, [round(64 * x) for x in v]) for i, v in rows[:92]]
    want = []
    for at, (query, q) in enumerate(sound):
        if query % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for j, (i, v) in enumerate(sound) if j != at]
            want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:7])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(want)


def test_top_k_over_many_blocks(spark, monkeypatch):
    """Blocks stay bounded however long the table is, for small components and for ones beyond 16 bits."""
    monkeypatch.setattr(top_k_search, "BLOCK", 16)
    rng = random.Random(6)
    for most in (5, 90_000):
        vectors = [[rng.randint(-most, most) for _ in range(1 + i % 4)] for i in range(600)]
        table = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = highest_inner_products(table, k=3).collect()
        want = []
        for query in range(0, 600, 20):
            scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query]
            want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:3])]
        assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(want)
