from ledgerfold.llm.queries import URL_RULES
from ledgerfold.llm.url_filter import judge_urls

CASES = [
    ("http://A.Example.ORG/es/1?x=/y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://x.com/fr/", "x.com", "/fr/", "com/fr/", "allow"),
    ("http://x.com/de/a://b", "x.com", "/de/a://b", "com/de/", "block"),
    ("http://x.com/FR/", "x.com", "/FR/", None, None),
    ("http://example.org?q", "example.org", "", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_rules_decide_first(spark):
    pages = spark.createDataFrame(
        [(i, url, "clash", "clash") for i, (url, *_) in enumerate(CASES)],
        "page_id long, url string, host string, label string",
    )
    rows = sorted(judge_urls(pages.union(pages), URL_RULES).collect(), key=lambda r: r.page_id)
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        _, host, path, rule, verdict = CASES[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") and verdict in (None, row.verdict)


def test_trees_learn_the_spelling_of_blocked_urls(spark):
    labelled = [f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{i * 7919}" for i in range(400)]
    unseen = [f"http://t{i}.net/{'de' if i % 2 else 'fr'}/{i * 7907}" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(labelled + unseen)), "page_id long, url string")
    rows = [r for r in judge_urls(pages, URL_RULES).collect() if r.rule is None]
    right = sum((r.verdict == "block") == r.path.startswith("/de/") for r in rows)
    assert len(rows) == 100 and right >= 90


def test_without_examples_of_both_kinds(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, []).collect()} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
