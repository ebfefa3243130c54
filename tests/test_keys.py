"""Consecutive keys are dense, ordered and the same on every run."""

from ledgerfold.operators.keys import with_consecutive_ids, with_line_ids


def test_line_ids_dense_in_file_and_line_order(spark):
    # One hot file spread over many buckets, plus a small file.
    rows = [("hot.csv", n) for n in range(2, 400)] + [("cold.csv", n) for n in (7, 3, 11)]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(5)
    got = with_line_ids(df, "source_file", "line_no", "call_id", first=10, lines_per_bucket=16).collect()
    ordered = sorted(rows)
    by_key = {(r["source_file"], r["line_no"]): r["call_id"] for r in got}
    assert [by_key[k] for k in ordered] == list(range(10, 10 + len(rows)))


def test_repeated_lines_get_one_id(spark):
    rows = [("a.csv", n) for n in range(50)] * 3 + [("b.csv", 4)]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(7)
    numbered = with_line_ids(df, "source_file", "line_no", "call_id", lines_per_bucket=16, repeated=True)
    got = sorted((r.source_file, r.line_no, r.call_id) for r in numbered.collect())
    assert got == [(*row, n) for n, row in enumerate(sorted(set(rows)), start=1)]


def test_consecutive_ids_dense_with_repeated_rows(spark):
    rows = [("b",), ("a",), ("b",), (None,), ("c",), ("a",)] * 20
    df = spark.createDataFrame(rows, "name string").repartition(3)
    got = with_consecutive_ids(df, ["name"], "id", first=2001, num_partitions=4).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(2001, 2001 + len(rows)))
    pairs = sorted(((r["id"], r["name"]) for r in got))
    names = [n for _, n in pairs]
    assert names == sorted(names, key=lambda n: (n is not None, n or ""))
