"""Jobs over the whole call log shuffle and store its lines no more often than they have to."""

import glob

from pyspark.sql import functions as F
from support import data_dir

from ledgerfold.operators.keys import with_line_ids
from ledgerfold.plans import jobs
from ledgerfold.plans.build import build_warehouse
from ledgerfold.sources.storage import fresh_folder, storage_root
from ledgerfold.streaming.incremental import new_lines


def stored_under_warehouse(spark, folder):
    root = jobs.warehouse_root(spark, folder).removeprefix("file:")
    return {path.rsplit("/", 1)[-1].rsplit("-", 1)[0] for path in glob.glob(f"{root}/*-*")}


def test_first_load_shuffles_no_line_to_find_new_ones(spark):
    log = spark.range(3).select(
        F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"), F.lit("1").alias("broker"),
        F.lit("05/01/2023").alias("call_date"), F.lit(None).cast("string").alias("stock"),
        F.when(F.col("id") == 1, "x").alias("value"), F.lit(7).cast("long").alias("iid"), F.lit(1).alias("month"),
        F.current_timestamp().alias("logged_at"),
    )
    valid, failures = new_lines(spark, log, fresh_folder(storage_root(spark), "new-lines"), 0)
    assert "Exchange" not in valid._jdf.queryExecution().executedPlan().toString()
    assert [r.line_no for r in valid.collect()] == [0, 2]
    assert [(r.line_no, r.reason) for r in failures.collect()] == [(1, "bad_value")]


def test_facts_are_loaded_without_a_copy_of_the_log(spark, monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_root", lambda *_, root=fresh_folder(storage_root(spark), "facts"): root)
    folder = data_dir("sf0.001")
    assert jobs.load_fact_call(spark, folder).count() > 0
    assert "parsed_calls" not in stored_under_warehouse(spark, folder)


def test_bookkeeping_stores_salaries_once(spark, monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_root", lambda *_, root=fresh_folder(storage_root(spark), "pay"): root)
    folder = data_dir("sf0.001")
    assert jobs.mart_bookkeeping(spark, folder).count() > 0
    assert "salaries" in stored_under_warehouse(spark, folder)


def test_warehouse_makes_pay_and_finance_of_the_same_totals(spark, monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_root", lambda *_, root=fresh_folder(storage_root(spark), "all"): root)
    folder = data_dir("sf0.001")
    assert len(build_warehouse(spark, folder).collect()) == 15
    assert "totals" in stored_under_warehouse(spark, folder)
    root = jobs.warehouse_root(spark, folder)
    built = {name: sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) for name in ("mart_bookkeeping", "mart_cfo")}
    for name, rows in built.items():
        assert rows and rows == sorted(map(str, getattr(jobs, name)(spark, folder).collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_shuffles_lines_once(spark):
    lines = spark.range(70_000).select(F.lit("a.csv").alias("source_file"), (F.col("id") * 2).alias("line_no"))
    numbered = with_line_ids(lines.union(lines), "source_file", "line_no", "call_id", repeated=True)
    assert plan_of(numbered).count("REPARTITION_BY_COL") == 1
    assert numbered.where("call_id = 1 + line_no / 2").count() == numbered.count() == 70_000


def test_gains_read_prices_once(spark):
    assert plan_of(jobs.realised_gains(spark, data_dir("sf0.001"))).count("time:string") == 1
