"""Streaming and incremental loads: every line once, across restarts and re-deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerfold.operators import calls
from ledgerfold.sources.storage import fresh_folder, storage_root, table_path
from ledgerfold.streaming import calls as streams
from ledgerfold.streaming.incremental import append_call_lines, stored_facts

from test_calls import BROKERS, LOG_SCHEMA, SPOTS, STOCKS

DAY = dt.timedelta(days=1)
START = dt.datetime(2023, 3, 1, 9, 0)


def lines(first_day: int, days: int):
    """Invented call lines, two per day, one of them a purchase; a late line closes each batch."""
    out = []
    for d in range(first_day, first_day + days):
        when = START + d * DAY
        date = (when.date()).strftime("%d/%m/%Y")
        out.append(("1001", date, "Acme", f"{d + 1}$", 2001, when.month, f"m{when.month}", 2 * d + 2, when))
        out.append(("1002", date, "x", None, 2002, when.month, f"m{when.month}", 2 * d + 3, when))
    late = START + (first_day + days) * DAY
    out.append(("1002", "01/03/2023", "3Q", "-2", 2003, late.month, f"late{first_day}", 2, late))
    return out


def frames(spark):
    brokers = spark.createDataFrame(BROKERS, "num long, name string, managerid long, bdate string")
    stocks = spark.createDataFrame(STOCKS, "num long, name string, type string")
    spots = spark.createDataFrame(SPOTS, "stock_id long, date date, value double")
    return brokers, stocks, spots


def test_incremental_load_is_exactly_once(spark):
    brokers, stocks, spots = frames(spark)
    store = fresh_folder(storage_root(spark), "test-incremental")
    first, second = lines(0, 10), lines(10, 10)
    load = lambda rows: append_call_lines(
        spark, spark.createDataFrame(rows, LOG_SCHEMA), brokers, stocks, spots, store
    )
    load(first)
    load(first[:5] + second[:7])  # re-sent lines plus a run that stopped early
    load(second)
    got = stored_facts(spark, store)
    everything = spark.createDataFrame(first + second, LOG_SCHEMA)
    want = calls.fact_rows(calls.valid_lines(calls.parse_call_log(everything)), brokers, stocks, spots)
    assert got.count() == want.count() == len(first) + len(second)
    assert got.select("call_id").distinct().count() == got.count()
    assert got.drop("call_id").exceptAll(want).count() == 0
    # Ids given by the first run never change, and later ones are larger.
    first_ids = got.where(F.col("source_file").isin("m3") & (F.col("line_no") < 22))
    assert first_ids.agg(F.max("call_id")).first()[0] <= len(first)


def test_stream_restarts_without_loss_or_repeats(spark):
    brokers, stocks, spots = frames(spark)
    run = fresh_folder(storage_root(spark), "test-stream")
    landing = table_path(run, "landing")
    arrivals = [lines(0, 10), lines(10, 10) + lines(0, 3)]  # the second re-delivers early lines
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(table_path(landing, f"a{i}"))
        stream = streams.read_call_stream(spark, table_path(landing, "a*"))
        ingest = streams.ingest_call_stream(stream, brokers, stocks, spots, table_path(run, "store"), table_path(run, "ck1"))
        ingest.awaitTermination()
        facts = streams.stream_fact_rows(streams.read_call_stream(spark, table_path(landing, "a*")), brokers, stocks, spots)
        totals = streams.write_updates(
            streams.broker_daily_activity(facts), table_path(run, "out"), table_path(run, "ck2")
        )
        totals.awaitTermination()
    distinct = spark.createDataFrame(lines(0, 10) + lines(10, 10), LOG_SCHEMA)
    want = calls.fact_rows(calls.valid_lines(calls.parse_call_log(distinct)), brokers, stocks, spots)
    got = stored_facts(spark, table_path(run, "store"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    activity = {
        (r["broker_id"], r["date"]): (r["n_calls"], r["n_purchases"], float(r["purchase_dollars"]))
        for r in streams.latest_rows(spark, table_path(run, "out"), ["broker_id", "date"]).collect()
    }
    expected = {
        (r["broker_id"], r["date"]): (r["n_calls"], r["n_purchases"], float(r["purchase_dollars"]))
        for r in streams.broker_daily_activity(want).collect()
    }
    assert activity == expected
