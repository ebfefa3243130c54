"""Call lines to fact rows, on a handful of invented lines with every odd form."""

import datetime as dt

from ledgerfold.operators import calls

BROKERS = [(1001, "Ann Lee", 1001, "01/01/1980"), (1002, "Bo Chan", 1001, None), (1003, "Bo Chan", 1001, None)]
STOCKS = [(3001, "Acme", "Blue Chip Stock"), (3002, "3Q", "Penny Stock")]
SPOTS = [(3002, dt.date(2023, 3, 5), 2.5)]
T = dt.datetime(2023, 3, 6, 9, 0)
LOG_SCHEMA = (
    "broker string, call_date string, stock string, value string, iid long, month int, "
    "source_file string, line_no long, logged_at timestamp"
)
LINES = [
    ("1001", "05/03/2023", "Acme", "100$", 2001, 3, "f", 2, T),
    ("ann lee ", "05/03/2023", "3001", "100$", 2001, 3, "f", 3, T),  # same call, another line: kept
    ("Bo Chan", "05/03/2023", "3q", "-4", 2002, 3, "f", 4, T),  # ambiguous broker, stock by name
    ("1002", "05/03/2023", "no sale", None, 2003, 3, "f", 5, T),
    ("1002", "06/03/2023", "3Q", "10", None, 3, "f", 6, T),  # no price that day
    ("1002", "05/03/2023", "Acme", "12,50$", 2003, 3, "f", 7, T),  # malformed value
    ("1002", "31/02/2023", "Acme", "1$", 2003, 3, "f", 8, T),  # no such day
    ("1001", "05/03/2023", "Acme", "100$", 2001, 3, "f", 2, T),  # re-delivered copy of line 2
]


def fact(spark):
    log = spark.createDataFrame(LINES, LOG_SCHEMA)
    brokers = spark.createDataFrame(BROKERS, "num long, name string, managerid long, bdate string")
    stocks = spark.createDataFrame(STOCKS, "num long, name string, type string")
    spots = spark.createDataFrame(SPOTS, "stock_id long, date date, value double")
    parsed = calls.parse_call_log(log)
    return parsed, calls.fact_rows(calls.valid_lines(parsed), brokers, stocks, spots)


def test_fact_rows(spark):
    parsed, facts = fact(spark)
    assert parsed.count() == 7
    got = {r["line_no"]: r for r in facts.collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert (got[2]["broker_id"], got[2]["stock_id"], got[2]["transactiontype"], got[2]["transaction_value_dollars"]) == (1001, 3001, 1, 100.0)
    assert (got[3]["broker_id"], got[3]["stock_id"]) == (1001, 3001)
    assert (got[4]["broker_id"], got[4]["stock_id"], got[4]["transactiontype"], got[4]["transaction_value_dollars"]) == (None, 3002, 2, 10.0)
    assert (got[5]["stock_id"], got[5]["transactiontype"], got[5]["transaction_value_dollars"]) == (None, 0, None)
    assert (got[6]["stock_id"], got[6]["transactiontype"], got[6]["transaction_value_dollars"]) == (3002, 1, None)


def test_failures(spark):
    parsed, _ = fact(spark)
    got = {r["line_no"]: r["reason"] for r in calls.validate_call_log(parsed).collect()}
    assert got == {7: "bad_value", 8: "bad_date"}


def test_call_ids_cover_valid_lines(spark):
    _, facts = fact(spark)
    ids = sorted((r["line_no"], r["call_id"]) for r in calls.with_call_ids(facts).collect())
    assert ids == [(2, 1), (3, 2), (4, 3), (5, 4), (6, 5)]


def test_warehouse_sql_over_views(spark):
    import support

    from ledgerfold.plans.warehouse import Warehouse, warehouse_sql
    from ledgerfold.sources.feeds import Feeds

    wh = Warehouse(Feeds.from_parquet(spark, support.data_dir("sf0.001")))
    top = warehouse_sql(
        wh, "SELECT broker_id, salary FROM brokers_monthly_salary WHERE year = :y ORDER BY salary DESC LIMIT 1", {"y": 2023}
    ).collect()
    assert len(top) == 1 and top[0]["salary"] > 0
