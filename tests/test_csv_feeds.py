"""Feeds from CSV files, as lines of several files and as files. All rows are made up for the tests."""

import pytest

from ledgerfold.plans import jobs
from ledgerfold.sources.feeds import FEED_NAMES, parse_csv_lines, read_csv_feed

STOCKS = [("stocks", 1, "num,name,type"), ("stocks", 2, '3001,"Acme, ""Inc""",Penny Stock '), ("stocks", 3, '3002,"",')]
RATES = [("fx_rates", 1, "date,s to d,e to d"), ("fx_rates", 2, "05/03/2023,0.27,")]
UPDATES = [("price_updates", 1, "num,time,value,submitted_at"), ("price_updates", 2, "3001,01/07/2024,2.5,2024-07-02T09:15:00.123456Z")]


def parsed(spark, lines):
    return parse_csv_lines(spark.createDataFrame(lines, "feed string, line_no long, line string")).collect()


def test_lines_become_fields(spark):
    rows = parsed(spark, STOCKS + RATES + UPDATES + STOCKS[1:2])
    stocks = [tuple(r.stocks) for r in rows if r.feed == "stocks"]
    assert stocks == [(3001, 'Acme, "Inc"', "Penny Stock "), (3002, None, None), (3001, 'Acme, "Inc"', "Penny Stock ")]
    assert [tuple(r.fx_rates) for r in rows if r.feed == "fx_rates"] == [("05/03/2023", 0.27, None)]
    assert [r.price_updates.submitted_at.microsecond for r in rows if r.feed == "price_updates"] == [123456]
    assert all(r.brokers is None for r in rows)


@pytest.mark.parametrize(
    "line",
    [
        ("stocks", 2, "3001,Acme"),
        ("stocks", 2, "3001,Acme,Penny Stock,more"),
        ("stocks", 2, "x1,Acme,Penny Stock"),
        ("stocks", 1, "num,type,name"),
        ("bonds", 2, "1"),
        ("fx_rates", 2, "05/03/2023,NaN,1"),
        ("fx_rates", 2, "05/03/2023,1,Infinity"),
        ("fx_rates", 2, "05/03/2023,1.5d,1"),
        ("price_updates", 2, "3001,01/07/2024,2.5,2024"),
        ("price_updates", 2, "3001,01/07/2024,2.5,yesterday"),
    ],
)
def test_malformed_lines_fail(spark, line):
    with pytest.raises(Exception):
        parsed(spark, [line])


def test_files(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("\n".join(line for _, _, line in RATES))
    assert [tuple(r) for r in read_csv_feed(spark, str(tmp_path / "rates.csv"), "fx_rates").collect()] == [("05/03/2023", 0.27, None)]
    (tmp_path / "wrong.csv").write_text("date,e to d,s to d\n05/03/2023,1,2")
    with pytest.raises(Exception):
        read_csv_feed(spark, str(tmp_path / "wrong.csv"), "fx_rates").collect()


def test_load_stores_every_feed(spark, tmp_path):
    lines = [(f"north/{feed}", *line) for feed, *line in [(f, f, n, t) for f, n, t in STOCKS + RATES + UPDATES]]
    schema = "file string, feed string, line_no long, line string"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "csv_exports.parquet"))
    assert jobs.load_feeds_from_csv(spark, str(tmp_path)).count() == 4
    stored = jobs.warehouse_root(spark, str(tmp_path)) + "/csv_feeds"
    counts = {name: spark.read.parquet(f"{stored}/{name}.parquet").count() for name in FEED_NAMES}
    assert {name: n for name, n in counts.items() if n} == {"stocks": 2, "fx_rates": 1, "price_updates": 1}
    assert [tuple(r) for r in spark.read.parquet(f"{stored}/fx_rates.parquet").collect()] == [("05/03/2023", 0.27, None)]


def test_file_without_header_fails(spark, tmp_path):
    lines = [("north/stocks", "stocks", 2, "3001,Acme,Penny Stock"), ("south/stocks", "stocks", 1, "num,name,type")]
    schema = "file string, feed string, line_no long, line string"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "csv_exports.parquet"))
    with pytest.raises(ValueError, match="north"):
        jobs.load_feeds_from_csv(spark, str(tmp_path))
