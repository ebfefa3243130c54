"""Working sessions from a stream of call lines. All lines are made up for the tests."""

import datetime as dt

from ledgerfold.sources.storage import fresh_folder, storage_root, table_path
from ledgerfold.streaming import sessions
from ledgerfold.streaming.calls import read_call_stream

from test_calls import BROKERS, LOG_SCHEMA

NIGHT = dt.datetime(2023, 3, 6, 23, 0)


def line(no, minutes, broker="1001", value="5$", date="06/03/2023"):
    return (broker, date, "Acme", value, 2001, 3, "f", no, NIGHT + dt.timedelta(minutes=minutes))


ARRIVALS = [
    # An hour apart is one session, over midnight too; a second more is not.
    [line(2, 0), line(3, 180), line(4, 240, value=None), line(5, 300 + 1 / 60)],
    # The lines in between come later and join what was apart. One comes again.
    [line(6, 60), line(7, 120, value="-5$"), line(2, 0), line(8, 0, "ann lee"), line(9, 500, "1002")],
    # Left out: two brokers have this name, the value is malformed, there is no such day.
    [line(10, 270, "Bo Chan"), line(11, 280, value="x"), line(12, 290, date="31/02/2023")],
]
EXPECTED = [(1001, 0, 240, 6, 4), (1001, 300 + 1 / 60, 300 + 1 / 60, 1, 1), (1002, 500, 500, 1, 1)]


def followed(spark, arrivals):
    brokers = spark.createDataFrame(BROKERS, "num long, name string, managerid long, bdate string")
    run = fresh_folder(storage_root(spark), "test-sessions")
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(table_path(run, f"landing/a{i}"))
        stream = read_call_stream(spark, table_path(run, "landing/a*"))
        sessions.follow_sessions(stream, brokers, table_path(run, "out"), table_path(run, "checkpoint")).awaitTermination()
    return sorted(tuple(r) for r in sessions.broker_sessions(spark, table_path(run, "out")).collect())


def test_sessions_do_not_depend_on_the_order_of_arrival(spark):
    at = lambda minutes: NIGHT + dt.timedelta(minutes=minutes)
    expected = [(broker, at(start), at(end), *counts) for broker, start, end, *counts in EXPECTED]
    assert followed(spark, ARRIVALS) == expected
    assert followed(spark, ARRIVALS[::-1]) == expected


def test_only_what_sessions_need_is_shuffled(spark):
    lines = sessions.session_lines(spark.createDataFrame(ARRIVALS[2], LOG_SCHEMA))
    assert lines.columns == ["source_file", "line_no", "broker", "value", "logged_at"]
    assert [r.line_no for r in lines.collect()] == [10]
