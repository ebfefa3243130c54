"""Brokers' working sessions from the call stream.

A session is a run of a broker's lines, by ``logged_at``, with no pause above ``PAUSE``. Lines land
in any order, so a session can still grow or join another one at any time, and no watermark may
close it. Each micro-batch therefore stores the runs within its own lines, and ``broker_sessions``
joins the stored runs: two runs at most a pause apart belong to one session, whichever batches they
came from. A batch replayed after a restart rewrites only its own runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.functions.text import parse_day_first, utc_day
from ledgerfold.operators import calls
from ledgerfold.streaming.calls import BATCH, write_updates

PAUSE = "60 minutes"


def _joined(runs: DataFrame, *within: str) -> DataFrame:
    """``runs`` of equal ``within``, joined where the next begins at most ``PAUSE`` after all before it ended."""
    in_order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    paused = F.col("session_start") > F.max("session_end").over(before) + F.expr(f"INTERVAL {PAUSE}")
    return (
        runs.withColumn("_paused", F.coalesce(paused, F.lit(False)).cast("long"))
        .withColumn("_session", F.sum("_paused").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*within, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_purchases").alias("n_purchases"),
        )
        .drop("_session")
    )


def joined_runs(runs: DataFrame) -> DataFrame:
    """Joins runs within each day first, so that a busy broker's lines are spread over many tasks."""
    daily = _joined(runs.withColumn("_day", utc_day("session_start")), "broker_id", "_day")
    return _joined(daily.drop("_day"), "broker_id")


def runs_of_lines(lines: DataFrame, brokers: DataFrame) -> DataFrame:
    """The runs within ``lines``, which are valid and distinct. Lines without a known broker are left out."""
    each = calls.with_broker_id(lines, brokers).where("broker_id is not null")
    return joined_runs(
        each.select(
            "broker_id",
            F.col("logged_at").alias("session_start"),
            F.col("logged_at").alias("session_end"),
            F.lit(1).cast("long").alias("n_calls"),
            (calls.classify() == 1).cast("long").alias("n_purchases"),
        )
    )


def session_lines(stream: DataFrame) -> DataFrame:
    """The valid lines, with no more than a session needs: all of it is shuffled to find copies, which are alike."""
    dated = stream.withColumn("call_date", parse_day_first("call_date"))
    return calls.valid_lines(dated).select(*calls.LINE_KEY, "broker", "value", "logged_at")


def follow_sessions(
    stream: DataFrame, brokers: DataFrame, out: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start storing the runs of every micro-batch under ``out``. Copies of a line count once."""
    lines = session_lines(stream).dropDuplicates(calls.LINE_KEY)
    return write_updates(
        lines, out, checkpoint, available_now=available_now, summary=lambda batch: runs_of_lines(batch, brokers)
    )


def broker_sessions(spark: SparkSession, out: str) -> DataFrame:
    """broker_id, session_start, session_end, n_calls and n_purchases of every session so far."""
    return joined_runs(spark.read.parquet(out).drop(BATCH))
