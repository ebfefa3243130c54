"""Structured Streaming over the call log.

Call-log lines are logged over time and land as files in a folder; these
jobs read that folder as a stream, in logged_at order, and keep the
warehouse current:

* ``ingest_call_stream`` appends every valid line to the fact table exactly
  once. Each micro-batch goes through the same exactly-once append as the
  incremental batch load (``ledgerfold.streaming.incremental``), with the
  micro-batch id as run number, so a batch replayed after a restart rewrites
  only its own output.
* ``broker_daily_activity`` and ``daily_commission``, written with
  ``write_updates``, keep
  running totals per (broker, call date) and per call date in Spark's state
  store. Late lines (filed weeks after the call) update their call date's
  row, whatever its age: the grouping has no time limit, and its state grows
  with brokers x days, not with lines.

Re-delivered copies of a line are dropped by streaming de-duplication on
(source_file, line_no), without a watermark, since a line may land however late.
Every query keeps its offsets and state in a checkpoint folder,
so it resumes after a stop without losing or repeating lines.

Aggregates are written per micro-batch as the rows that changed, into
``batch=<id>`` folders overwritten on replay; ``latest_rows`` reads the
current value of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.functions.money import money
from ledgerfold.functions.text import parse_day_first
from ledgerfold.operators import calls, enrich
from ledgerfold.sources.feeds import FEED_SCHEMAS
from ledgerfold.sources.storage import table_path
from ledgerfold.streaming.incremental import append_call_lines

BATCH = "batch"


def read_call_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """The call-log files landing in ``landing`` as a stream of lines.

    Files are taken in landing order, up to ``files_per_trigger`` per
    micro-batch.
    """
    return (
        spark.readStream.schema(FEED_SCHEMAS["call_log"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def distinct_stream_lines(stream: DataFrame) -> DataFrame:
    """Lines of the stream with re-delivered copies dropped and call_date parsed.

    There is no watermark: a line counts however late its file lands. The state keeps the key
    of every line, so on long streams use a state store that holds it on disk.
    """
    return stream.dropDuplicates(calls.LINE_KEY).withColumn("call_date", parse_day_first("call_date"))


def stream_fact_rows(
    stream: DataFrame, brokers: DataFrame, stocks: DataFrame, spots: DataFrame
) -> DataFrame:
    """Fact rows (without call_id) of the valid distinct lines of the stream."""
    lines = distinct_stream_lines(stream)
    return calls.fact_rows(calls.valid_lines(lines), brokers, stocks, spots)


def ingest_call_stream(
    stream: DataFrame,
    brokers: DataFrame,
    stocks: DataFrame,
    spots: DataFrame,
    store: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the stream's valid lines to the fact table under ``store``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_call_lines(batch.sparkSession, batch, brokers, stocks, spots, store, run=batch_id, with_ids=False)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def broker_daily_activity(facts: DataFrame) -> DataFrame:
    """Per (broker_id, date): calls, purchases and purchase dollars (0 when none). Works on streams."""
    purchase = F.col("transactiontype") == 1
    return facts.groupBy("broker_id", "date").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(purchase.cast("long")).alias("n_purchases"),
        F.coalesce(F.sum(F.when(purchase, money("transaction_value_dollars"))), F.lit(0)).alias(
            "purchase_dollars"
        ),
    )


def daily_commission(facts: DataFrame, brokers: DataFrame, currencies: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Per call date: the firm's commission on that day's purchases and sales (0 when all NULL)."""
    enriched = enrich.calls_full_info(facts, brokers, currencies, dim_stock)
    trades = enrich.with_company_commission(enrich.transactions(enriched))
    return trades.groupBy("date").agg(
        F.coalesce(F.sum("commission"), F.lit(0)).alias("day_commission")
    )


def write_updates(
    aggregates: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    summary: Callable[[DataFrame], DataFrame] = lambda changed: changed,
) -> StreamingQuery:
    """Start a query writing each micro-batch's changed rows, or their ``summary``, to ``out/batch=<id>``."""

    def save(changed: DataFrame, batch_id: int) -> None:
        summary(changed).write.mode("overwrite").parquet(table_path(out, f"{BATCH}={batch_id}"))

    writer = (
        aggregates.writeStream.outputMode("update")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest micro-batch that changed it."""
    updates = spark.read.parquet(out)
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
