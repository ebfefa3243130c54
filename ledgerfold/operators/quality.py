"""Data-quality reports on the feeds and the call fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.text import utc_day


def trades_missing_price(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Trades with no dollar value, with the reason, so prices can be chased."""
    known = stocks.select(F.col("stock_id").alias("_known")).distinct()
    missing = facts.where(F.col("transactiontype").isin(1, 2) & F.col("transaction_value_dollars").isNull())
    return missing.join(known, F.col("stock_id") == F.col("_known"), "left").select(
        "source_file",
        "line_no",
        "stock_id",
        "date",
        F.when(F.col("stock_id").isNull(), F.lit("unresolved_stock"))
        .when(F.col("_known").isNull(), F.lit("unknown_stock"))
        .otherwise(F.lit("no_price"))
        .alias("reason"),
    )


def duplicate_call_lines(lines: DataFrame) -> DataFrame:
    """Identical calls (exact text) logged on two or more different lines."""
    cols = ["broker", "call_date", "stock", "value", "iid"]
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") >= 2)


def late_call_lines(parsed: DataFrame) -> DataFrame:
    """Lines filed in a month's log other than the month of the call."""
    return parsed.where(F.col("call_date").isNotNull() & (F.col("month") != F.month("call_date"))).select(
        "source_file",
        "line_no",
        "call_date",
        "month",
        F.datediff(utc_day("logged_at"), F.col("call_date")).alias("days_late"),
    )


def price_gaps(spots: DataFrame) -> DataFrame:
    """Days without a price row strictly between a stock's first and last priced day.

    Each row looks at the next priced day of its stock; only the gaps are
    expanded into days, so the work is proportional to the data plus the gaps.
    """
    w = Window.partitionBy("stock_id").orderBy("date")
    nxt = spots.select("stock_id", "date").withColumn("_next", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("_next", "date") > 1)
    return gaps.select(
        "stock_id",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"),
    )


def fx_rate_gaps(rates: DataFrame, facts: DataFrame) -> DataFrame:
    """Call dates that have no exchange-rate row, with the number of calls on them."""
    per_day = facts.groupBy("date").agg(F.count(F.lit(1)).alias("n_calls"))
    return per_day.join(rates.select(F.col("er_date").alias("date")), "date", "left_anti")


def audit_call_load(call_log: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of every line of each call-log file.

    ``lines`` are the distinct lines resolved as facts, failing ones included, with their ``reason``.
    Missing line numbers are counted from the highest one; line 1 is the header.
    """
    received = call_log.groupBy("source_file").agg(F.count("*").alias("n_received"))
    loaded = F.col("reason").isNull()
    trade = loaded & F.col("transactiontype").isin(1, 2)
    counts = {
        "_lines": F.count("*"),
        "n_missing": F.greatest(F.max("line_no") - 1, F.lit(0)) - F.count_if(F.col("line_no") >= 2),
        "n_bad_date": F.count_if(F.col("reason") == "bad_date"),
        "n_bad_value": F.count_if(F.col("reason") == "bad_value"),
        "n_loaded": F.count_if(loaded),
        "n_no_broker": F.count_if(loaded & F.col("broker_id").isNull()),
        "n_no_stock": F.count_if(trade & F.col("stock_id").isNull()),
        "n_no_value": F.count_if(trade & F.col("transaction_value_dollars").isNull()),
    }
    audited = lines.groupBy("source_file").agg(*[count.alias(name) for name, count in counts.items()])
    names = [name for name in counts if name.startswith("n_")]
    return received.join(audited, "source_file").select(
        "source_file", "n_received", (F.col("n_received") - F.col("_lines")).alias("n_copies"), *names
    )
