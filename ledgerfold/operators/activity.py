"""Trading activity by stock, investor and currency, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import money
from ledgerfold.functions.text import calendar_month


def _sum_of_type(t: int) -> Column:
    """Sum of values of transaction type ``t``; NULLs skipped, 0 when none."""
    return F.coalesce(F.sum(F.when(F.col("transactiontype") == t, money("transaction_value_dollars"))), F.lit(0))


def stock_monthly_turnover(txns: DataFrame) -> DataFrame:
    return txns.groupBy("stock_id", *calendar_month()).agg(
        F.count_if(F.col("transactiontype") == 1).alias("n_purchases"),
        F.count_if(F.col("transactiontype") == 2).alias("n_sales"),
        _sum_of_type(1).alias("purchase_dollars"),
        _sum_of_type(2).alias("sale_dollars"),
    )


def investor_monthly_activity(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("investor_id", *calendar_month())
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_if(F.col("transactiontype") == 1).alias("n_purchases"),
            F.count_if(F.col("transactiontype") == 2).alias("n_sales"),
            _sum_of_type(1).alias("purchase_dollars"),
            _sum_of_type(2).alias("sale_dollars"),
        )
        .withColumn("net_dollars", F.col("purchase_dollars") - F.col("sale_dollars"))
    )


def investor_commission_value(commissions: DataFrame) -> DataFrame:
    """Commission earned per investor over the whole history."""
    return commissions.groupBy("investor_id").agg(
        F.max("currency").alias("currency"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("commission").alias("total_commission"),
    )


def currency_commission_by_month(commissions: DataFrame) -> DataFrame:
    return commissions.groupBy("currency", *calendar_month()).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("commission").alias("commission")
    )


def transactions_local_currency(rated: DataFrame) -> DataFrame:
    """Value in the investor's own currency: dollars divided by dollars-per-unit."""
    return rated.select(
        "source_file",
        "line_no",
        "currency",
        "transaction_value_dollars",
        "exchange_rate",
        F.try_divide(F.col("transaction_value_dollars"), F.col("exchange_rate")).alias("local_value"),
    )


def approx_distinct_investors(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per broker and month (mergeable partial sketches)."""
    return facts.groupBy("broker_id", *calendar_month()).agg(
        F.approx_count_distinct("investor_id", rsd=relative_error).alias("n_investors")
    )


def approx_trade_value_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of trade value per stock type and month (sketch-based)."""
    valued = txns.where(F.col("transaction_value_dollars").isNotNull())
    q = F.percentile_approx("transaction_value_dollars", [0.5, 0.9, 0.99], accuracy)
    return (
        valued.groupBy("stock_type", *calendar_month())
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "stock_type",
            "month",
            "year",
            "n_values",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
