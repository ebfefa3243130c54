"""Enrichment of call facts: manager, currency, stock type, rates, prices and commission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import RATE, money, rate
from ledgerfold.operators.lookups import left_lookup
from ledgerfold.rates import DEFAULT_RATES, PayRates

LINE_KEY = ["source_file", "line_no"]


def investor_currency(investor_countries: DataFrame, country_table: DataFrame) -> DataFrame:
    """investor_id, currency: the currency of each investor's country (one row per investor)."""
    curr = country_table.select(F.col("country_id").alias("_cid"), F.col("country_curr").alias("currency"))
    return investor_countries.join(curr, F.col("country_id") == F.col("_cid"), "left").select(
        "investor_id", "currency"
    )


def calls_full_info(
    facts: DataFrame, brokers: DataFrame, currencies: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Each fact row with its broker's manager, investor's currency and stock's type.

    Every lookup has one row per key, so the row count equals the fact's.
    """
    teamed = left_lookup(facts, brokers.select("broker_id", "manager_id"), "broker_id", LINE_KEY)
    out = with_stock_type(with_currency(teamed, currencies), stocks)
    cols = [
        "call_id",
        "source_file",
        "line_no",
        "broker_id",
        "manager_id",
        "investor_id",
        "currency",
        "date",
        "transactiontype",
        "stock_id",
        "stock_type",
        "transaction_value_dollars",
    ]
    return out.select(*[c for c in cols if c in out.columns])


def with_stock_type(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    return left_lookup(facts, stocks.select("stock_id", "stock_type"), "stock_id", LINE_KEY)


def with_currency(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    return left_lookup(facts, currencies, "investor_id", LINE_KEY)


def transactions(calls: DataFrame) -> DataFrame:
    """Investor purchases (1) and sales (2)."""
    return calls.where(F.col("transactiontype").isin(1, 2))


def exchange_rate_for(currency: str | Column) -> Column:
    """Dollars per unit of the currency; expects er_date, s_to_d and e_to_d joined in."""
    cur = F.col(currency) if isinstance(currency, str) else currency
    return (
        F.when(F.col("er_date").isNull(), F.lit(None).cast("double"))
        .when(cur == "Euro", F.col("e_to_d"))
        .when(cur == "Shekel", F.col("s_to_d"))
        .otherwise(F.lit(1.0))
    )


def with_exchange_rate(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds exchange_rate for the call's day; NULL for every currency when the day has no rate row."""
    return (
        calls.join(rates, F.col("date") == F.col("er_date"), "left")
        .withColumn("exchange_rate", exchange_rate_for("currency"))
        .drop("er_date", "s_to_d", "e_to_d")
    )


def with_spot_price(facts: DataFrame, spots: DataFrame) -> DataFrame:
    """Fact rows with a stock and the stock's price on exactly the call's day."""
    prices = spots.select("stock_id", "date", F.col("value").alias("spot_price"))
    return facts.where(F.col("stock_id").isNotNull()).join(prices, ["stock_id", "date"], "left")


def company_commission(rates: PayRates = DEFAULT_RATES) -> Column:
    """Exact commission on a transaction row (decimal); NULL when the value is NULL."""
    v = money("transaction_value_dollars")
    type_rate = F.when(F.col("stock_type") == rates.low_fee_stock_type, rate(rates.company_rate_low_fee_type)).otherwise(
        rate(rates.company_rate_other_types)
    )
    surcharge = rate(0)
    for currency, extra in sorted(rates.currency_surcharge.items(), reverse=True):
        surcharge = F.when(F.col("currency") == currency, rate(extra)).otherwise(surcharge)
    return v * (type_rate + surcharge).cast(RATE)


def with_company_commission(txns: DataFrame, rates: PayRates = DEFAULT_RATES) -> DataFrame:
    """Adds ``commission`` (exact decimal) to each transaction."""
    return txns.withColumn("commission", company_commission(rates))
