"""What investors hold, and what they gained: trades turned into shares and matched first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerfold.functions.money import exact_product, money

# Counts of shares, and prices, whose products keep every digit.
SHARES = DecimalType(20, 6)
PRICE = DecimalType(17, 8)
# Dividing money by this type gives exactly six decimals, rounded once.
_DIVISOR = DecimalType(20, 10)

POSITION = ["investor_id", "stock_id"]


def with_shares(trades: DataFrame, spots: DataFrame) -> DataFrame:
    """Purchases and sales with a known investor and stock, their price and number of ``shares``.

    Shares are the trade's dollars by the price of its own day, to six decimals. They are NULL
    when the dollars or the price are missing, or the price is not above 0. Trades that already
    have their ``price`` keep it.
    """
    known = trades.where(F.col("transactiontype").isin(1, 2) & F.col("investor_id").isNotNull() & F.col("stock_id").isNotNull())
    price = F.col("price").try_cast(_DIVISOR)
    shares = F.when(price > 0, (money("transaction_value_dollars") / price).try_cast(SHARES))
    if "price" not in known.columns:
        prices = spots.select("stock_id", "date", F.col("value").alias("price"))
        known = known.join(prices, ["stock_id", "date"], "left")
    return known.withColumn("shares", shares)


def latest_prices(spots: DataFrame) -> DataFrame:
    """(stock_id, last_price): the latest known price of every stock that ever had one."""
    return spots.where("value is not null").groupBy("stock_id").agg(F.max_by("value", "date").alias("last_price"))


def investor_holdings(trades: DataFrame, spots: DataFrame) -> DataFrame:
    """Shares bought, sold and held per investor and stock, and their worth at the latest price."""

    def total(kind: int):
        return F.coalesce(F.sum(F.when(F.col("transactiontype") == kind, F.col("shares"))), F.lit(0))

    held = (
        with_shares(trades, spots)
        .groupBy(*POSITION)
        .agg(
            total(1).alias("shares_bought"),
            total(2).alias("shares_sold"),
            F.count_if(F.col("shares").isNull()).alias("n_unpriced"),
        )
        .withColumn("shares_held", F.col("shares_bought") - F.col("shares_sold"))
    )
    return held.join(latest_prices(spots), "stock_id", "left").select(
        *POSITION,
        "shares_bought",
        "shares_sold",
        "shares_held",
        "n_unpriced",
        "last_price",
        exact_product("shares_held", "last_price").alias("market_value"),
    )


def realised_gains(trades: DataFrame, spots: DataFrame) -> DataFrame:
    """Cost, proceeds and gain of every sale, matched with earlier purchases, first bought first sold.

    ``trades`` carry logged_at, which orders trades of one day. Shares bought by an investor are
    numbered in the order of purchase; ``used`` tells how many of them all sales so far took. It is
    the running total of sales, less what was sold without an earlier purchase: the deepest
    point that purchases less sales ever reached below zero. A sale's cost is that of all shares
    used after it less that before it. So one sort by time and one by share number do, and no trade
    is paired with others.
    """
    is_sale = F.col("transactiontype") == 2
    rows = with_shares(trades, spots).withColumn("price", F.col("price").try_cast(PRICE))
    unknown = F.col("shares").isNull() | F.col("price").isNull()
    in_time = Window.partitionBy(*POSITION).orderBy("date", "logged_at", "source_file", "line_no")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(~unknown, F.col("shares"))
    nothing = F.lit(0).cast(DecimalType(30, 6))
    running = (
        rows.withColumn("bought", F.coalesce(F.sum(F.when(~is_sale, counted)).over(so_far), nothing))
        .withColumn("sold", F.coalesce(F.sum(F.when(is_sale, counted)).over(so_far), nothing))
        .withColumn("used", F.col("sold") + F.least(nothing, F.min(F.col("bought") - F.col("sold")).over(so_far)))
        .withColumn("matched", F.col("used") - F.lag("used", 1, 0).over(in_time))
        .withColumn("paid", F.sum(F.when(~is_sale, counted * F.col("price"))).over(so_far))
    )
    # Where a row stands among the numbered shares: a purchase at its first one, a sale at its last.
    first_share = F.col("bought") - F.col("shares")
    placed = running.where(is_sale | ~unknown).withColumn("place", F.when(is_sale, F.col("used")).otherwise(first_share))
    by_share = Window.partitionBy(*POSITION).orderBy("place", "transactiontype", "date", "logged_at", "source_file", "line_no")
    purchase = F.struct("place", "price", (F.col("paid") - F.col("shares") * F.col("price")).alias("paid_before"))
    latest = F.last(F.when(~is_sale, purchase), ignorenulls=True).over(by_share)
    since = (F.col("place") - F.col("purchase.place")).cast(SHARES)
    spent = F.coalesce(F.col("purchase.paid_before") + since * F.col("purchase.price"), F.lit(0))
    sales = placed.withColumn("purchase", latest).where(is_sale).withColumn("spent", spent)
    cost = F.col("spent") - F.lag("spent", 1, 0).over(by_share)
    known = sales.withColumn("unknown", unknown).withColumn("cost", cost)
    proceeds = F.col("matched").cast(SHARES) * F.col("price")

    def if_known(value):
        return F.when(~F.col("unknown"), value)

    return known.select(
        "source_file",
        "line_no",
        *POSITION,
        "date",
        if_known(F.col("shares")).alias("shares_sold"),
        if_known(F.col("matched")).alias("matched_shares"),
        if_known(F.col("cost")).alias("cost"),
        if_known(proceeds).alias("proceeds"),
        if_known(proceeds - F.col("cost")).alias("gain"),
    )


def carried_prices(spots: DataFrame, days: int) -> DataFrame:
    """Prices that also stand for up to ``days`` later days without one; price_date is their own day.

    Every price is repeated for the days up to the next known one, so a stock still has one row a day.
    """
    next_priced = F.lead("date").over(Window.partitionBy("stock_id").orderBy("date"))
    last_day = F.least(F.date_add("date", days), F.date_sub(next_priced, 1))
    return (
        spots.where("value is not null")
        .withColumn("_last", last_day)
        .select("stock_id", F.explode(F.sequence("date", "_last")).alias("day"), "value", F.col("date").alias("price_date"))
        .withColumnRenamed("day", "date")
    )
