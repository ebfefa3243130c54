"""From call-log lines to the call fact.

A call-log line names its broker and stock either by number or by name, and
its value is empty (no trade), a dollar amount (``1234.5$``) or a share count
(``18``); a leading '-' marks an investor sale. The fact stores one row per
valid line with resolved ids, a transaction type and the trade's dollar value.

All lookups are joins against tables reduced to one row per key, so a line
never turns into two rows, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import exact_product, unsigned_amount
from ledgerfold.functions.text import is_all_digits, is_well_formed_value, name_key, parse_day_first
from ledgerfold.operators.keys import with_line_ids
from ledgerfold.operators.lookups import missing_key, unique_name_lookup

LINE_KEY = ["source_file", "line_no"]
PARSED_COLUMNS = ["source_file", "line_no", "broker", "call_date", "stock", "value", "iid", "month", "logged_at"]
FACT_COLUMNS = [
    "source_file",
    "line_no",
    "broker_id",
    "investor_id",
    "date",
    "transactiontype",
    "stock_id",
    "transaction_value_dollars",
]


def distinct_lines(call_log: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-delivered copies of a line count once."""
    return call_log.dropDuplicates(LINE_KEY)


def parse_call_log(call_log: DataFrame) -> DataFrame:
    """Distinct lines with call_date parsed from dd/MM/yyyy (NULL when not a real date)."""
    return distinct_lines(dated_lines(call_log))


def dated_lines(call_log: DataFrame) -> DataFrame:
    return call_log.withColumn("call_date", parse_day_first("call_date")).select(*PARSED_COLUMNS)


def in_latest_month(lines: DataFrame, call_log: DataFrame) -> DataFrame:
    """The dated lines in the calendar month of the latest valid call of ``call_log``."""
    month = F.trunc("call_date", "month")
    latest = valid_lines(dated_lines(call_log)).agg(F.max(month).alias("_month"))
    # One-row frame: broadcasting it is bounded whatever the data size.
    return lines.join(F.broadcast(latest), month == F.col("_month")).drop("_month")


def failure_reason(call_date_col: str = "call_date", value_col: str = "value"):
    """'bad_date', 'bad_value' or NULL for a parsed line."""
    value = F.col(value_col)
    return F.when(F.col(call_date_col).isNull(), F.lit("bad_date")).when(
        value.isNotNull() & ~is_well_formed_value(value), F.lit("bad_value")
    )


def validate_call_log(parsed: DataFrame) -> DataFrame:
    """source_file, line_no, reason for every line that cannot be loaded."""
    return parsed.select(*LINE_KEY, failure_reason().alias("reason")).where(F.col("reason").isNotNull())


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(failure_reason().isNull())


def classify(value_col: str = "value"):
    """0 no transaction, 1 investor purchase, 2 investor sale."""
    value = F.col(value_col)
    return (
        F.when(value.isNull(), F.lit(0)).when(value.startswith("-"), F.lit(2)).otherwise(F.lit(1)).cast("int")
    )


def broker_name_lookup(brokers: DataFrame) -> DataFrame:
    return unique_name_lookup(brokers, name_key("name"), "num", "_broker_key").select(
        "_broker_key", F.col("num").alias("_broker_by_name")
    )


def stock_name_lookup(stocks: DataFrame) -> DataFrame:
    return unique_name_lookup(stocks, name_key("name"), "num", "_stock_key").select(
        "_stock_key", F.col("num").alias("_stock_by_name")
    )


def with_broker_id(lines: DataFrame, brokers: DataFrame) -> DataFrame:
    """Adds broker_id: digits are the id itself, other text a unique name match, else NULL."""
    text = F.trim(F.col("broker"))
    by_digits = is_all_digits(text)
    keyed = lines.withColumn("_broker_key", F.when(~by_digits, F.lower(text)).otherwise(missing_key(LINE_KEY).cast("string")))
    return (
        keyed.join(broker_name_lookup(brokers), "_broker_key", "left")
        .withColumn("broker_id", F.when(by_digits, text.try_cast("long")).when(~by_digits, F.col("_broker_by_name")))
        .drop("_broker_key", "_broker_by_name")
    )


def with_stock_id(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Adds stock_id for traded lines (value not NULL): digits are the id, other text a unique name match."""
    text = F.trim(F.col("stock"))
    traded = F.col("value").isNotNull()
    by_digits = is_all_digits(text)
    keyed = lines.withColumn("_stock_key", F.when(traded & ~by_digits, F.lower(text)).otherwise(missing_key(LINE_KEY).cast("string")))
    return (
        keyed.join(stock_name_lookup(stocks), "_stock_key", "left")
        .withColumn(
            "stock_id",
            F.when(traded & by_digits, text.try_cast("long")).when(traded & ~by_digits, F.col("_stock_by_name")),
        )
        .drop("_stock_key", "_stock_by_name")
    )


def with_dollar_value(lines: DataFrame, spots: DataFrame, *, keep_price: bool = False) -> DataFrame:
    """Adds ``transaction_value_dollars`` for lines carrying stock_id and a parsed date.

    A '$' amount is taken as it is; a share count is priced at the stock's
    price on exactly the call's date, in exact arithmetic. The sign is dropped. If ``spots`` tells
    the day that a price is from (price_date), the lines priced by it do too. Lines that need no
    price (no trade, dollar amounts, unresolved stock) are most of the log;
    a NULL join key would send them all to one reducer whenever the price
    table is too large to broadcast, so they join on a negative stock key
    spread by a hash of the line, which no price row carries. With ``keep_price``, every line with a
    stock gets that day's price as ``price``, dollar amounts too.
    """
    amount = unsigned_amount("value")
    is_shares = F.col("value").isNotNull() & ~F.col("value").endswith("$")
    needs_price = is_shares & F.col("stock_id").isNotNull()
    wants_price = F.col("stock_id").isNotNull() if keep_price else needs_price
    keyed = lines.withColumn("_want_stock", F.when(wants_price, F.col("stock_id")).otherwise(missing_key(LINE_KEY)))
    prices = spots.where(F.col("stock_id") >= 0).select(
        F.col("stock_id").alias("_price_stock"), F.col("date").alias("_price_date"), F.col("value").alias("_price"),
        *[c for c in spots.columns if c == "price_date"],
    )
    joined = keyed.join(
        prices,
        (F.col("_want_stock") == F.col("_price_stock")) & (F.col("call_date") == F.col("_price_date")),
        "left",
    )
    value = F.when(F.col("value").endswith("$"), amount.cast("double")).when(
        needs_price & F.col("_price").isNotNull(), exact_product(amount, "_price")
    )
    if keep_price:
        joined = joined.withColumn("price", F.col("_price"))
    return joined.withColumn("transaction_value_dollars", value).drop("_want_stock", "_price_stock", "_price_date", "_price")


def fact_rows(
    valid: DataFrame, brokers: DataFrame, stocks: DataFrame, spots: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows without call_id for valid parsed lines, with the lines' columns ``keep`` besides.

    ``keep`` may also name ``price``, the stock's price on the call's day.
    """
    identified = with_stock_id(with_broker_id(valid, brokers), stocks)
    resolved = with_dollar_value(identified, spots, keep_price="price" in keep)
    ids = ["call_id"] if "call_id" in valid.columns else []
    return resolved.select(
        *ids,
        *LINE_KEY,
        "broker_id",
        F.col("iid").alias("investor_id"),
        F.col("call_date").alias("date"),
        classify().alias("transactiontype"),
        "stock_id",
        "transaction_value_dollars",
        *keep,
    )


def with_call_ids(lines: DataFrame, first: int | Column = 1, *, repeated: bool = False) -> DataFrame:
    """Adds call_id 1..n (from ``first``) in (source_file, line_no) order, without a global sort task.

    Ids depend only on the line keys, so valid lines can be numbered before
    their ids and values are resolved; ``fact_rows`` keeps the column. Of ``repeated`` lines, one each is kept.
    """
    return with_line_ids(lines, "source_file", "line_no", "call_id", first=first, repeated=repeated)
