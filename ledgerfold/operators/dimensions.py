"""Lookup tables and dimensions of the warehouse.

Each function takes raw feeds (and earlier lookups) as DataFrames and returns
the table as a DataFrame; writing and checking are left to the load jobs in
``ledgerfold.plans``. Functions that also find rows to quarantine return a
``(table, quarantine)`` pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import email_provider, is_all_digits, name_key, parse_day_first
from ledgerfold.operators.cleansing import (
    allow_list_join,
    cleaned_email,
    lower_provider,
    repaired_phone,
    with_code_flags,
)
from ledgerfold.operators.keys import with_consecutive_ids, with_lookup_ids
from ledgerfold.operators.lookups import containment_matches, unique_name_lookup

TRANSACTION_TYPES = [(0, "No Transaction"), (1, "Investor Purchase Transaction"), (2, "Investor Sale Transaction")]


def stock_type_keys(stocks: DataFrame) -> DataFrame:
    """st_id, st_name, type_key: one row per type; spellings equal after lower-casing and rtrim are one type."""
    per_type = (
        stocks.where(F.col("type").isNotNull())
        .groupBy(name_key("type").alias("type_key"))
        .agg(F.min("type").alias("st_name"))
    )
    return with_lookup_ids(per_type, ["type_key"], "st_id").select(
        F.col("st_id").cast("int"), "st_name", "type_key"
    )


def stock_types(stocks: DataFrame) -> DataFrame:
    return stock_type_keys(stocks).select("st_id", "st_name")


def dim_stock(stocks: DataFrame, type_keys: DataFrame) -> DataFrame:
    """stock_id, name, stock_type: each stock with its type replaced by the type id."""
    return stocks.join(type_keys.select("type_key", "st_id"), name_key("type") == F.col("type_key"), "left").select(
        F.col("num").alias("stock_id"), "name", F.col("st_id").alias("stock_type")
    )


def dim_stock_spots(stock_prices: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily prices keyed by (stock_id, date), and the rows left out with their reason.

    Exact repeats count once; a key seen with two different values (NULL is a
    value) is a conflict and gives no row.
    """
    parsed = stock_prices.withColumn("date", parse_day_first("time"))
    known_nums = stocks.select(F.col("num").alias("_known")).distinct()
    flagged = parsed.join(known_nums, F.col("num") == F.col("_known"), "left")
    bad_date = flagged.where(F.col("date").isNull()).select("num", "time", "value", F.lit("bad_date").alias("reason"))
    unknown = flagged.where(F.col("date").isNotNull() & F.col("_known").isNull()).select(
        "num", "time", "value", F.lit("unknown_stock").alias("reason")
    )
    usable = flagged.where(F.col("date").isNotNull() & F.col("_known").isNotNull()).drop("_known")
    per_key = usable.groupBy("num", "date").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_n_values"),
        F.max("value").alias("value"),
    )
    spots = per_key.where(F.col("_n_values") == 1).select(F.col("num").alias("stock_id"), "date", "value")
    conflicting = per_key.where(F.col("_n_values") > 1).select("num", "date")
    conflicts = usable.join(conflicting, ["num", "date"], "left_semi").select(
        "num", "time", "value", F.lit("conflict").alias("reason")
    )
    return spots, bad_date.unionByName(unknown).unionByName(conflicts)


def countries(past: DataFrame) -> DataFrame:
    """country_id, country_name, country_curr, country_areacode from past investors' phones."""
    prefix = F.substring_index("phone", "-", 1)
    rows = past.where((F.instr("phone", "-") > 0) & is_all_digits(prefix)).select(
        F.col("state").alias("country_name"),
        F.col("cur").alias("country_curr"),
        prefix.try_cast("int").alias("country_areacode"),
    )
    distinct = rows.where(F.col("country_areacode").isNotNull()).distinct()
    ordered = ["country_name", "country_curr", "country_areacode"]
    return with_lookup_ids(distinct, ordered, "country_id").select(
        F.col("country_id").cast("int"), *ordered
    )


def email_providers(past: DataFrame) -> DataFrame:
    """supplier_id, suppliername: allow-list of providers seen among past investors."""
    providers = (
        past.where(F.col("email").isNotNull())
        .select(email_provider("email").alias("suppliername"))
        .where(F.col("suppliername") != "")
        .distinct()
    )
    return with_lookup_ids(providers, ["suppliername"], "supplier_id").select(
        F.col("supplier_id").cast("int"), "suppliername"
    )


def exchange_rates(fx_rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily rates keyed by er_date, and the rows left out (bad date, conflicting day)."""
    parsed = fx_rates.withColumn("er_date", parse_day_first("date"))
    bad = parsed.where(F.col("er_date").isNull()).select("date", "s_to_d", "e_to_d", F.lit("bad_date").alias("reason"))
    usable = parsed.where(F.col("er_date").isNotNull())
    per_day = usable.groupBy("er_date").agg(
        F.count_distinct(F.struct("s_to_d", "e_to_d")).alias("_n_values"),
        F.max(F.struct("s_to_d", "e_to_d")).alias("_rates"),
    )
    rates = per_day.where(F.col("_n_values") == 1).select("er_date", "_rates.s_to_d", "_rates.e_to_d")
    conflicts = usable.join(per_day.where(F.col("_n_values") > 1).select("er_date"), "er_date", "left_semi").select(
        "date", "s_to_d", "e_to_d", F.lit("conflict").alias("reason")
    )
    return rates, bad.unionByName(conflicts)


def dim_manager(brokers: DataFrame) -> DataFrame:
    """manager_id, name, bdate: brokers whose number is some broker's managerid."""
    managers = brokers.select(F.col("managerid").alias("_mid")).where(F.col("_mid").isNotNull()).distinct()
    return brokers.join(managers, F.col("num") == F.col("_mid"), "left_semi").select(
        F.col("num").alias("manager_id"), "name", parse_day_first("bdate").alias("bdate")
    )


def dim_broker(brokers: DataFrame) -> DataFrame:
    """broker_id, name, bdate, manager_id for every broker; the original number is the key."""
    return brokers.select(
        F.col("num").alias("broker_id"),
        "name",
        parse_day_first("bdate").alias("bdate"),
        F.col("managerid").alias("manager_id"),
    )


def transaction_types(spark) -> DataFrame:
    return spark.createDataFrame(TRANSACTION_TYPES, "transactiontype_id int, description string")


# ---------------------------------------------------------------- investors

_PAST_COLS = ["num", "name", "email", "state", "cur", "phone", "annual_salary"]


def conformed_past_investors(past: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per distinct num; nums carried by differing rows are quarantined."""
    row = F.struct(*_PAST_COLS)
    per_num = past.groupBy("num").agg(F.count_distinct(row).alias("_n_rows"), F.max(row).alias("_row"))
    good = per_num.where(F.col("_n_rows") == 1).select("_row.*")
    conflicting = per_num.where(F.col("_n_rows") > 1).select("num")
    quarantine = past.join(conflicting, "num", "left_semi").withColumn("reason", F.lit("conflicting_rows"))
    return good, quarantine


def past_country_ids(past_rows: DataFrame, country_table: DataFrame) -> DataFrame:
    """Adds country_id: the country whose name equals state ignoring case and trailing spaces."""
    lookup = unique_name_lookup(country_table, name_key("country_name"), "country_id", "_ckey").drop("n_matches")
    return past_rows.join(lookup, name_key("state") == F.col("_ckey"), "left").drop("_ckey")


def state_country_matches(states: DataFrame, country_table: DataFrame) -> DataFrame:
    """state, n_names, country_id: countries whose name occurs in the typed state, ignoring case.

    country_id is set only when exactly one country name matches and that name
    belongs to a single countries row.
    """
    pairs = containment_matches(states, "state", country_table, "country_name")
    ids = country_table.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("country_id").alias("_cid")
    )
    per_state = pairs.join(ids, "country_name").groupBy("state").agg(
        F.count_distinct("country_name").alias("n_names"),
        F.sum("_rows").alias("_rows"),
        F.min("_cid").alias("_cid"),
    )
    return per_state.select(
        "state", "n_names", F.when((F.col("n_names") == 1) & (F.col("_rows") == 1), F.col("_cid")).alias("country_id")
    )


def new_investor_rows(new: DataFrame, country_table: DataFrame, first_id: int) -> DataFrame:
    """New investors numbered from ``first_id`` in order of all five columns, NULLs first."""
    matches = state_country_matches(new.select("state"), country_table).select(
        F.col("state").alias("_state"), "country_id"
    )
    numbered = with_consecutive_ids(
        new, ["investor_name", "email", "state", "income", "phone"], "investor_id", first=first_id
    )
    return numbered.join(matches, F.col("state") == F.col("_state"), "left").select(
        "investor_id",
        F.col("investor_name").alias("name"),
        "email",
        "country_id",
        "phone",
        F.col("income").alias("annual_salary"),
    )


def investor_rows(past: DataFrame, new: DataFrame, country_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Past and new investors with country_id resolved, before e-mail and phone rules.

    Returns the rows and the quarantine of past nums with differing rows.
    """
    good_past, quarantine = conformed_past_investors(past)
    past_rows = past_country_ids(good_past, country_table).select(
        F.col("num").alias("investor_id"), "name", "email", "country_id", "phone", "annual_salary"
    )
    max_num = past.agg(F.max("num").alias("m")).first()["m"]
    first_new = (int(max_num) if max_num is not None else 2000) + 1
    return past_rows.unionByName(new_investor_rows(new, country_table, first_new)), quarantine


def cleanse_investors(rows: DataFrame, providers: DataFrame, country_table: DataFrame) -> DataFrame:
    """Applies the three investor rules in one pass: blank bad e-mails, lower-case providers, repair phones."""
    with_provider = allow_list_join(rows.withColumn("_provider", email_provider("email")), providers, "_provider")
    flagged = with_code_flags(with_provider, country_table)
    clean = cleaned_email("email", "provider_allowed")
    return flagged.select(
        "investor_id",
        "name",
        lower_provider(clean, "_provider").alias("email"),
        F.col("country_id").cast("int").alias("country_id"),
        repaired_phone("phone").alias("phone"),
        F.col("annual_salary").cast("double").alias("annual_salary"),
    )


def spot_batch(batch: DataFrame, stocks: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch of submitted prices into rows to append and refused rows.

    A (num, day) is accepted when the stock exists, the day parses, the key is
    not stored yet and all its batch rows agree on the value (exact repeats
    count once). Refused rows keep their columns plus a reason:
    'unknown_stock', 'bad_date', 'exists' or 'conflict'.
    """
    parsed = batch.select("num", "time", "value", parse_day_first("time").alias("date"))
    known = stocks.select(F.col("num").alias("_known")).distinct()
    stored_keys = stored.select(
        F.col("stock_id").alias("_stored_id"), F.col("date").alias("_stored_date"), F.lit(True).alias("_stored")
    )
    flagged = parsed.join(known, F.col("num") == F.col("_known"), "left").join(
        stored_keys, (F.col("num") == F.col("_stored_id")) & (F.col("date") == F.col("_stored_date")), "left"
    )
    candidate = F.col("_known").isNotNull() & F.col("date").isNotNull() & F.col("_stored").isNull()
    per_key = (
        flagged.where(candidate)
        .groupBy("num", "date")
        .agg(
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_n_values"),
            F.max("value").alias("value"),
        )
    )
    accepted = per_key.where(F.col("_n_values") == 1).select(F.col("num").alias("stock_id"), "date", "value")
    conflicting = per_key.where(F.col("_n_values") > 1).select("num", "date", F.lit(True).alias("_conflict"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_stock"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("_stored").isNotNull(), F.lit("exists"))
        .when(F.col("_conflict").isNotNull(), F.lit("conflict"))
    )
    refused = (
        flagged.join(conflicting, ["num", "date"], "left")
        .select("num", "time", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return accepted, refused
