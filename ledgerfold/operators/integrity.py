"""Integrity checks: keys, references, text widths and ambiguous lookups.

Each check returns the offending values as a DataFrame (empty when all is
well), so a load job can store it, alert on it or refuse to write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import is_all_digits, name_key

# Declared widths (characters) of the warehouse columns each feed column is bound for.
COLUMN_WIDTHS: dict[str, dict[str, int]] = {
    "brokers": {"name": 50},
    "stocks": {"name": 50, "type": 50},
    "past_investors": {"name": 50, "email": 100, "phone": 50, "state": 50, "cur": 20},
    "new_investors": {"investor_name": 50, "email": 100, "phone": 50},
}

# Primary keys of the feeds as they are loaded.
FEED_KEYS: dict[str, list[str]] = {
    "brokers": ["num"],
    "stocks": ["num"],
    "stock_prices": ["num", "time"],
    "fx_rates": ["date"],
    "past_investors": ["num"],
}


def key_violations(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """table_name, key_text, n_rows for key values held twice or more, or containing a NULL."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") >= 2) | has_null)
        .select(F.lit(table_name).alias("table_name"), F.concat_ws("|", *parts).alias("key_text"), "n_rows")
    )


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] = FEED_KEYS) -> DataFrame:
    checks = [key_violations(tables[t], k, t) for t, k in keys.items()]
    return reduce(DataFrame.unionByName, checks)


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str, ref: str) -> DataFrame:
    """ref, value, n_rows for non-NULL child values with no parent row."""
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = parent.select(F.col(parent_key).alias("value")).distinct()
    return counts.join(keys, "value", "left_anti").select(
        F.lit(ref).alias("ref"), F.col("value").cast("long").alias("value"), "n_rows"
    )


def check_foreign_keys(facts: DataFrame, brokers: DataFrame, investors: DataFrame, stocks: DataFrame) -> DataFrame:
    """ref, value, n_rows for the facts' ids with no dimension row; the facts are read and counted once."""
    parents = {"broker_id": brokers, "investor_id": investors, "stock_id": stocks}
    ids = F.array(*[F.struct(F.lit(c).alias("ref"), F.col(c).cast("long").alias("value")) for c in parents])
    counts = (
        facts.select(F.explode(ids).alias("_id"))
        .select("_id.*")
        .where(F.col("value").isNotNull())
        .groupBy("ref", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = [df.select(F.lit(c).alias("ref"), F.col(c).cast("long").alias("value")) for c, df in parents.items()]
    return counts.join(reduce(DataFrame.unionByName, known), ["ref", "value"], "left_anti")


def width_violations(df: DataFrame, widths: dict[str, int], table_name: str) -> DataFrame:
    """One aggregation pass over the table: per column, values over the width and the longest length."""
    aggs = []
    for c, w in widths.items():
        aggs += [
            F.count_if(F.length(c) > w).alias(f"{c}__n"),
            F.max(F.length(c)).alias(f"{c}__max"),
        ]
    one_row = df.agg(*aggs)
    stacked = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").cast("long").alias("n_rows"),
            F.col(f"{c}__max").cast("int").alias("max_length"),
        )
        for c in widths
    ]
    return (
        one_row.select(F.explode(F.array(*stacked)).alias("_w"))
        .select(F.lit(table_name).alias("table_name"), "_w.*")
        .where(F.col("n_rows") > 0)
    )


def check_column_widths(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]] = COLUMN_WIDTHS) -> DataFrame:
    return reduce(DataFrame.unionByName, [width_violations(tables[t], w, t) for t, w in widths.items()])


def ambiguous_names(texts: DataFrame, text_col: str, lookup: DataFrame, name_col: str, lookup_name: str) -> DataFrame:
    """Distinct texts (not all digits after trimming) whose name key matches two or more lookup rows."""
    candidates = (
        texts.select(F.col(text_col).alias("value"))
        .where(F.col("value").isNotNull() & ~is_all_digits(F.trim("value")))
        .distinct()
        .withColumn("_key", F.lower(F.trim("value")))
    )
    counts = lookup.groupBy(name_key(name_col).alias("_key")).agg(F.count(F.lit(1)).alias("n_matches"))
    return candidates.join(counts.where(F.col("n_matches") >= 2), "_key").select(
        F.lit(lookup_name).alias("lookup"), "value", "n_matches"
    )


def ambiguous_countries(state_matches: DataFrame) -> DataFrame:
    return state_matches.where(F.col("n_names") >= 2).select(
        F.lit("country").alias("lookup"), F.col("state").alias("value"), F.col("n_names").alias("n_matches")
    )
