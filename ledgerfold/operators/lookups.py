"""Name lookups that never multiply rows.

A name may belong to several rows of a lookup table (two brokers share a
name). Joining on it directly would duplicate the calls that use it, so every
lookup is first reduced to one row per comparison key with a match count, and
a key held by more than one row resolves to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_name_lookup(df: DataFrame, key: Column, value: str, key_col: str = "lookup_key") -> DataFrame:
    """One row per ``key``: ``value`` when exactly one row holds the key, else NULL; plus ``n_matches``."""
    return (
        df.where(key.isNotNull())
        .groupBy(key.alias(key_col))
        .agg(F.count(F.lit(1)).alias("n_matches"), F.min(value).alias(value))
        .select(key_col, "n_matches", F.when(F.col("n_matches") == 1, F.col(value)).alias(value))
    )


#: Rows without a key join on one of this many negative keys.
MISSING_KEYS = 4096


def missing_key(row_key: list[str]) -> Column:
    """A negative key, by a hash of the row, so that rows without a key do not meet in one task."""
    return -F.lit(1) - F.pmod(F.xxhash64(*row_key), F.lit(MISSING_KEYS))


def left_lookup(rows: DataFrame, lookup: DataFrame, key: str, row_key: list[str]) -> DataFrame:
    """Left join on ``key``, an id that is never negative, with rows without a key spread evenly."""
    keyed = rows.withColumn("_key", F.coalesce(F.col(key), missing_key(row_key)))
    return keyed.join(lookup.where(F.col(key) >= 0).withColumnRenamed(key, "_key"), "_key", "left").drop("_key")


def containment_matches(texts: DataFrame, text_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """Pairs (text, name) where the name occurs in the text, ignoring case.

    Instead of testing every text against every name, each distinct text is
    expanded into its substrings no longer than the longest name, and the
    substrings are equi-joined to the lower-cased names. The expansion is
    bounded by text length times the longest name, and the join is an
    ordinary hash join, so neither side has to be broadcast.
    """
    longest = names.agg(F.max(F.length(F.lower(name_col))).alias("m")).first()["m"] or 0
    longest = max(int(longest), 1)
    lowered = (
        texts.where(F.col(text_col).isNotNull())
        .select(F.col(text_col).alias("_text"))
        .distinct()
        .withColumn("_low", F.lower("_text"))
        .where(F.length("_low") > 0)
    )
    starts = lowered.withColumn("_i", F.explode(F.sequence(F.lit(1), F.length("_low"))))
    subs = starts.withColumn(
        "_len",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(int(longest)), F.length("_low") - F.col("_i") + 1))),
    ).select("_text", F.expr("substring(_low, _i, _len)").alias("_sub"))
    keyed_names = names.where(F.length(name_col) > 0).select(
        F.lower(F.col(name_col)).alias("_sub"), F.col(name_col).alias("_name")
    )
    return (
        subs.distinct()
        .join(keyed_names, "_sub")
        .select(F.col("_text").alias(text_col), F.col("_name").alias(name_col))
        .distinct()
    )
