"""Investors who were entered more than once, under the same or a similar name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.groups import connected_components

#: Single characters that may be inserted, deleted or replaced between two similar names.
MAX_EDITS = 2

# What is left of a name without any one or two of its characters, and the name itself.
_SHORTENED = """
    concat(array(name), IF(length(name) = 0, array(), flatten(transform(sequence(1, length(name)), i ->
        transform(sequence(i, length(name)), j ->
            concat(substring(name, 1, i - 1), substring(name, i + 1, greatest(j - i - 1, 0)), substring(name, j + 1)))))))
"""


def _contacts(investors: DataFrame) -> DataFrame:
    """(contact, name, investor_id) for every e-mail address and phone number, dialling codes left out."""
    phone = F.when(F.contains("phone", F.lit("-")), F.expr("substring(phone, instr(phone, '-') + 1)"))
    keys = {"e": F.lower(F.trim("email")), "p": phone}
    contacts = F.array(*[F.when(key != "", F.concat(F.lit(kind), key)) for kind, key in keys.items()])
    rows = investors.where("name is not null").select(
        F.explode(contacts).alias("contact"), F.lower(F.trim("name")).alias("name"), "investor_id"
    )
    return rows.where("contact is not null")


def similar_investors(investors: DataFrame) -> DataFrame:
    """Links (a, b) between investors with a common contact and similar names.

    Investors with the same contact and name link to the smallest of them only. Two names that are
    at most two edits apart become equal when each loses at most two characters. So different names of a
    contact are joined on what is left of them, and not every name with every other.
    """
    contacts = _contacts(investors)
    named = contacts.groupBy("contact", "name").agg(F.min("investor_id").alias("a"))
    same = contacts.join(named, ["contact", "name"]).where("investor_id <> a").select("a", F.col("investor_id").alias("b"))
    shared = named.groupBy("contact").agg(F.count("*").alias("names")).where("names > 1")
    parts = named.join(shared, "contact", "left_semi").withColumn(
        "part", F.explode(F.array_distinct(F.transform(F.expr(_SHORTENED), lambda text: F.xxhash64(text))))
    )
    left, right = (parts.select("contact", "part", F.col("name").alias(n), F.col("a").alias(i)) for n, i in (("one", "a"), ("other", "b")))
    pairs = left.join(right, ["contact", "part"]).where("one < other").select("a", "b", "one", "other").distinct()
    near = pairs.where((F.levenshtein("one", "other") <= MAX_EDITS) & (F.col("a") != F.col("b"))).select("a", "b")
    return same.union(near).distinct()


def duplicate_investors(investors: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """investor_id, group_id (its smallest investor_id) and name of everyone in a group of linked investors."""
    groups = connected_components(similar_investors(investors), store)
    return investors.join(groups, F.col("investor_id") == F.col("node")).select(
        "investor_id", F.col("component").alias("group_id"), "name"
    )
