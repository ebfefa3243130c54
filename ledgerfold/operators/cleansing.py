"""Investor cleansing rules: e-mail providers and phone dialling codes.

The firm learns its standards from the past investors (which providers are
allowed, which dialling code each country has) and applies them to every
investor row before it enters the investor dimension:

* an e-mail whose provider is not on the allow-list is blanked (the row stays)
  and reported;
* the provider text inside an address is lower-cased, nothing else changes;
* a phone gets its country's dialling code, prepended when it has no '-' and
  replacing a prefix that is no known code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import col, email_provider, is_all_digits


def distinct_emails(past: DataFrame, new: DataFrame) -> DataFrame:
    """Every non-NULL e-mail text of both investor feeds, once."""
    return (
        past.select("email")
        .unionByName(new.select("email"))
        .where(F.col("email").isNotNull())
        .distinct()
    )


def with_email_provider(df: DataFrame, email_col: str = "email", out: str = "provider") -> DataFrame:
    return df.withColumn(out, email_provider(email_col))


def allow_list_join(df: DataFrame, providers: DataFrame, provider_col: str = "provider") -> DataFrame:
    """Adds ``provider_allowed`` (boolean) from the allow-list ``email_providers``.

    The allow-list has one row per provider, so the left join never adds rows.
    """
    allowed = providers.select(F.col("suppliername").alias("_allowed_provider")).where(
        F.col("_allowed_provider").isNotNull() & (F.col("_allowed_provider") != "")
    )
    return df.join(allowed, F.col(provider_col) == F.col("_allowed_provider"), "left").withColumn(
        "provider_allowed", F.col("_allowed_provider").isNotNull()
    ).drop("_allowed_provider")


def cleaned_email(email: str | Column, provider_allowed: str | Column) -> Column:
    return F.when(col(provider_allowed), col(email))


def lower_provider(email: str | Column, provider: str | Column) -> Column:
    """Replace every occurrence of the provider, found ignoring case, by the lower-case provider."""
    e, p = col(email), col(provider)
    pattern = F.concat(F.lit("(?iu)\\Q"), p, F.lit("\\E"))
    replacement = F.regexp_replace(p, r"([\\$])", r"\\$1")
    return F.when(e.isNull(), e).when((p.isNull()) | (p == ""), e).otherwise(F.regexp_replace(e, pattern, replacement))


def null_invalid_emails(emails: DataFrame, providers: DataFrame) -> DataFrame:
    """email, cleaned_email: the address when its provider is allowed, else NULL."""
    keyed = allow_list_join(with_email_provider(emails), providers)
    return keyed.select("email", cleaned_email("email", "provider_allowed").alias("cleaned_email"))


def rejected_emails(past: DataFrame, new: DataFrame, providers: DataFrame) -> DataFrame:
    """Investor rows (repeats included) whose non-NULL e-mail has a provider not allowed."""
    rows = past.select(F.lit("past").alias("source"), "name", "email").unionByName(
        new.select(F.lit("new").alias("source"), F.col("investor_name").alias("name"), "email")
    )
    keyed = allow_list_join(with_email_provider(rows.where(F.col("email").isNotNull())), providers)
    return keyed.where(~F.col("provider_allowed")).select("source", "name", "email", "provider")


def normalize_email_case(emails: DataFrame) -> DataFrame:
    """email, normalized_email: provider text lower-cased inside the address."""
    return emails.select("email", lower_provider("email", email_provider("email")).alias("normalized_email"))


def with_code_flags(df: DataFrame, countries: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Adds ``_country_code`` (the row's country) and ``_prefix_known`` (prefix is some country's code)."""
    by_id = countries.select(
        F.col("country_id").alias("_cid"), F.col("country_areacode").cast("string").alias("_country_code")
    )
    codes = countries.select(F.col("country_areacode").cast("long").alias("_known_code")).distinct()
    phone = F.col(phone_col)
    prefix = F.substring_index(phone, "-", 1)
    prefix_code = F.when(F.instr(phone, "-") > 0, F.when(is_all_digits(prefix), prefix.try_cast("long")))
    return (
        df.withColumn("_prefix_code", prefix_code)
        .join(by_id, F.col("country_id") == F.col("_cid"), "left")
        .join(codes, F.col("_prefix_code") == F.col("_known_code"), "left")
        .withColumn("_prefix_known", F.col("_known_code").isNotNull())
        .drop("_cid", "_known_code", "_prefix_code")
    )


def repaired_phone(phone: str | Column) -> Column:
    """Phone with the country's dialling code; expects the columns added by ``with_code_flags``."""
    p = col(phone)
    code = F.col("_country_code")
    return (
        F.when(p.isNull(), p)
        .when(F.instr(p, "-") == 0, F.concat(code, F.lit("-"), p))
        .when(~F.col("_prefix_known"), F.concat(code, p.substr(F.instr(p, "-"), F.length(p))))
        .otherwise(p)
    )


def repair_phone_codes(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """phone, country_id, repaired_phone for every distinct (phone, country_id) with a phone."""
    distinct = rows.select("phone", "country_id").where(F.col("phone").isNotNull()).distinct()
    flagged = with_code_flags(distinct, countries)
    return flagged.select("phone", "country_id", repaired_phone("phone").alias("repaired_phone"))
