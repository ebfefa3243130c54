"""Exact money arithmetic.

Amounts are carried as decimals so that sums do not depend on row order or
partitioning; results are cast to double only on output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerfold.functions.text import col, is_well_formed_value

# Money in sums: 22 integer digits and 12 decimals. Products with a rate and their sums keep
# every digit.
MONEY = DecimalType(34, 12)
# Rates are below 1 and have four decimals.
RATE = DecimalType(4, 4)
# The digits of two factors, whose product always fits a decimal.
_LEFT_DIGITS = DecimalType(20, 0)
_RIGHT_DIGITS = DecimalType(17, 0)


def money(c: str | Column) -> Column:
    """A double or decimal amount as exact money (a double keeps its shortest decimal text).

    Nobody trades for 10^22 dollars: such an amount is NULL, so that it stops no report.
    """
    return col(c).try_cast(MONEY)


def rate(value: Decimal | float | str) -> Column:
    return F.lit(Decimal(str(value))).cast(RATE)


def _digits_and_exponent(number: Column) -> tuple[Column, Column]:
    """A number's digits, as text with its sign, and the power of ten to multiply them by."""
    text = number.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0)
    decimals = F.when(F.contains(mantissa, F.lit(".")), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    return F.replace(mantissa, F.lit("."), F.lit("")), exponent - decimals


def exact_product(left: str | Column, price: str | Column) -> Column:
    """``left`` (a number or its text) times ``price`` (a double), rounded once, to the nearest double.

    The digits are multiplied as whole numbers, so the size of the factors does not matter. Only
    if ``left`` has more than 20 digits are they multiplied as doubles.
    """
    left_digits, left_exponent = _digits_and_exponent(col(left))
    price_digits, price_exponent = _digits_and_exponent(col(price))
    digits = left_digits.try_cast(_LEFT_DIGITS) * price_digits.try_cast(_RIGHT_DIGITS)
    exact = F.concat(digits.cast("string"), F.lit("E"), (left_exponent + price_exponent).cast("string")).try_cast("double")
    return F.coalesce(exact, col(left).try_cast("double") * col(price).cast("double"))


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def unsigned_amount(value_text: str | Column) -> Column:
    """Digits of a well-formed call value, as text: sign and '$' stripped.

    NULL for NULL or malformed text; the caller quarantines malformed lines.
    """
    text = col(value_text)
    return F.when(is_well_formed_value(text), F.regexp_replace(text, r"^-|\$$", ""))


def is_dollar_amount(value_text: str | Column) -> Column:
    return col(value_text).endswith("$")
