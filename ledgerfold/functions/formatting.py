"""Report text for amounts and percentages.

The firm's reports show numbers with six significant digits, rounded half
away from zero, without trailing zeros: ``874.3314`` reads ``874.331``.
Magnitudes from 0.0001 up to below a million are written plainly; others in
scientific form with a signed three-digit exponent, ``1.23457e+006``.

The rounding is done on the exact decimal digits with string functions, so it
does not depend on binary floating point. The steps are separate projections:
each intermediate value is computed once per row, which keeps the generated
code small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerfold.functions.text import col

_EXACT = DecimalType(38, 16)


def _strip_fraction(whole: Column, fraction: Column) -> Column:
    trimmed = F.regexp_replace(fraction, r"0+$", "")
    return F.when(trimmed == F.lit(""), whole).otherwise(F.concat(whole, F.lit("."), trimmed))


def with_six_digit_text(df: DataFrame, out: str, value: str | Column, suffix: str = "") -> DataFrame:
    """Add column ``out``: ``value`` as six-significant-digit text plus ``suffix`` (NULL stays NULL)."""
    t = f"_{out}_fmt_"
    v, plain, ip, fp, e0, f7, rnd, mant, exp = (t + s for s in ("v", "p", "i", "f", "e0", "f7", "r", "m", "e"))
    staged = df.withColumn(v, col(value))
    kind = staged.schema[v].dataType
    if not (isinstance(kind, DecimalType) and kind.scale):
        staged = staged.withColumn(v, F.col(v).cast(_EXACT))
    staged = staged.withColumn(plain, F.abs(F.col(v)).cast("string"))
    staged = staged.withColumn(ip, F.substring_index(F.col(plain), ".", 1)).withColumn(
        fp, F.substring_index(F.col(plain), ".", -1)
    )
    lead_zeros = F.length(F.regexp_extract(F.col(fp), r"^(0*)", 1))
    significant = F.regexp_replace(F.concat(F.col(ip), F.col(fp)), r"^0+", "")
    staged = staged.withColumn(
        e0, F.when(F.col(ip) != "0", F.length(F.col(ip)) - 1).otherwise(-(lead_zeros + 1))
    ).withColumn(f7, F.rpad(F.substring(significant, 1, 7), 7, "0"))
    up = F.when(F.substring(F.col(f7), 7, 1) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    staged = staged.withColumn(rnd, F.substring(F.col(f7), 1, 6).cast("long") + up)
    carry = F.col(rnd) >= F.lit(1000000)
    staged = staged.withColumn(mant, F.when(carry, F.lit(100000)).otherwise(F.col(rnd)).cast("string")).withColumn(
        exp, F.col(e0) + F.when(carry, F.lit(1)).otherwise(F.lit(0))
    )
    m, e = F.col(mant), F.col(exp)
    plain_big = _strip_fraction(m.substr(F.lit(1), e + F.lit(1)), m.substr(e + F.lit(2), F.lit(6)))
    plain_small = _strip_fraction(F.lit("0"), F.concat(F.repeat(F.lit("0"), -e - F.lit(1)), m))
    scientific = F.concat(
        _strip_fraction(m.substr(F.lit(1), F.lit(1)), m.substr(F.lit(2), F.lit(5))),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(e).cast("string"), 3, "0"),
    )
    body = F.when(e >= 6, scientific).when(e >= 0, plain_big).when(e >= -4, plain_small).otherwise(scientific)
    number = F.col(v)
    signed = F.when(number == 0, F.lit("0")).otherwise(
        F.concat(F.when(number < 0, F.lit("-")).otherwise(F.lit("")), body)
    )
    text = F.when(number.isNull(), F.lit(None).cast("string")).otherwise(F.concat(signed, F.lit(suffix)))
    return staged.withColumn(out, text).drop(v, plain, ip, fp, e0, f7, rnd, mant, exp)


def with_report_text(df: DataFrame, columns: Sequence[tuple[str, str | Column, str]]) -> DataFrame:
    """Apply ``with_six_digit_text`` for each (out, value, suffix)."""
    for out, value, suffix in columns:
        df = with_six_digit_text(df, out, value, suffix)
    return df


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` computed in decimals; NULL when ``whole`` is 0 or NULL."""
    p = col(part).cast(DecimalType(20, 0))
    w = col(whole).cast(DecimalType(20, 0))
    return F.when(w != 0, p * F.lit(100) / w)
