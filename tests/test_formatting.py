"""Report text: six significant digits, half away from zero, three-digit exponents."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerfold.functions.formatting import with_six_digit_text


def expected(d: Decimal | None, suffix: str) -> str | None:
    """Brute force with Python decimals."""
    if d is None:
        return None
    if d == 0:
        return "0" + suffix
    sign = "-" if d < 0 else ""
    a = abs(d)
    e = a.adjusted()
    m = a.scaleb(-e).quantize(Decimal("1.00000"), rounding=ROUND_HALF_UP)
    if m >= 10:
        m, e = m / 10, e + 1
    if -4 <= e < 6:
        text = format(m.scaleb(e).quantize(Decimal(1).scaleb(min(0, e - 5))), "f")
        body = text.rstrip("0").rstrip(".") if "." in text else text
    else:
        mant = format(m, "f").rstrip("0").rstrip(".")
        body = f"{mant}e{'-' if e < 0 else '+'}{abs(e):03d}"
    return sign + body + suffix


def render(spark, values, suffix="$"):
    schema = StructType([StructField("v", DecimalType(38, 10))])
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["t"] for r in with_six_digit_text(df, "t", "v", suffix).collect()]


def test_examples(spark):
    values = [Decimal("874.3314"), Decimal("100"), Decimal("-2500000"), Decimal("1234567"), None, Decimal("0")]
    assert render(spark, values) == ["874.331$", "100$", "-2.5e+006$", "1.23457e+006$", None, "0$"]


def test_edges_match_brute_force(spark):
    values = [
        Decimal("874.3315"),
        Decimal("123456.5"),
        Decimal("999999.5"),
        Decimal("999999.4"),
        Decimal("0.0001"),
        Decimal("0.00012345"),
        Decimal("0.000012345"),
        Decimal("-0.5"),
        Decimal("66.6666666667"),
        Decimal("1E+20"),
        Decimal("12.5"),
        Decimal("0.1953125"),
    ]
    assert render(spark, values, "%") == [expected(v, "%") for v in values]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=6, allow_nan=False), min_size=200, max_size=200))
def test_random_amounts_match_brute_force(spark, values):
    assert render(spark, values) == [expected(v, "$") for v in values]
