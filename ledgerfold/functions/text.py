"""Column expressions for the firm's text conventions.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates in the feeds, e.g. 05/03/2023 is 5 March 2023.
DAY_FIRST = "dd/MM/yyyy"
_DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# A call value: optional '-', digits, optional '.digits', optional trailing '$'.
_WELL_FORMED_VALUE = r"^-?[0-9]+(\.[0-9]+)?\$?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Comparison key for names: case and trailing spaces do not matter."""
    return F.lower(F.rtrim(col(c)))


def is_all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits (NULL stays NULL)."""
    return col(c).rlike(r"^[0-9]+\z")


def parse_day_first(c: str | Column) -> Column:
    """Parse ``dd/MM/yyyy`` text into a date; NULL unless a real date in exactly that form."""
    text = col(c)
    return F.when(text.rlike(_DAY_FIRST_SHAPE), F.try_to_date(text, DAY_FIRST))


def is_well_formed_value(c: str | Column) -> Column:
    return col(c).rlike(_WELL_FORMED_VALUE)


def email_provider(c: str | Column) -> Column:
    """Provider part of an e-mail address by the firm's fixed text rule.

    With ``p`` the position of the first '@' (0 when absent) and ``L`` the
    length without trailing spaces, the provider is the lower-cased run of
    ``L - p - 4`` characters after the '@', cut to 20 characters, or '' when
    that length is not positive. The rule assumes a four-character suffix
    such as '.com', so 'x@host.co.il' gives 'host.c'.
    """
    email = col(c)
    at = F.instr(email, "@")
    n = F.length(F.rtrim(email)) - at - F.lit(4)
    cut = F.substring(F.lower(F.substring(email, at + 1, F.greatest(n, F.lit(0)))), 1, 20)
    return F.when(email.isNull(), F.lit(None).cast("string")).when(n <= 0, F.lit("")).otherwise(cut)


def calendar_month() -> list[Column]:
    """month and year of the call date, the grouping of every monthly figure."""
    return [F.month("date").alias("month"), F.year("date").alias("year")]


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
