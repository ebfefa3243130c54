"""Column expressions shared by the operators: text rules, money and report formatting."""

from ledgerfold.functions.formatting import percentage, with_report_text, with_six_digit_text
from ledgerfold.functions.money import MONEY, money, rate, to_double, unsigned_amount
from ledgerfold.functions.text import (
    email_provider,
    is_all_digits,
    is_well_formed_value,
    name_key,
    parse_day_first,
    utc_day,
)

__all__ = [
    "MONEY",
    "email_provider",
    "is_all_digits",
    "is_well_formed_value",
    "money",
    "name_key",
    "parse_day_first",
    "percentage",
    "rate",
    "with_report_text",
    "with_six_digit_text",
    "to_double",
    "unsigned_amount",
    "utc_day",
]
