"""Column-level building blocks: text cleaning, strict typing and money."""

from billwise.functions.money import MONEY_TYPE, RATE_TYPE, fx_rate, money_sum, to_cents
from billwise.functions.parse import (
    is_valid_date,
    is_valid_decimal,
    lenient_date,
    strict_date,
    strict_decimal,
)
from billwise.functions.text import (
    COUNTRY_CODE_PATTERN,
    EMAIL_PATTERN,
    blank_to_null,
    is_country_code,
    is_valid_email,
    lower_trim,
    trim_spaces,
    upper_trim,
)

__all__ = [
    "COUNTRY_CODE_PATTERN",
    "EMAIL_PATTERN",
    "MONEY_TYPE",
    "RATE_TYPE",
    "blank_to_null",
    "fx_rate",
    "is_country_code",
    "is_valid_date",
    "is_valid_decimal",
    "is_valid_email",
    "lenient_date",
    "lower_trim",
    "money_sum",
    "strict_date",
    "strict_decimal",
    "to_cents",
    "trim_spaces",
    "upper_trim",
]
