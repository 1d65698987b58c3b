"""Strict typing of raw text: ISO dates and plain decimals.

A blank value is NULL. A value that is present but cannot be typed is an error,
never a silent NULL: the strict readers raise inside the task, and the
``is_*`` predicates let a scan report every malformed value up front.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.functions.text import blank_to_null

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional sign, digits, then optionally a point and more digits. \z, unlike $, refuses a final newline.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def decimal_type(precision: int, scale: int = 2) -> str:
    return f"decimal({precision},{scale})"


def is_valid_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """True for a real calendar date written as yyyy-mm-dd. Expects trimmed text."""
    return _iso_date(text, fmt).isNotNull()


def is_valid_decimal(text: Column, precision: int, scale: int = 2) -> Column:
    """True for a plain decimal that fits decimal(precision, scale) once rounded."""
    return text.rlike(PLAIN_DECIMAL_PATTERN) & text.try_cast(
        decimal_type(precision, scale)
    ).isNotNull()


def _iso_date(text: Column, fmt: str) -> Column:
    """ISO date text as a date, NULL for any other text.

    A cast reads the usual year-month-day order several times faster than a
    pattern does.
    """
    parsed = text.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(text, fmt)
    return F.when(text.rlike(ISO_DATE_PATTERN), parsed)


def _or_raise(parsed: Column, text: Column, message: str) -> Column:
    """``parsed``, or an error where it is NULL but there is text. Names ``parsed`` once, so it is parsed once."""
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"{message}: "), text))))


def strict_date(c: str | Column, label: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Trimmed ISO date text as a date; blank is NULL, malformed text raises."""
    text = blank_to_null(c)
    return _or_raise(_iso_date(text, fmt), text, f"malformed date in {label}")


def strict_decimal(c: str | Column, precision: int, label: str, scale: int = 2) -> Column:
    """Trimmed decimal text rounded half away from zero to ``scale`` places.

    Blank is NULL; text that is not a plain decimal, or does not fit, raises.
    """
    text = blank_to_null(c)
    parsed = F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(decimal_type(precision, scale)))
    return _or_raise(parsed, text, f"malformed amount in {label}")


def lenient_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Trimmed date text as a date, NULL when blank or not a date.

    For diagnostics over raw data, which must report rather than fail.
    """
    return _iso_date(blank_to_null(c), fmt)
