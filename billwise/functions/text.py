"""Column expressions for raw text: trimming, case folding, blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid email is local@domain.tld where every part is non-empty and holds no
# '@' and no whitespace. The match covers the whole value; \z also rejects a
# final newline, which '$' would let through.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# A two-letter upper-case country code over the whole value.
COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (U+0020) only; tabs and newlines stay."""
    return F.trim(col_of(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def lower_trim(c: str | Column) -> Column:
    return F.lower(trim_spaces(c))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_spaces(c))


def is_valid_email(c: str | Column) -> Column:
    """True when the whole value has the email shape; NULL for NULL input."""
    return col_of(c).rlike(EMAIL_PATTERN)


def is_country_code(c: str | Column) -> Column:
    return col_of(c).rlike(COUNTRY_CODE_PATTERN)
