"""Exact-decimal currency conversion."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,8)"
MONEY_TYPE = "decimal(18,2)"


def fx_rate(currency: Column, rates: Mapping[str, Decimal]) -> Column:
    """Rate to EUR for the currency code, NULL when the currency has no rate.

    A chain of literal comparisons: it stays inside generated code and needs
    neither a lookup table nor a join.
    """
    expr = None
    for code, rate in rates.items():
        value = F.lit(Decimal(rate)).cast(RATE_TYPE)
        expr = F.when(currency == code, value) if expr is None else expr.when(currency == code, value)
    if expr is None:
        return F.lit(None).cast(RATE_TYPE)
    return expr


def to_cents(amount: Column, rate: Column) -> Column:
    """amount x rate rounded half away from zero to cents (15.00 SEK -> 1.31 EUR).

    An amount at rate 1 is not multiplied, because exact products take long.
    """
    return F.when(rate == 1, F.round(amount, 2).cast(MONEY_TYPE)).otherwise(F.round(amount * rate, 2).cast(MONEY_TYPE))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, 0.00 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TYPE)
