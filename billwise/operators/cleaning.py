"""Generic cleaning operators. They know nothing about billing.

Each takes and returns a DataFrame, so they compose into one logical plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.money import RATE_TYPE, fx_rate, to_cents
from billwise.functions.parse import strict_date, strict_decimal
from billwise.functions.text import blank_to_null, is_valid_email, trim_spaces


def dedup_exact(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols`` (NULL equals NULL).

    Loader metadata is left out, so copies that differ only there collapse.
    Partial aggregation collapses copies before the shuffle, so a heavily
    repeated row costs one row of shuffle per map task.
    """
    return df.select(*cols).distinct()


def normalize_text(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Clean text columns in place. ``spec`` maps a column to a mode:

    ``trim`` (spaces only), ``lower``, ``upper`` (trim, then fold case), or any
    of those with a ``_blank_null`` suffix to turn an empty result into NULL.
    """
    exprs: dict[str, Column] = {}
    for name, mode in spec.items():
        base, _, blank = mode.partition("_blank")
        value = trim_spaces(name)
        if base == "lower":
            value = F.lower(value)
        elif base == "upper":
            value = F.upper(value)
        elif base != "trim":
            raise ValueError(f"unknown normalisation {mode!r} for {name}")
        if blank:
            value = F.nullif(value, F.lit(""))
        exprs[name] = value
    return df.withColumns(exprs)


def strict_cast(df: DataFrame, types: Mapping[str, str], fmt: str = "yyyy-MM-dd", table: str = "") -> DataFrame:
    """Type text columns as ``date`` or ``decimal(p,s)``; blank is NULL, malformed raises.

    The error names the column, and the ``table`` if given.
    """
    exprs: dict[str, Column] = {}
    for name, typ in types.items():
        label = f"{table}.{name}" if table else name
        if typ == "date":
            exprs[name] = strict_date(name, label, fmt)
        elif typ.startswith("decimal("):
            precision, scale = (int(x) for x in typ[len("decimal(") : -1].split(","))
            exprs[name] = strict_decimal(name, precision, label, scale)
        else:
            raise ValueError(f"strict_cast supports date and decimal, not {typ}")
    return df.withColumns(exprs)


def mask_invalid(df: DataFrame, col: str, valid: Column, raw_col: str | None = None) -> DataFrame:
    """Keep ``col`` only where ``valid`` holds, else NULL; the original goes to ``<col>_raw``."""
    raw_name = raw_col or f"{col}_raw"
    return df.withColumn(raw_name, F.col(col)).withColumn(
        col, F.when(valid, F.col(col))
    )


def clean_email(df: DataFrame, col: str = "email") -> DataFrame:
    """Blank-to-NULL the email, keep it as ``<col>_raw`` and NULL any invalid shape."""
    df = df.withColumn(col, blank_to_null(col))
    return mask_invalid(df, col, is_valid_email(col))


def classify_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], col: str = "reject_reason") -> DataFrame:
    """Add ``col``: the name of the first rule whose condition is true, else NULL."""
    expr = None
    for reason, condition in rules:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return df.withColumn(col, expr if expr is not None else F.lit(None).cast("string"))


def split_quarantine(df: DataFrame, col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Disjoint, lossless split into (usable rows without ``col``, rejected rows)."""
    clean = df.filter(F.col(col).isNull()).drop(col)
    rejected = df.filter(F.col(col).isNotNull())
    return clean, rejected


def convert_currency(
    df: DataFrame,
    amount: str,
    currency: str,
    rates: Mapping[str, Decimal],
    rate_col: str = "fx_rate_to_eur",
    out_col: str = "amount_eur",
) -> DataFrame:
    """Add the EUR rate and the amount in EUR rounded to cents; both NULL for an unknown currency."""
    df = df.withColumn(rate_col, fx_rate(F.col(currency), rates).cast(RATE_TYPE))
    return df.withColumn(out_col, to_cents(F.col(amount), F.col(rate_col)))


def zero_fill(
    facts: DataFrame,
    grid: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """One row per grid key: the facts' measures, or the given zero where there is no fact.

    ``measures`` maps a measure column to its zero value. The grid must be
    unique on ``keys``; the facts must be aggregated to one row per key.
    """
    joined = grid.join(facts, list(keys), "left")
    return joined.select(
        *keys,
        *[F.coalesce(F.col(m), zero).alias(m) for m, zero in measures.items()],
    )
