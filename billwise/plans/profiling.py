"""Profiles of the raw exports: exact repeats, untypeable values and spelling variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.parse import is_valid_date, is_valid_decimal
from billwise.functions.text import blank_to_null, is_country_code, lower_trim, upper_trim
from billwise.sources.raw import BUSINESS_COLUMNS, RAW_TABLES

# (table, column, kind, precision) of every typed raw column.
TYPED_COLUMNS = (
    ("raw_customers", "created_at", "date", None),
    ("raw_subscriptions", "monthly_price", "decimal", 10),
    ("raw_subscriptions", "start_date", "date", None),
    ("raw_subscriptions", "end_date", "date", None),
    ("raw_invoices", "invoice_date", "date", None),
    ("raw_invoices", "amount", "decimal", 12),
)


def raw_duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Groups of raw rows equal in every business column (NULL equal to NULL), with copies.

    Partial aggregation counts copies on each map task first, so a row copied
    very many times costs one shuffled row per task.
    """
    out = None
    for table in RAW_TABLES:
        cols = BUSINESS_COLUMNS[table]
        groups = (
            raw[table]
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("source_table"), F.col(cols[0]).alias("id"), "copies")
        )
        out = groups if out is None else out.unionByName(groups)
    return out


def malformed_value_scan(raw: dict[str, DataFrame], cfg: BillingConfig) -> DataFrame:
    """Every present raw date or amount text that cannot be typed, with its row id.

    A date must be a real calendar date written yyyy-mm-dd; an amount a plain
    decimal that fits its column once rounded to cents. Any row here must fail
    a refresh before it publishes.
    """
    malformed: dict[str, dict[str, Column]] = {}
    for table, col, kind, precision in TYPED_COLUMNS:
        text = blank_to_null(col)
        ok = is_valid_date(text, cfg.date_format) if kind == "date" else is_valid_decimal(text, precision)
        malformed.setdefault(table, {})[col] = text.isNotNull() & ~ok
    return reduce(DataFrame.unionByName, [_malformed_values(raw[t], t, bad) for t, bad in malformed.items()])


def _malformed_values(df: DataFrame, table: str, malformed: dict[str, Column]) -> DataFrame:
    """One row per malformed value of ``df``, found in one pass; ``malformed`` tells per column whether a row's is."""
    values = [
        F.when(bad, F.struct(F.lit(col).alias("column_name"), F.col("_row_id").alias("row_id"), F.col(col).alias("value")))
        for col, bad in malformed.items()
    ]
    rows = df.filter(reduce(Column.__or__, malformed.values()))
    return rows.select(F.lit(table).alias("source_table"), F.inline(F.array_compact(F.array(*values))))


def normalized_value_variants(raw: dict[str, DataFrame], cfg: BillingConfig) -> DataFrame:
    """Raw spellings of enumerated columns, their normalised form and whether it is accepted.

    Rows are counted per raw spelling first; normalisation then runs once per
    distinct spelling rather than once per row.
    """
    specs = [
        ("raw_subscriptions", "plan_name", lower_trim, lambda v: v.isin(*cfg.plans)),
        ("raw_subscriptions", "status", lower_trim, lambda v: v.isin(*cfg.subscription_statuses)),
        ("raw_invoices", "status", lower_trim, lambda v: v.isin(*cfg.invoice_statuses)),
        ("raw_invoices", "currency", upper_trim, lambda v: v.isin(*cfg.fx_rates)),
        ("raw_customers", "country", lambda c: F.nullif(upper_trim(c), F.lit("")), is_country_code),
    ]
    out = None
    for table, col, normalize, accepted in specs:
        counts = raw[table].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        normalized = normalize(F.col("raw_value"))
        part = counts.select(
            F.lit(table).alias("source_table"),
            F.lit(col).alias("column_name"),
            "raw_value",
            normalized.alias("normalized_value"),
            "rows",
            F.coalesce(accepted(normalized), F.lit(False)).alias("accepted"),
        )
        out = part if out is None else out.unionByName(part)
    return out
