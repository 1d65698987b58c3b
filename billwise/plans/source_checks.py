"""Warn-level diagnostics on the raw exports.

They read raw text exactly as delivered, so spellings that staging accepts,
such as ``ACTIVE`` or ``SEK``, are still reported here. None of them blocks a
refresh; they describe the quality of the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.parse import PLAIN_DECIMAL_PATTERN, strict_date
from billwise.functions.text import blank_to_null, is_valid_email
from billwise.operators.checks import (
    check_accepted_values,
    check_relationship,
    check_unique,
    count_violations,
    status_of,
)
from billwise.operators.joins import salted_join

# Raw columns declared not NULL, per table.
SOURCE_NOT_NULL = {
    "raw_customers": ("customer_id", "country", "created_at"),
    "raw_subscriptions": ("subscription_id", "customer_id", "monthly_price", "start_date"),
    "raw_invoices": ("invoice_id", "subscription_id", "invoice_date", "amount"),
}
# Raw key columns expected to be unique.
SOURCE_UNIQUE = {
    "raw_customers": "customer_id",
    "raw_subscriptions": "subscription_id",
    "raw_invoices": "invoice_id",
}
# (child table, child column, parent table, parent column)
SOURCE_RELATIONSHIPS = (
    ("raw_subscriptions", "customer_id", "raw_customers", "customer_id"),
    ("raw_invoices", "subscription_id", "raw_subscriptions", "subscription_id"),
)
# Columns that must hold a positive number.
SOURCE_POSITIVE = (("raw_subscriptions", "monthly_price"), ("raw_invoices", "amount"))


def source_accepted_lists(cfg: BillingConfig) -> list[tuple[str, str, tuple[str, ...]]]:
    return [
        ("raw_subscriptions", "plan_name", cfg.plans),
        ("raw_subscriptions", "status", cfg.subscription_statuses),
        ("raw_invoices", "currency", cfg.source_currencies),
        ("raw_invoices", "status", cfg.invoice_statuses),
    ]


def _tagged(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), "*")


def source_not_null_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for the declared not-NULL raw columns: one pass per table."""
    parts = []
    for table, cols in SOURCE_NOT_NULL.items():
        counts = count_violations(raw[table], {c: F.col(c).isNull() for c in cols}, "column_name")
        parts.append(counts.select(F.lit(table).alias("source_table"), "column_name", "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status_of(F.col("failures"), "warn"))


def source_unique_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw key values held by more than one row, compared as exact text."""
    parts = [_tagged(check_unique(raw[t], c, rows=raw[t].count()), t, c) for t, c in SOURCE_UNIQUE.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def source_accepted_values_checks(raw: dict[str, DataFrame], cfg: BillingConfig) -> DataFrame:
    """Raw values outside their accepted lists, exact and case sensitive; NULL passes."""
    out = None
    for table, col, values in source_accepted_lists(cfg):
        part = _tagged(check_accepted_values(raw[table], col, values), table, col)
        out = part if out is None else out.unionByName(part)
    return out


def source_relationship_checks(
    raw: dict[str, DataFrame], hot_subscription_ids: Sequence[str] = (), buckets: int = 32
) -> DataFrame:
    """Child rows whose non-NULL raw key matches no raw parent key exactly.

    Invoices of hot subscription ids are salted across tasks.
    """
    out = None
    for child, col, parent, field in SOURCE_RELATIONSHIPS:
        hot = hot_subscription_ids if child == "raw_invoices" else ()
        orphans = check_relationship(raw[child], col, raw[parent], field, hot, buckets).select(
            F.lit(child).alias("source_table"),
            F.lit(col).alias("column_name"),
            F.col(col).alias("value"),
            F.col("_row_id").alias("child_row_id"),
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def not_positive_text(c: str | Column, label: str) -> Column:
    """True when trimmed decimal text is <= 0 at full precision; NULL or blank gives NULL.

    The sign is read from the text itself (a leading minus, or no non-zero
    digit), so no rounding can turn 0.004 into zero. Text that is not a plain
    decimal raises.
    """
    text = blank_to_null(c)
    non_positive = text.startswith("-") | ~text.rlike("[1-9]")
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(text.rlike(PLAIN_DECIMAL_PATTERN), non_positive)
        .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {label}: "), text)))
    )


def source_positive_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw prices and amounts that are not positive, one row per raw row."""
    out = None
    for table, col in SOURCE_POSITIVE:
        bad = raw[table].filter(not_positive_text(col, f"{table}.{col}")).select(
            F.lit(table).alias("source_table"),
            F.lit(col).alias("column_name"),
            F.col(col).alias("value"),
            F.col("_row_id").alias("row_id"),
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def source_email_check(raw_cust: DataFrame) -> DataFrame:
    """Raw emails, untrimmed, without the email shape; NULL passes, '' fails."""
    email = F.col("email")
    return raw_cust.filter(email.isNotNull() & ~is_valid_email(email)).select("customer_id", "email")


def _raw_date(c: str, label: str, cfg: BillingConfig) -> Column:
    return strict_date(c, label, cfg.date_format)


def customer_created_by_cutoff(raw_cust: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Raw customer rows created after the cutoff."""
    created = _raw_date("created_at", "raw_customers.created_at", cfg)
    return raw_cust.filter(created > F.lit(cfg.cutoff)).select("customer_id", "created_at")


def customer_created_before_subscription(
    raw_cust: DataFrame, raw_subs: DataFrame, cfg: BillingConfig
) -> DataFrame:
    """Customers whose earliest raw subscription starts before their recorded creation.

    Subscriptions are reduced to the earliest start per raw customer id before
    the join, which gives the same minimum as joining every pair.
    """
    first = (
        raw_subs.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_cid"))
        .agg(F.min(_raw_date("start_date", "raw_subscriptions.start_date", cfg)).alias("first_subscription_start"))
    )
    groups = raw_cust.select("customer_id", "created_at").distinct()
    created = _raw_date("created_at", "raw_customers.created_at", cfg)
    return (
        groups.join(first, F.col("customer_id") == F.col("_cid"), "inner")
        .filter(F.col("first_subscription_start") < created)
        .select("customer_id", "created_at", "first_subscription_start")
    )


def subscription_end_after_start(raw_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Raw subscription rows whose end date precedes their start date."""
    start = _raw_date("start_date", "raw_subscriptions.start_date", cfg)
    end = _raw_date("end_date", "raw_subscriptions.end_date", cfg)
    return raw_subs.filter(end < start).select("subscription_id", "start_date", "end_date")


def subscription_dates_by_cutoff(raw_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Raw subscriptions starting or ending after the cutoff."""
    cutoff = F.lit(cfg.cutoff)
    start = _raw_date("start_date", "raw_subscriptions.start_date", cfg)
    end = _raw_date("end_date", "raw_subscriptions.end_date", cfg)
    return raw_subs.filter(
        F.coalesce(start > cutoff, F.lit(False)) | F.coalesce(end > cutoff, F.lit(False))
    ).select("subscription_id", "start_date", "end_date", "status")


def no_invoice_after_cancellation(
    raw_inv: DataFrame, raw_subs: DataFrame, cfg: BillingConfig, hot_subscription_ids: Sequence[str] = ()
) -> DataFrame:
    """Raw invoices dated after their raw subscription's end date, whatever the status.

    Only subscriptions with an end date can violate, so they are filtered before
    the equi-join on the raw id. A filter on the invoice date, or a comparison
    that implies one, would read every date text twice.
    """
    inv = raw_inv.select(
        "invoice_id",
        F.col("subscription_id").alias("_sid"),
        _raw_date("invoice_date", "raw_invoices.invoice_date", cfg).alias("invoice_date"),
    ).filter(F.col("_sid").isNotNull())
    subs = raw_subs.select(
        "subscription_id", _raw_date("end_date", "raw_subscriptions.end_date", cfg).alias("end_date")
    ).filter(F.col("subscription_id").isNotNull() & F.col("end_date").isNotNull())
    joined = salted_join(inv, subs, "_sid", "subscription_id", "inner", hot_subscription_ids, cfg.salt_buckets)
    return (
        joined.filter(F.coalesce(F.col("invoice_date") > F.col("end_date"), F.lit(False)))
        .select("invoice_id", "subscription_id", "invoice_date", "end_date")
    )
