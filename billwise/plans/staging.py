"""Staging and quarantine models: typed, classified raw rows.

Every raw row ends in exactly one of a usable model (``stg_*``) or a quarantine
(``rej_*``), with the reason it was rejected. Customers are never rejected: bad
contact data is masked instead, because it does not undo real revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE
from billwise.functions.parse import strict_date
from billwise.functions.text import blank_to_null
from billwise.operators.cleaning import (
    classify_rows,
    clean_email,
    convert_currency,
    dedup_exact,
    normalize_text,
    split_quarantine,
    strict_cast,
)
from billwise.operators.joins import salted_join
from billwise.sources.raw import BUSINESS_COLUMNS

SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_name",
    "monthly_price",
    "start_date",
    "end_date_raw",
    "status",
)
INVOICE_COLUMNS = (
    "invoice_id",
    "subscription_id",
    "invoice_date",
    "amount",
    "currency",
    "status",
    "fx_rate_to_eur",
    "reject_reason",
    "amount_eur",
)


def typed_subscriptions(raw_subs: DataFrame, cfg: BillingConfig, extra: Sequence[str] = ()) -> DataFrame:
    """Type raw subscription rows without de-duplicating them.

    Ids are trimmed only (a blank id stays ''), plan and status are trimmed and
    lower-cased, the price is rounded to cents and dates are strict ISO dates.
    """
    ids = {"subscription_id": "trim", "customer_id": "trim"}
    texts = normalize_text(raw_subs, {**ids, "plan_name": "lower", "status": "lower"})
    types = {"monthly_price": "decimal(10,2)", "start_date": "date", "end_date": "date"}
    typed = strict_cast(texts, types, cfg.date_format, "raw_subscriptions")
    return typed.withColumnRenamed("end_date", "end_date_raw").select(*SUBSCRIPTION_COLUMNS, *extra)


def subscription_reject_rules(cfg: BillingConfig) -> list:
    plan, price, status = F.col("plan_name"), F.col("monthly_price"), F.col("status")
    return [
        ("unknown_plan", plan.isNull() | ~plan.isin(*cfg.plans)),
        ("non_positive_price", price.isNull() | (price <= 0)),
        ("missing_start_date", F.col("start_date").isNull()),
        ("unknown_status", status.isNull() | ~status.isin(*cfg.subscription_statuses)),
    ]


def base_subscriptions(raw_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Distinct raw subscription rows, typed, each with a reject reason or NULL.

    De-duplication compares the raw text before trimming, so rows that differ
    only in case or spacing stay apart. An unknown customer or an end before
    the start is deliberately not a reason to reject.
    """
    distinct_rows = dedup_exact(raw_subs, BUSINESS_COLUMNS["raw_subscriptions"])
    return classify_rows(typed_subscriptions(distinct_rows, cfg), subscription_reject_rules(cfg))


def typed_invoices(raw_inv: DataFrame, cfg: BillingConfig, extra: Sequence[str] = ()) -> DataFrame:
    """Type raw invoice rows and add the EUR rate and amount. Never de-duplicates."""
    ids = {"invoice_id": "trim", "subscription_id": "trim"}
    texts = normalize_text(raw_inv, {**ids, "currency": "upper", "status": "lower"})
    typed = strict_cast(texts, {"invoice_date": "date", "amount": "decimal(12,2)"}, cfg.date_format, "raw_invoices")
    typed = typed.select(*BUSINESS_COLUMNS["raw_invoices"], *extra)
    return convert_currency(typed, "amount", "currency", cfg.fx_rates)


def invoice_value_rules(cfg: BillingConfig) -> list:
    """Reasons to reject an invoice for its own values, whatever its subscription."""
    amount, status = F.col("amount"), F.col("status")
    return [
        ("missing_invoice_date", F.col("invoice_date").isNull()),
        ("missing_amount", amount.isNull()),
        ("non_positive_amount", amount <= 0),
        ("unsupported_currency", F.col("fx_rate_to_eur").isNull()),
        ("unknown_status", status.isNull() | ~status.isin(*cfg.invoice_statuses)),
    ]


def classify_invoices(
    typed_inv: DataFrame,
    base_subs: DataFrame,
    cfg: BillingConfig,
    extra: Sequence[str] = (),
    hot_ids: Sequence[str] = (),
) -> DataFrame:
    """Attach each typed invoice to its subscription rows and give it a reject reason.

    Each matching base subscription row yields one output row, so conflicting
    versions of one subscription id multiply its invoices, and no match gives
    one row. The join is an equi-join on the trimmed id; the invoices of the
    ``hot_ids`` are salted over
    ``cfg.salt_buckets`` tasks, and adaptive execution splits any other skew.
    """
    parents = base_subs.select(
        F.col("subscription_id").alias("_parent_id"),
        F.col("reject_reason").alias("_parent_reason"),
    )
    joined = salted_join(typed_inv, parents, "subscription_id", "_parent_id", "left", hot_ids, cfg.salt_buckets)
    rules = [
        *invoice_value_rules(cfg),
        ("unknown_subscription", F.col("_parent_id").isNull()),
        ("rejected_subscription", F.col("_parent_reason").isNotNull()),
    ]
    return classify_rows(joined, rules).select(*INVOICE_COLUMNS, *extra)


def base_invoices(
    raw_inv: DataFrame, base_subs: DataFrame, cfg: BillingConfig, hot_ids: Sequence[str] | None = None
) -> DataFrame:
    """Typed raw invoices in EUR, each classified against its parent subscription."""
    if hot_ids is None:
        hot_ids = cfg.hot_subscription_ids
    return classify_invoices(typed_invoices(raw_inv, cfg), base_subs, cfg, hot_ids=hot_ids)


def stg_customers(raw_cust: DataFrame, base_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Distinct customer rows with invalid emails and implausible creation dates masked.

    A creation date is trusted when it is on or before the cutoff and on or
    before the customer's earliest subscription start, rejected subscriptions
    included. The raw email and date text are kept beside the cleaned values.
    """
    distinct_rows = dedup_exact(raw_cust, BUSINESS_COLUMNS["raw_customers"])
    texts = normalize_text(distinct_rows, {"customer_id": "trim", "customer_name": "trim", "country": "upper_blank_null"})
    typed = clean_email(texts).withColumns(
        {
            "created_at_raw": blank_to_null("created_at"),
            "_created": strict_date("created_at", "raw_customers.created_at", cfg.date_format),
        }
    )
    # One row per customer id before the join, so customers never fan out.
    first_start = base_subs.groupBy("customer_id").agg(F.min("start_date").alias("_first_start"))
    joined = typed.join(first_start, typed["customer_id"] == first_start["customer_id"], "left")
    created = F.col("_created")
    trusted = (created <= F.lit(cfg.cutoff)) & (created <= F.coalesce(F.col("_first_start"), created))
    return joined.select(
        typed["customer_id"],
        F.col("customer_name"),
        F.col("email"),
        F.col("email_raw"),
        F.col("country"),
        F.when(trusted, created).alias("created_at"),
        F.col("created_at_raw"),
    )


def stg_subscriptions(base_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Usable subscriptions with a trusted end date and their state at the cutoff.

    The end date is trusted when it is on or after the start. The state is
    ``pending`` for a future start that is not cancelled, ``pending_cancellation``
    for a started cancellation that ends after the cutoff, else the status.
    """
    usable, _ = split_quarantine(base_subs)
    cutoff = F.lit(cfg.cutoff)
    start, end_raw, status = F.col("start_date"), F.col("end_date_raw"), F.col("status")
    end_date = F.when(end_raw >= start, end_raw)
    state = (
        F.when((start > cutoff) & (status != "cancelled"), F.lit("pending"))
        .when((status == "cancelled") & (start <= cutoff) & (end_date > cutoff), F.lit("pending_cancellation"))
        .otherwise(status)
    )
    return usable.select(
        "subscription_id",
        "customer_id",
        "plan_name",
        "monthly_price",
        "start_date",
        end_date.alias("end_date"),
        "end_date_raw",
        "status",
        state.alias("subscription_state"),
    )


def rej_subscriptions(base_subs: DataFrame) -> DataFrame:
    """Quarantined subscription rows with every typed column and the reason."""
    return split_quarantine(base_subs)[1]


def stg_invoices(base_inv: DataFrame) -> DataFrame:
    """Usable invoices with the first day of their month. Any status, any date."""
    usable, _ = split_quarantine(base_inv)
    return usable.select(
        "invoice_id",
        "subscription_id",
        "invoice_date",
        F.trunc("invoice_date", "month").alias("invoice_month"),
        "amount",
        "currency",
        F.col("amount_eur").cast(MONEY_TYPE).alias("amount_eur"),
        "status",
    )


def rej_invoices(base_inv: DataFrame) -> DataFrame:
    """Quarantined invoice rows with every typed column, the EUR amount and the reason."""
    return split_quarantine(base_inv)[1]
