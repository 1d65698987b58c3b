"""Error-level checks declared on the model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.config import INVOICE_REJECT_REASONS, SUBSCRIPTION_REJECT_REASONS, BillingConfig
from billwise.functions.text import is_country_code
from billwise.operators.checks import (
    check_accepted_values,
    check_relationship,
    check_unique,
    check_valid_email,
    count_violations,
    range_violation,
    status_of,
)
from billwise.plans.models import BillingModels

# Model columns declared not NULL.
MODEL_NOT_NULL = {
    "stg_customers": ("customer_id", "customer_name"),
    "stg_subscriptions": (
        "subscription_id",
        "customer_id",
        "plan_name",
        "monthly_price",
        "start_date",
        "status",
        "subscription_state",
    ),
    "stg_invoices": (
        "invoice_id",
        "subscription_id",
        "invoice_date",
        "invoice_month",
        "amount",
        "currency",
        "amount_eur",
        "status",
    ),
    "rej_subscriptions": ("subscription_id", "reject_reason"),
    "rej_invoices": ("invoice_id", "reject_reason"),
    "int_paid_invoices": ("invoice_id",),
    "int_month_spine": ("month_start",),
    "fct_mrr_monthly_by_plan": ("revenue_month", "plan_name", "mrr_eur", "paid_invoices", "paying_subscriptions"),
    "dim_customer_ltv": (
        "customer_id",
        "subscriptions_count",
        "active_subscriptions",
        "current_status",
        "lifetime_paid_eur",
        "paid_invoices",
        "has_excluded_records",
    ),
    "fct_churn_monthly": ("churn_month", "churned_subscriptions", "churned_mrr_eur"),
}
# Model columns declared unique.
MODEL_UNIQUE = (
    ("stg_customers", "customer_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_invoices", "invoice_id"),
    ("int_paid_invoices", "invoice_id"),
    ("int_month_spine", "month_start"),
    ("dim_customer_ltv", "customer_id"),
    ("fct_churn_monthly", "churn_month"),
)
# (model, column, lower bound, bound inclusive): measures that must be positive or non-negative.
MODEL_RANGES = (
    ("stg_subscriptions", "monthly_price", 0, False),
    ("stg_invoices", "amount", 0, False),
    ("fct_mrr_monthly_by_plan", "mrr_eur", 0, True),
    ("dim_customer_ltv", "lifetime_paid_eur", 0, True),
    ("fct_churn_monthly", "churned_subscriptions", 0, True),
    ("fct_churn_monthly", "churned_mrr_eur", 0, True),
)


def model_accepted_lists(cfg: BillingConfig) -> list[tuple[str, str, tuple[str, ...]]]:
    return [
        ("stg_subscriptions", "plan_name", cfg.plans),
        ("fct_mrr_monthly_by_plan", "plan_name", cfg.plans),
        ("stg_subscriptions", "status", cfg.subscription_statuses),
        ("stg_subscriptions", "subscription_state", cfg.subscription_states),
        ("stg_invoices", "currency", tuple(cfg.fx_rates)),
        ("stg_invoices", "status", cfg.invoice_statuses),
        ("rej_subscriptions", "reject_reason", SUBSCRIPTION_REJECT_REASONS),
        ("rej_invoices", "reject_reason", INVOICE_REJECT_REASONS),
        ("dim_customer_ltv", "current_status", cfg.state_strength + (cfg.no_status,)),
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_not_null_checks(m: BillingModels) -> DataFrame:
    """NULL counts for the declared not-NULL model columns, one pass per model."""
    parts = []
    for model, cols in MODEL_NOT_NULL.items():
        counts = count_violations(m.model(model), {c: F.col(c).isNull() for c in cols}, "column_name")
        parts.append(counts.select(F.lit(model).alias("model"), "column_name", "failures"))
    return _union(parts).withColumn("status", status_of(F.col("failures"), "error"))


def model_unique_checks(m: BillingModels) -> DataFrame:
    """Values held by more than one row in the model columns declared unique."""
    parts = []
    for model, col in MODEL_UNIQUE:
        df = m.model(model)
        as_text = F.date_format(col, "yyyy-MM-dd") if dict(df.dtypes)[col] == "date" else F.col(col)
        rows = m.invoice_rows if col == "invoice_id" else None
        dup = check_unique(df.select(as_text.alias(col)), col, rows=rows)
        parts.append(dup.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences"))
    return _union(parts)


def model_accepted_values_checks(m: BillingModels) -> DataFrame:
    """Model values outside their accepted lists, with their row counts."""
    parts = []
    for model, col, values in model_accepted_lists(m.cfg):
        bad = check_accepted_values(m.model(model), col, values)
        parts.append(bad.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences"))
    return _union(parts)


def staging_range_checks(m: BillingModels) -> DataFrame:
    """Out-of-range counts for prices, amounts and mart measures; NULL passes."""
    parts = []
    by_model: dict[str, dict] = {}
    for model, col, low, inclusive in MODEL_RANGES:
        by_model.setdefault(model, {})[col] = range_violation(col, min_value=low, inclusive=inclusive)
    for model, checks in by_model.items():
        counts = count_violations(m.model(model), checks, "column_name")
        parts.append(counts.select(F.lit(model).alias("model"), "column_name", "failures"))
    return _union(parts).withColumn("status", status_of(F.col("failures"), "error"))


SHAPE_CHECKS = (
    "stg_customers.email.valid_email",
    "stg_customers.country.expression",
    "stg_invoices.subscription_id.relationships",
)


def model_shape_checks(m: BillingModels) -> DataFrame:
    """Cleaned email shape, two-letter countries, usable invoices with usable subscriptions."""
    email = check_valid_email(m.stg_customers, "email").select(
        F.lit(SHAPE_CHECKS[0]).alias("check_name"), F.col("customer_id").alias("id"), F.col("email").alias("value")
    )
    country = m.stg_customers.filter(F.col("country").isNotNull() & ~is_country_code("country")).select(
        F.lit(SHAPE_CHECKS[1]).alias("check_name"), F.col("customer_id").alias("id"), F.col("country").alias("value")
    )
    orphans = check_relationship(
        m.stg_invoices, "subscription_id", m.stg_subscriptions, "subscription_id", m.hot_subscription_ids, m.cfg.salt_buckets
    ).select(
        F.lit(SHAPE_CHECKS[2]).alias("check_name"),
        F.col("invoice_id").alias("id"),
        F.col("subscription_id").alias("value"),
    )
    return email.unionByName(country).unionByName(orphans)
