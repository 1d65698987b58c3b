"""The billing check suite: every check with its severity, as one result table.

Warn-level checks describe the raw source; error-level checks guard the models
and block publishing. Row-level checks on one table are counted in a single
aggregation, grouped checks are counted per check, and every check in the
catalog gets a row, with 0 failures when nothing was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.operators.checks import check_summary as summarize_checks
from billwise.operators.checks import status_of
from billwise.plans import audits, model_checks, source_checks
from billwise.plans.models import BillingModels

SOURCE_ASSERTIONS = (
    "customer_created_by_cutoff",
    "customer_created_before_subscription",
    "subscription_end_after_start",
    "subscription_dates_by_cutoff",
    "no_invoice_after_cancellation",
)
ERROR_ASSERTIONS = (
    "sources_not_empty",
    "no_invoice_after_trusted_cancellation",
    "invoices_dispositioned",
    "subscriptions_dispositioned",
    "paid_revenue_conserved",
    "ltv_reconciles_to_mrr",
    "churn_reconciles_to_source",
    "ltv_covers_all_customers",
    "monthly_marts_cover_spine",
)
UNIQUE_COMBINATION_CHECK = "stg_invoices.subscription_id,invoice_month.unique_combination"


def warn_catalog(m: BillingModels) -> list[str]:
    """Names of the warn-level source checks, in a fixed order."""
    names = [f"{t}.{c}.not_null" for t, cols in source_checks.SOURCE_NOT_NULL.items() for c in cols]
    names += [f"{t}.{c}.unique" for t, c in source_checks.SOURCE_UNIQUE.items()]
    names += [f"{t}.{c}.accepted_values" for t, c, _ in source_checks.source_accepted_lists(m.cfg)]
    names += [f"{child}.{col}.relationships" for child, col, _, _ in source_checks.SOURCE_RELATIONSHIPS]
    names += [f"{t}.{c}.positive" for t, c in source_checks.SOURCE_POSITIVE]
    names += ["raw_customers.email.valid_email"]
    return names + list(SOURCE_ASSERTIONS)


def error_catalog(m: BillingModels) -> list[str]:
    """Names of the error-level model checks and assertions, in a fixed order."""
    names = [f"{mdl}.{c}.not_null" for mdl, cols in model_checks.MODEL_NOT_NULL.items() for c in cols]
    names += [f"{mdl}.{c}.unique" for mdl, c in model_checks.MODEL_UNIQUE]
    names += [f"{mdl}.{c}.accepted_values" for mdl, c, _ in model_checks.model_accepted_lists(m.cfg)]
    names += [f"{mdl}.{c}.accepted_range" for mdl, c, _, _ in model_checks.MODEL_RANGES]
    names += list(model_checks.SHAPE_CHECKS)
    names += [UNIQUE_COMBINATION_CHECK]
    return names + list(ERROR_ASSERTIONS)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


def _count_by(df: DataFrame, name) -> DataFrame:
    return df.groupBy(name.alias("check_name")).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warn_failures(spark: SparkSession, m: BillingModels) -> DataFrame:
    """(check_name, failures) for the warn-level checks that found something, or counted zero."""
    raw, cfg = m.raw, m.cfg

    def dotted(suffix: str):
        return F.concat_ws(".", F.col("source_table"), F.col("column_name"), F.lit(suffix))

    parts = [
        source_checks.source_not_null_checks(raw).select(dotted("not_null").alias("check_name"), "failures"),
        _count_by(source_checks.source_unique_checks(raw), dotted("unique")),
        _count_by(source_checks.source_accepted_values_checks(raw, cfg), dotted("accepted_values")),
        _count_by(
            source_checks.source_relationship_checks(raw, m.hot_subscription_ids, cfg.salt_buckets),
            dotted("relationships"),
        ),
        _count_by(source_checks.source_positive_checks(raw), dotted("positive")),
        _count(source_checks.source_email_check(m.raw_customers), "raw_customers.email.valid_email"),
        _count(source_checks.customer_created_by_cutoff(m.raw_customers, cfg), "customer_created_by_cutoff"),
        _count(
            source_checks.customer_created_before_subscription(m.raw_customers, m.raw_subscriptions, cfg),
            "customer_created_before_subscription",
        ),
        _count(source_checks.subscription_end_after_start(m.raw_subscriptions, cfg), "subscription_end_after_start"),
        _count(source_checks.subscription_dates_by_cutoff(m.raw_subscriptions, cfg), "subscription_dates_by_cutoff"),
        _count(
            source_checks.no_invoice_after_cancellation(
                m.raw_invoices, m.raw_subscriptions, cfg, m.hot_subscription_ids
            ),
            "no_invoice_after_cancellation",
        ),
    ]
    return _union(parts)


def error_failures(spark: SparkSession, m: BillingModels) -> DataFrame:
    """(check_name, failures) for the error-level checks."""

    def dotted(suffix: str):
        return F.concat_ws(".", F.col("model"), F.col("column_name"), F.lit(suffix))

    parts = [
        model_checks.model_not_null_checks(m).select(dotted("not_null").alias("check_name"), "failures"),
        _count_by(model_checks.model_unique_checks(m), dotted("unique")),
        _count_by(model_checks.model_accepted_values_checks(m), dotted("accepted_values")),
        model_checks.staging_range_checks(m).select(dotted("accepted_range").alias("check_name"), "failures"),
        _count_by(model_checks.model_shape_checks(m), F.col("check_name")),
        _count(audits.invoice_month_uniqueness(m), UNIQUE_COMBINATION_CHECK),
        _count(audits.sources_not_empty(spark, m.raw), "sources_not_empty"),
        _count(audits.no_invoice_after_trusted_cancellation(m), "no_invoice_after_trusted_cancellation"),
        _count(audits.invoices_dispositioned(m), "invoices_dispositioned"),
        _count(audits.subscriptions_dispositioned(m), "subscriptions_dispositioned"),
        _count(audits.paid_revenue_conserved(m), "paid_revenue_conserved"),
        _count(audits.ltv_reconciles_to_mrr(m), "ltv_reconciles_to_mrr"),
        _count(audits.churn_reconciles_to_source(m), "churn_reconciles_to_source"),
        _count(audits.ltv_covers_all_customers(m), "ltv_covers_all_customers"),
        _count(audits.monthly_marts_cover_spine(m), "monthly_marts_cover_spine"),
    ]
    return _union(parts)


def _with_catalog(spark: SparkSession, names: list[str], severity: str, failures: DataFrame) -> DataFrame:
    catalog = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "_order int, check_name string")
    totals = failures.groupBy("check_name").agg(F.sum("failures").alias("_f"))
    joined = catalog.join(F.broadcast(totals), "check_name", "left")
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("bigint")
    return joined.select(
        "_order",
        "check_name",
        F.lit(severity).alias("severity"),
        f.alias("failures"),
        status_of(f, severity).alias("status"),
    )


def source_diagnostics(spark: SparkSession, m: BillingModels) -> DataFrame:
    """The 28 warn-level source diagnostics with their failure counts."""
    rows = _with_catalog(spark, warn_catalog(m), "warn", warn_failures(spark, m))
    return rows.select("check_name", "failures", "status")


def run_checks(spark: SparkSession, m: BillingModels) -> DataFrame:
    """Every check of the suite: name, severity, failures and status."""
    warn = _with_catalog(spark, warn_catalog(m), "warn", warn_failures(spark, m))
    error = _with_catalog(spark, error_catalog(m), "error", error_failures(spark, m))
    return warn.unionByName(error.withColumn("_order", F.col("_order") + 1000)).select(
        "check_name", "severity", "failures", "status"
    )


def suite_summary(results: DataFrame) -> DataFrame:
    """Pass, warn and error totals over suite results."""
    return summarize_checks(results)
