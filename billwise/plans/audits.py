"""Error-level assertions and reconciliations over the billing models.

Each returns its violations; an empty result means the rule holds. A failing
error-level assertion stops a refresh before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE, fx_rate, money_sum, to_cents
from billwise.functions.parse import strict_date, strict_decimal
from billwise.functions.text import lower_trim, trim_spaces, upper_trim
from billwise.operators.checks import check_unique_combination, matching_pairs, multiset_difference
from billwise.operators.joins import salted_join
from billwise.plans.marts import churned_subscriptions
from billwise.plans.models import BillingModels
from billwise.sources.raw import BUSINESS_COLUMNS, RAW_TABLES


def sources_not_empty(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """The name of each raw table with no rows. Reads at most one row per table."""
    out = None
    for table in RAW_TABLES:
        present = raw[table].limit(1).select(F.lit(table).alias("source_table"))
        name = spark.range(1).select(F.lit(table).alias("source_table"))
        part = name.join(present, "source_table", "left_anti")
        out = part if out is None else out.unionByName(part)
    return out


def no_invoice_after_trusted_cancellation(m: BillingModels) -> DataFrame:
    """Usable invoices dated after their usable subscription's trusted end date."""
    ends = m.stg_subscriptions.filter(F.col("end_date").isNotNull()).select(
        F.col("subscription_id").alias("_sid"), "end_date"
    )
    joined = salted_join(
        m.stg_invoices, ends, "subscription_id", "_sid", "inner", m.hot_subscription_ids, m.cfg.salt_buckets
    )
    return (
        joined
        .filter(F.col("invoice_date") > F.col("end_date"))
        .select("invoice_id", "subscription_id", "invoice_date", "end_date")
    )


def invoices_dispositioned(m: BillingModels) -> DataFrame:
    """Every raw invoice lands once in usable or quarantined, as a multiset of ids."""
    raw_ids = m.raw_invoices.select(trim_spaces("invoice_id").alias("k"))
    disposed = m.stg_invoices.select(F.col("invoice_id").alias("k")).unionByName(
        m.rej_invoices.select(F.col("invoice_id").alias("k"))
    )
    both = matching_pairs(m.stg_invoices, m.rej_invoices, "invoice_id", rows=m.invoice_rows)
    return multiset_difference(raw_ids, disposed, "k", rows=2 * m.invoice_rows).unionByName(both)


def subscriptions_dispositioned(m: BillingModels) -> DataFrame:
    """Every distinct raw subscription row lands once in usable or quarantined."""
    distinct_raw = m.raw_subscriptions.select(*BUSINESS_COLUMNS["raw_subscriptions"]).distinct()
    raw_ids = distinct_raw.select(trim_spaces("subscription_id").alias("k"))
    disposed = m.stg_subscriptions.select(F.col("subscription_id").alias("k")).unionByName(
        m.rej_subscriptions.select(F.col("subscription_id").alias("k"))
    )
    both = matching_pairs(m.stg_subscriptions, m.rej_subscriptions, "subscription_id")
    return multiset_difference(raw_ids, disposed, "k").unionByName(both)


def source_paid_eur(raw_inv: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Paid EUR straight from the raw invoices, rounded per row; one row."""
    amount = strict_decimal("amount", 12, "raw_invoices.amount")
    eur = to_cents(amount, fx_rate(upper_trim("currency"), cfg.fx_rates))
    return raw_inv.filter(lower_trim("status") == "paid").agg(money_sum(eur).alias("source_paid_eur"))


def paid_revenue_bridge(m: BillingModels) -> DataFrame:
    """Paid EUR in the source against MRR, quarantined paid and paid after the cutoff."""
    cfg = m.cfg
    paid = F.col("status") == "paid"
    mart = m.fct_mrr_monthly_by_plan.agg(money_sum("mrr_eur").alias("mart_eur"))
    quarantined = m.rej_invoices.filter(paid).agg(money_sum("amount_eur").alias("quarantined_paid_eur"))
    after = m.stg_invoices.filter(paid & (F.col("invoice_date") > F.lit(cfg.cutoff))).agg(
        money_sum("amount_eur").alias("after_cutoff_paid_eur")
    )
    row = source_paid_eur(m.raw_invoices, cfg).crossJoin(mart).crossJoin(quarantined).crossJoin(after)
    diff = F.col("source_paid_eur") - F.col("mart_eur") - F.col("quarantined_paid_eur") - F.col("after_cutoff_paid_eur")
    return row.select("*", diff.cast(MONEY_TYPE).alias("difference"))


def paid_revenue_conserved(m: BillingModels) -> DataFrame:
    """One row when source paid EUR differs from MRR + quarantined + after-cutoff paid."""
    return paid_revenue_bridge(m).filter(F.col("difference") != 0).select(
        F.col("source_paid_eur").alias("source_eur"),
        F.col("mart_eur"),
        F.col("quarantined_paid_eur").alias("quarantined_eur"),
        F.col("after_cutoff_paid_eur").alias("after_cutoff_eur"),
    )


def unattributed_paid(m: BillingModels) -> DataFrame:
    """Paid invoices in MRR whose customer id matches no customer (NULL never matches)."""
    known = m.stg_customers.select(F.col("customer_id").alias("_cid")).filter(F.col("_cid").isNotNull()).distinct()
    return m.int_paid_invoices.join(known.hint("shuffle_hash"), F.col("customer_id") == F.col("_cid"), "left_anti")


def ltv_reconciles_to_mrr(m: BillingModels) -> DataFrame:
    """One row when lifetime value plus unattributed revenue differs from billed MRR."""
    ltv = m.dim_customer_ltv.agg(money_sum("lifetime_paid_eur").alias("ltv_eur"))
    unattributed = unattributed_paid(m).agg(money_sum("amount_eur").alias("unattributed_eur"))
    mrr = m.fct_mrr_monthly_by_plan.agg(money_sum("mrr_eur").alias("mrr_eur"))
    row = ltv.crossJoin(unattributed).crossJoin(mrr)
    return row.filter(F.col("ltv_eur") + F.col("unattributed_eur") != F.col("mrr_eur"))


def churn_reconciles_to_source(m: BillingModels) -> DataFrame:
    """One row when churn mart totals differ from an independent selection on raw rows."""
    cfg = m.cfg
    raw = m.raw_subscriptions.select(*BUSINESS_COLUMNS["raw_subscriptions"]).distinct()
    price = strict_decimal("monthly_price", 10, "raw_subscriptions.monthly_price")
    start = strict_date("start_date", "raw_subscriptions.start_date", cfg.date_format)
    end = strict_date("end_date", "raw_subscriptions.end_date", cfg.date_format)
    selected = raw.select(
        lower_trim("status").alias("_status"),
        lower_trim("plan_name").alias("_plan"),
        price.alias("_price"),
        start.alias("_start"),
        end.alias("_end"),
    ).filter(
        (F.col("_status") == "cancelled")
        & F.col("_plan").isin(*cfg.plans)
        & (F.col("_price") > 0)
        & F.col("_end").between(F.col("_start"), F.lit(cfg.cutoff))
    )
    source = selected.agg(
        F.count(F.lit(1)).cast("bigint").alias("source_n"), money_sum("_price").alias("source_lost")
    )
    mart = m.fct_churn_monthly.agg(
        F.coalesce(F.sum("churned_subscriptions"), F.lit(0)).cast("bigint").alias("mart_n"),
        money_sum("churned_mrr_eur").alias("mart_lost"),
    )
    row = source.crossJoin(mart)
    return row.filter(
        (F.col("source_n") != F.col("mart_n")) | (F.col("source_lost") != F.col("mart_lost"))
    ).select("source_n", "mart_n", "source_lost", "mart_lost")


def ltv_covers_all_customers(m: BillingModels) -> DataFrame:
    """Customer ids missing from, or extra in, the lifetime-value mart (as multisets)."""
    return multiset_difference(
        m.stg_customers.select("customer_id"),
        m.dim_customer_ltv.select("customer_id"),
        "customer_id",
        out_key="customer_id",
    )


def monthly_marts_cover_spine(m: BillingModels) -> DataFrame:
    """MRR keys against spine x plans, churn keys against the spine, as multisets."""
    plans = m.stg_subscriptions.select("plan_name").distinct()
    month_text = F.date_format("month_start", "yyyy-MM-dd")
    expected_mrr = m.int_month_spine.crossJoin(F.broadcast(plans)).select(
        F.concat(month_text, F.lit(" "), F.col("plan_name")).alias("key")
    )
    actual_mrr = m.fct_mrr_monthly_by_plan.select(
        F.concat(F.date_format("revenue_month", "yyyy-MM-dd"), F.lit(" "), F.col("plan_name")).alias("key")
    )
    expected_churn = m.int_month_spine.select(month_text.alias("key"))
    actual_churn = m.fct_churn_monthly.select(F.date_format("churn_month", "yyyy-MM-dd").alias("key"))
    mrr = multiset_difference(expected_mrr, actual_mrr, "key", "mrr_missing", "mrr_extra", out_key="key")
    churn = multiset_difference(expected_churn, actual_churn, "key", "churn_missing", "churn_extra", out_key="key")
    return mrr.unionByName(churn)


def invoice_month_uniqueness(m: BillingModels) -> DataFrame:
    """Subscription-months with more than one usable invoice, any status."""
    repeated = check_unique_combination(m.stg_invoices, ["subscription_id", "invoice_month"])
    return repeated.withColumnRenamed("occurrences", "invoices")


__all__ = [
    "churn_reconciles_to_source",
    "churned_subscriptions",
    "invoice_month_uniqueness",
    "invoices_dispositioned",
    "ltv_covers_all_customers",
    "ltv_reconciles_to_mrr",
    "monthly_marts_cover_spine",
    "no_invoice_after_trusted_cancellation",
    "paid_revenue_bridge",
    "paid_revenue_conserved",
    "source_paid_eur",
    "sources_not_empty",
    "subscriptions_dispositioned",
    "unattributed_paid",
]
