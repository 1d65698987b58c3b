"""Intermediate models and the three billing marts.

The marts aggregate paid invoices, which are skewed: one usage-billed
subscription can carry a large share of all invoices. The aggregating marts
therefore reduce invoices to one row per subscription and month (or per
subscription) *before* joining them to subscriptions, so the hot id is
collapsed by map-side partial aggregation and never reaches a join as a hot
key. The result equals aggregating ``int_paid_invoices`` row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE
from billwise.operators.cleaning import classify_rows, zero_fill
from billwise.operators.joins import salted_join
from billwise.plans.staging import invoice_value_rules, typed_invoices


def paid_by_cutoff(stg_inv: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Usable paid invoices dated on or before the cutoff (the cutoff is inclusive)."""
    return stg_inv.filter((F.col("status") == "paid") & (F.col("invoice_date") <= F.lit(cfg.cutoff)))


def int_paid_invoices(
    stg_inv: DataFrame, stg_subs: DataFrame, cfg: BillingConfig, hot_ids: Sequence[str] = ()
) -> DataFrame:
    """Paid invoices up to the cutoff with their subscription's customer and plan.

    One row per invoice and matching usable subscription row; subscription
    state does not matter, so paused and cancelled subscriptions count. The
    invoices of hot subscription ids are salted across join tasks.
    """
    subs = stg_subs.select(F.col("subscription_id").alias("_sid"), "customer_id", "plan_name")
    joined = salted_join(paid_by_cutoff(stg_inv, cfg), subs, "subscription_id", "_sid", "inner", hot_ids, cfg.salt_buckets)
    return joined.select(
        "invoice_id",
        "subscription_id",
        "customer_id",
        "plan_name",
        "invoice_date",
        "invoice_month",
        "amount_eur",
    )


def invoice_totals(raw_inv: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Raw invoices reduced to one row per subscription id and invoice month, before any join.

    Only invoices with sound values count: ``_eur`` and ``_n`` are paid EUR and
    paid invoices up to the cutoff, ``_first_date`` is the earliest date of any
    status, NULL if there is none. ``_rejected`` tells of invoices with unsound
    values. A stream of invoices may be given too.
    """
    invoices = classify_rows(typed_invoices(raw_inv, cfg), invoice_value_rules(cfg))
    sound = F.col("reject_reason").isNull()
    counted = sound & (F.col("status") == "paid") & (F.col("invoice_date") <= F.lit(cfg.cutoff))
    return invoices.groupBy("subscription_id", F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.sum(F.when(counted, F.col("amount_eur"))).alias("_eur"),
        F.count_if(counted).alias("_n"),
        F.min(F.when(sound, F.col("invoice_date"))).alias("_first_date"),
        F.bool_or(~sound).alias("_rejected"),
    )


def usable_versions(base_subs: DataFrame) -> DataFrame:
    """Per subscription id: how many of its rows are usable (``_usable``), and whether any is not (``_unusable``)."""
    rejected = F.col("reject_reason").isNotNull()
    return base_subs.groupBy("subscription_id").agg(
        F.count_if(~rejected).alias("_usable"), F.bool_or(rejected).alias("_unusable")
    )


def subscription_months(totals: DataFrame, base_subs: DataFrame) -> DataFrame:
    """Usable invoices reduced to one row per subscription id and invoice month.

    An invoice counts once for each usable row of its subscription, so totals
    are multiplied by their number and no single invoice meets a join.
    """
    usable = usable_versions(base_subs).where("_usable > 0")
    return (
        totals.where("_first_date is not null")
        .join(usable.hint("shuffle_hash"), "subscription_id")
        .select(
            "subscription_id",
            "invoice_month",
            (F.col("_eur") * F.col("_usable")).cast("decimal(28,2)").alias("_eur"),
            (F.col("_n") * F.col("_usable")).alias("_n"),
            "_first_date",
        )
    )


def months_of_usable_invoices(stg_inv: DataFrame, cfg: BillingConfig) -> DataFrame:
    """``subscription_months`` from usable invoices, which already stand once for each usable row of their subscription."""
    counted = (F.col("status") == "paid") & (F.col("invoice_date") <= F.lit(cfg.cutoff))
    return stg_inv.groupBy("subscription_id", "invoice_month").agg(
        F.sum(F.when(counted, F.col("amount_eur"))).cast("decimal(28,2)").alias("_eur"),
        F.count_if(counted).alias("_n"),
        F.min("invoice_date").alias("_first_date"),
    )


def spine_from_subscription_months(stg_subs: DataFrame, sub_months: DataFrame, cfg: BillingConfig) -> DataFrame:
    """The month spine from usable subscriptions and ``subscription_months``."""
    return month_spine(stg_subs, sub_months.agg(F.min("_first_date").alias("_i")), cfg)


def month_spine(stg_subs: DataFrame, first_invoice: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Every month from the first usable activity through the cutoff month.

    ``first_invoice`` has one row, ``_i``: the first usable invoice's date. The
    first activity is that or the earliest usable start. Empty when there is no
    activity or it starts after the cutoff month.
    """
    first_start = stg_subs.agg(F.min("start_date").alias("_s"))
    first_month = F.trunc(F.least(F.col("_s"), F.col("_i")), "month")
    stop = F.lit(cfg.cutoff_month)
    bounds = first_start.crossJoin(first_invoice).select(first_month.alias("_first"))
    return bounds.filter(F.col("_first") <= stop).select(
        F.explode(F.sequence(F.col("_first"), stop, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def plan_grid(spine: DataFrame, stg_subs: DataFrame) -> DataFrame:
    """Spine months crossed with the plans present in usable subscriptions.

    Both sides are bounded: usable plans come from the accepted plan list and
    the spine holds one row per month, so the cross product is small.
    """
    plans = stg_subs.select("plan_name").distinct()
    return spine.select(F.col("month_start").alias("revenue_month")).crossJoin(F.broadcast(plans))


def mrr_facts(per_sub: DataFrame, stg_subs: DataFrame) -> DataFrame:
    """The months and plans with paid revenue. No subscription counts in another's figures, so parts can be added up.

    ``per_sub`` has one row per subscription and month. It meets each plan of
    the subscription once, so payers are counted as rows, not as distinct ids.
    """
    subs = stg_subs.groupBy("subscription_id", "plan_name").agg(F.count(F.lit(1)).alias("_rows"))
    paid = per_sub.filter(F.col("_n") > 0)
    return (
        paid.join(subs.hint("shuffle_hash"), "subscription_id", "inner")
        .groupBy(F.col("invoice_month").alias("revenue_month"), "plan_name")
        .agg(
            F.sum((F.col("_eur") * F.col("_rows")).cast("decimal(28,2)")).alias("mrr_eur"),
            F.sum(F.col("_n") * F.col("_rows")).alias("paid_invoices"),
            F.count(F.lit(1)).alias("paying_subscriptions"),
        )
    )


def mrr_from_subscription_months(per_sub: DataFrame, stg_subs: DataFrame, spine: DataFrame) -> DataFrame:
    """Billed MRR in EUR, paid invoice count and distinct paying subscriptions per month and plan.

    ``per_sub`` has paid EUR (``_eur``) and counts (``_n``) per subscription and
    month. Every month and plan appears, with zeros where nothing was paid.
    Revenue whose customer is unknown is included; months outside the spine are not.
    Rows with no paid invoice (``_n`` = 0) may be present and do not count.
    """
    return filled_mrr(mrr_facts(per_sub, stg_subs), plan_grid(spine, stg_subs))


def filled_mrr(facts: DataFrame, grid: DataFrame) -> DataFrame:
    """The MRR mart from its facts: one row per month and plan of ``grid``."""
    filled = zero_fill(
        facts,
        grid,
        ["revenue_month", "plan_name"],
        {"mrr_eur": F.lit(0), "paid_invoices": F.lit(0), "paying_subscriptions": F.lit(0)},
    )
    return filled.select(
        "revenue_month",
        "plan_name",
        F.col("mrr_eur").cast(MONEY_TYPE).alias("mrr_eur"),
        F.col("paid_invoices").cast("bigint").alias("paid_invoices"),
        F.col("paying_subscriptions").cast("bigint").alias("paying_subscriptions"),
    )


def churned_subscriptions(stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Cancelled usable subscriptions whose trusted end is on or before the cutoff."""
    return stg_subs.filter(
        (F.col("status") == "cancelled")
        & F.col("end_date").isNotNull()
        & (F.col("end_date") <= F.lit(cfg.cutoff))
    )


def churn_facts(stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """The months in which subscriptions churned, their number and contractual monthly price."""
    return (
        churned_subscriptions(stg_subs, cfg)
        .groupBy(F.trunc("end_date", "month").alias("churn_month"))
        .agg(
            F.count(F.lit(1)).alias("churned_subscriptions"),
            F.sum("monthly_price").alias("churned_mrr_eur"),
        )
    )


def fct_churn_monthly(stg_subs: DataFrame, spine: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Churned subscriptions and their contractual monthly price per spine month."""
    return filled_churn(churn_facts(stg_subs, cfg), spine)


def filled_churn(facts: DataFrame, spine: DataFrame) -> DataFrame:
    """The churn mart from its facts: one row per spine month."""
    grid = spine.select(F.col("month_start").alias("churn_month"))
    filled = zero_fill(
        facts, grid, ["churn_month"], {"churned_subscriptions": F.lit(0), "churned_mrr_eur": F.lit(0)}
    )
    return filled.select(
        "churn_month",
        F.col("churned_subscriptions").cast("bigint").alias("churned_subscriptions"),
        F.col("churned_mrr_eur").cast(MONEY_TYPE).alias("churned_mrr_eur"),
    )


def _state_rank(cfg: BillingConfig) -> Column:
    """Strength of a subscription state: highest for the strongest, NULL for unknown."""
    expr = None
    n = len(cfg.state_strength)
    for i, state in enumerate(cfg.state_strength):
        cond = F.col("subscription_state") == state
        expr = F.when(cond, F.lit(n - i)) if expr is None else expr.when(cond, F.lit(n - i))
    return expr


def _state_of_rank(rank: Column, cfg: BillingConfig) -> Column:
    n = len(cfg.state_strength)
    expr = None
    for i, state in enumerate(cfg.state_strength):
        expr = F.when(rank == n - i, F.lit(state)) if expr is None else expr.when(rank == n - i, F.lit(state))
    return expr.otherwise(F.lit(cfg.no_status))


def _plan_list(plans: Column) -> Column:
    """Sorted plan names joined by ', ', NULL when there are none."""
    return F.when(F.size(plans) > 0, F.array_join(F.array_sort(plans), ", "))


def customer_subscription_profile(stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Per customer id: subscription counts, first start, plan lists and strongest state.

    Rows are first reduced to one per customer and plan, so the plan lists
    collected per customer are bounded by the number of plans, however many
    subscriptions a reseller holds.
    """
    current = F.col("subscription_state").isin("active", "pending_cancellation")
    per_plan = stg_subs.groupBy("customer_id", "plan_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("subscription_state") == "active").alias("_active"),
        F.min("start_date").alias("_first"),
        F.max(_state_rank(cfg)).alias("_rank"),
        F.bool_or(current).alias("_current"),
    )
    return per_plan.groupBy("customer_id").agg(
        F.min("_first").alias("first_subscription_date"),
        F.sum("_n").alias("subscriptions_count"),
        F.sum("_active").alias("active_subscriptions"),
        _plan_list(F.collect_list("plan_name")).alias("plans_ever"),
        _plan_list(F.collect_list(F.when(F.col("_current"), F.col("plan_name")))).alias("current_plans"),
        F.max("_rank").alias("_rank"),
    )


def customer_revenue(sub_months: DataFrame, stg_subs: DataFrame) -> DataFrame:
    """Lifetime paid EUR and paid invoice count per customer id (as in int_paid_invoices)."""
    per_sub = sub_months.where("_n > 0").groupBy("subscription_id").agg(F.sum("_eur").alias("_eur"), F.sum("_n").alias("_n"))
    return (
        per_sub.join(stg_subs.select("subscription_id", "customer_id"), "subscription_id")
        .groupBy("customer_id")
        .agg(F.sum("_eur").alias("lifetime_paid_eur"), F.sum("_n").alias("paid_invoices"))
    )


def customers_with_exclusions(base_subs: DataFrame, totals: DataFrame) -> DataFrame:
    """Distinct customer ids owning a rejected subscription, or a subscription with a rejected invoice.

    ``totals`` tells by ``_rejected`` which subscription ids have such invoices.
    """
    # An invoice is rejected for its own values, or with a rejected row of its subscription.
    per_sub = totals.groupBy("subscription_id").agg(F.bool_or("_rejected").alias("_rejected"))
    rejected_ids = per_sub.join(usable_versions(base_subs), "subscription_id").where("_rejected or _unusable")
    via_invoices = base_subs.join(rejected_ids, "subscription_id", "left_semi").select("customer_id")
    return base_subs.where("reject_reason is not null").select("customer_id").union(via_invoices).distinct()


def dim_customer_ltv(
    stg_cust: DataFrame,
    stg_subs: DataFrame,
    base_subs: DataFrame,
    totals: DataFrame,
    sub_months: DataFrame,
    cfg: BillingConfig,
) -> DataFrame:
    """One row per customer row: paid revenue, plan mix, strongest status and exclusion flag.

    Each side is aggregated to one row per customer id before it is joined, so
    repeated customer rows stay repeated and nothing fans out.
    """
    profile = customer_subscription_profile(stg_subs, cfg)
    revenue = customer_revenue(sub_months, stg_subs)
    excluded = customers_with_exclusions(base_subs, totals).select(
        F.col("customer_id").alias("_excluded_id")
    )
    c = stg_cust.alias("c")
    joined = (
        c.join(profile.alias("p"), F.col("c.customer_id") == F.col("p.customer_id"), "left")
        .join(revenue.alias("r"), F.col("c.customer_id") == F.col("r.customer_id"), "left")
        .join(excluded, F.col("c.customer_id") == F.col("_excluded_id"), "left")
    )
    return joined.select(
        F.col("c.customer_id").alias("customer_id"),
        F.col("c.customer_name").alias("customer_name"),
        F.col("c.email").alias("email"),
        F.col("c.country").alias("country"),
        F.col("c.created_at").alias("created_at"),
        F.col("p.first_subscription_date").alias("first_subscription_date"),
        F.coalesce(F.col("p.subscriptions_count"), F.lit(0)).cast("bigint").alias("subscriptions_count"),
        F.coalesce(F.col("p.active_subscriptions"), F.lit(0)).cast("bigint").alias("active_subscriptions"),
        F.col("p.plans_ever").alias("plans_ever"),
        F.col("p.current_plans").alias("current_plans"),
        _state_of_rank(F.col("p._rank"), cfg).alias("current_status"),
        F.coalesce(F.col("r.lifetime_paid_eur"), F.lit(0)).cast(MONEY_TYPE).alias("lifetime_paid_eur"),
        F.coalesce(F.col("r.paid_invoices"), F.lit(0)).cast("bigint").alias("paid_invoices"),
        F.col("_excluded_id").isNotNull().alias("has_excluded_records"),
    )

