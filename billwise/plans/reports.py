"""Report queries over the marts: counts, rankings, breakdowns and headline figures.

Money stays decimal throughout; shares are doubles. Every figure is a Spark
aggregation over the models, so a report costs a few small jobs however large
the marts are. Ties are broken by ids so results do not depend on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions.money import MONEY_TYPE, money_sum
from billwise.operators.joins import salted_join
from billwise.plans.audits import unattributed_paid
from billwise.plans.marts import paid_by_cutoff
from billwise.plans.models import BillingModels


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def _cross(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def _share(part: Column, total: Column) -> Column:
    """part / total as a double, NULL when the total is 0 or NULL."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def mixed_status_customers(m: BillingModels) -> DataFrame:
    """Customers with an active subscription whose newest subscription is not active.

    The newest row has the latest start date, then the greatest subscription
    id, then the greatest state. ``max_by`` is a partial aggregate, so a
    customer with very many subscriptions never gathers them in one place.
    """
    state = F.col("subscription_state")
    newest = F.max_by(state, F.struct("start_date", "subscription_id", "subscription_state"))
    return (
        m.stg_subscriptions.groupBy("customer_id")
        .agg(F.bool_or(state == "active").alias("_has_active"), newest.alias("newest_state"))
        .filter(F.col("_has_active") & (F.col("newest_state") != "active"))
        .select("customer_id", "newest_state")
    )


def row_funnel(m: BillingModels) -> DataFrame:
    """Raw, usable and quarantined counts per entity, paid invoices, pending cancellations."""
    row = _cross(
        [
            _count(m.raw_customers, "raw_customers"),
            _count(m.raw_subscriptions, "raw_subscriptions"),
            _count(m.raw_invoices, "raw_invoices"),
            _count(m.stg_customers, "stg_customers"),
            _count(m.stg_subscriptions, "stg_subscriptions"),
            _count(m.stg_invoices, "stg_invoices"),
            _count(m.rej_subscriptions, "rej_subscriptions"),
            _count(m.rej_invoices, "rej_invoices"),
            _count(m.int_paid_invoices, "paid_invoices"),
            _count(
                m.stg_subscriptions.filter(F.col("subscription_state") == "pending_cancellation"),
                "pending_cancellations",
            ),
        ]
    )
    collapsed = (F.col("raw_customers") - F.col("stg_customers")) + (
        F.col("raw_subscriptions") - F.col("stg_subscriptions") - F.col("rej_subscriptions")
    )
    return row.withColumn("collapsed", collapsed.cast("bigint"))


def ranked_customers(m: BillingModels) -> DataFrame:
    """Lifetime-value rows in report order: revenue desc, id asc (NULL last), name asc."""
    return m.dim_customer_ltv.orderBy(
        F.col("lifetime_paid_eur").desc(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc(),
    )


def top_customers(m: BillingModels, k: int = 25) -> DataFrame:
    """The k customers with the highest lifetime paid revenue, ranked from 1.

    The ordered limit runs as a distributed top-k; only k rows are ranked.
    """
    top = ranked_customers(m).limit(k)
    order = Window.orderBy(
        F.col("lifetime_paid_eur").desc(), F.col("customer_id").asc_nulls_last(), F.col("customer_name").asc()
    )
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "country",
        "current_status",
        "plans_ever",
        "current_plans",
        "lifetime_paid_eur",
        "paid_invoices",
        "has_excluded_records",
        "first_subscription_date",
    )


def status_distribution(m: BillingModels) -> DataFrame:
    """Customers per current status and the share of all customer rows."""
    counts = m.dim_customer_ltv.groupBy("current_status").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    total = _count(m.dim_customer_ltv, "_total")
    return counts.crossJoin(total).select(
        "current_status", "customers", _share(F.col("customers"), F.col("_total")).alias("share")
    )


def revenue_by_country(m: BillingModels) -> DataFrame:
    """Customers, lifetime revenue and revenue per customer by country; NULL shown as '??'."""
    grouped = m.dim_customer_ltv.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        money_sum("lifetime_paid_eur").alias("revenue_eur"),
    )
    return grouped.select(
        F.coalesce(F.col("country"), F.lit("??")).alias("country"),
        "customers",
        "revenue_eur",
        _share(F.col("revenue_eur"), F.col("customers")).alias("revenue_per_customer"),
    ).orderBy(F.col("revenue_eur").desc(), F.col("country").asc())


def quarantine_ledger(m: BillingModels) -> DataFrame:
    """Every quarantined subscription and invoice as (id, reason), by reason then id."""
    subs = m.rej_subscriptions.select(F.col("subscription_id").alias("id"), F.col("reject_reason").alias("reason"))
    invs = m.rej_invoices.select(F.col("invoice_id").alias("id"), F.col("reject_reason").alias("reason"))
    return subs.unionByName(invs).orderBy("reason", "id")


def mrr_monthly_pivot(m: BillingModels) -> DataFrame:
    """One row per month: MRR per plan as columns, total MRR and total paying subscriptions.

    A conditional sum per plan is one aggregation pass with the plan list fixed
    by configuration, so no extra job is needed to discover pivot values.
    """
    mrr = m.fct_mrr_monthly_by_plan
    per_plan = [money_sum(F.when(F.col("plan_name") == p, F.col("mrr_eur"))).alias(f"{p}_eur") for p in m.cfg.plans]
    return mrr.groupBy("revenue_month").agg(
        *per_plan,
        money_sum("mrr_eur").alias("total_mrr_eur"),
        F.coalesce(F.sum("paying_subscriptions"), F.lit(0)).cast("bigint").alias("total_paying_subscriptions"),
    )


def monthly_totals(m: BillingModels) -> DataFrame:
    return m.fct_mrr_monthly_by_plan.groupBy("revenue_month").agg(
        F.sum("mrr_eur").alias("_total"), F.sum("paying_subscriptions").alias("_payers")
    )


def mrr_headlines(m: BillingModels) -> DataFrame:
    """First and latest month, latest MRR and payers, peak month and MRR, total revenue."""
    months = monthly_totals(m)
    return months.agg(
        F.min("revenue_month").alias("first_month"),
        F.max("revenue_month").alias("last_month"),
        F.max_by("_total", "revenue_month").cast(MONEY_TYPE).alias("last_month_mrr_eur"),
        F.max_by("_payers", "revenue_month").cast("bigint").alias("last_month_paying_subscriptions"),
        F.min_by("revenue_month", F.struct((-F.col("_total")).alias("t"), F.col("revenue_month").alias("m"))).alias(
            "peak_month"
        ),
        F.max("_total").cast(MONEY_TYPE).alias("peak_mrr_eur"),
        F.sum("_total").cast(MONEY_TYPE).alias("total_revenue_eur"),
    )


def plan_revenue_share(m: BillingModels) -> DataFrame:
    """Each plan's billed revenue and its share of all billed revenue."""
    mrr = m.fct_mrr_monthly_by_plan
    per_plan = mrr.groupBy("plan_name").agg(money_sum("mrr_eur").alias("revenue_eur"))
    total = mrr.agg(money_sum("mrr_eur").alias("_total"))
    return per_plan.crossJoin(total).select(
        "plan_name", "revenue_eur", _share(F.col("revenue_eur"), F.col("_total")).alias("share")
    )


def churn_summary(m: BillingModels, months: int = 12) -> DataFrame:
    """Total churned, total contractual MRR lost, and churned in the latest spine months."""
    churn = m.fct_churn_monthly
    totals = churn.agg(
        F.coalesce(F.sum("churned_subscriptions"), F.lit(0)).cast("bigint").alias("churned_subscriptions"),
        money_sum("churned_mrr_eur").alias("churned_mrr_eur"),
    )
    recent = (
        churn.orderBy(F.col("churn_month").desc())
        .limit(months)
        .agg(F.coalesce(F.sum("churned_subscriptions"), F.lit(0)).cast("bigint").alias(f"churned_last_{months}_months"))
    )
    return totals.crossJoin(recent)


def revenue_concentration(m: BillingModels, k: int = 10) -> DataFrame:
    """Share of all billed revenue held by the k highest-paying customers."""
    top = ranked_customers(m).limit(k).agg(money_sum("lifetime_paid_eur").alias(f"top{k}_revenue_eur"))
    total = m.fct_mrr_monthly_by_plan.agg(money_sum("mrr_eur").alias("total_revenue_eur"))
    return top.crossJoin(total).select(
        f"top{k}_revenue_eur",
        "total_revenue_eur",
        _share(F.col(f"top{k}_revenue_eur"), F.col("total_revenue_eur")).alias("share"),
    )


def subscription_state_counts(m: BillingModels) -> DataFrame:
    """Usable subscriptions per state with the contractual monthly price they carry."""
    return m.stg_subscriptions.groupBy("subscription_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("subscriptions"),
        money_sum("monthly_price").alias("contractual_mrr_eur"),
    )


def reject_reason_counts(m: BillingModels) -> DataFrame:
    """Quarantined rows per entity and reason, with the EUR value of quarantined invoices."""
    subs = m.rej_subscriptions.groupBy("reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    ).select(F.lit("subscription").alias("entity"), "reject_reason", "rows", F.lit(None).cast(MONEY_TYPE).alias("amount_eur"))
    invs = m.rej_invoices.groupBy("reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), money_sum("amount_eur").alias("amount_eur")
    ).select(F.lit("invoice").alias("entity"), "reject_reason", "rows", "amount_eur")
    return subs.unionByName(invs)


def unattributed_paid_revenue(m: BillingModels) -> DataFrame:
    """Paid revenue in MRR with no known customer, per subscription and customer id."""
    return unattributed_paid(m).groupBy("subscription_id", "customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("paid_invoices"),
        money_sum("amount_eur").alias("paid_eur"),
    )


def approx_paying_subscriptions(m: BillingModels, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct paying subscriptions per month and plan.

    Every paid invoice meets its subscription's plans, and the sketches, which
    repeats do not change, are merged per cell. A 1% relative standard
    deviation keeps estimates well within 5% of the exact count.
    """
    paid = paid_by_cutoff(m.stg_invoices, m.cfg).select("subscription_id", "invoice_month")
    plans = m.stg_subscriptions.select(F.col("subscription_id").alias("_sid"), "plan_name").distinct()
    return (
        salted_join(paid, plans, "subscription_id", "_sid", "inner", m.hot_subscription_ids, m.cfg.salt_buckets)
        .groupBy(F.col("invoice_month").alias("revenue_month"), "plan_name")
        .agg(F.approx_count_distinct("subscription_id", relative_sd).cast("double").alias("paying_subscriptions_estimate"))
    )


def conflicting_subscription_versions(m: BillingModels) -> DataFrame:
    """Subscription ids held by several typed rows, with versions and rejected rows.

    Rows are first grouped by all typed columns, so copies that type alike
    collapse before the per-id count.
    """
    base = m.base_subscriptions
    versions = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("subscription_id")
        .agg(
            F.sum("_n").cast("bigint").alias("base_rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.sum(F.when(F.col("reject_reason").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias(
                "rejected_rows"
            ),
        )
        .filter(F.col("base_rows") > 1)
    )


def billing_summary(m: BillingModels) -> DataFrame:
    """The one-screen summary: revenue, latest MRR, customers, churn and quarantine."""
    mrr = m.fct_mrr_monthly_by_plan
    months = monthly_totals(m)
    latest = months.agg(
        F.max("revenue_month").alias("last_month"),
        F.max_by("_total", "revenue_month").cast(MONEY_TYPE).alias("last_month_mrr_eur"),
        F.max_by("_payers", "revenue_month").cast("bigint").alias("last_month_paying_subscriptions"),
    )
    churn = m.fct_churn_monthly.agg(
        F.coalesce(F.sum("churned_subscriptions"), F.lit(0)).cast("bigint").alias("churned_subscriptions"),
        money_sum("churned_mrr_eur").alias("churned_mrr_eur"),
    )
    return _cross(
        [
            mrr.agg(money_sum("mrr_eur").alias("revenue_eur")),
            _count(m.int_paid_invoices, "paid_invoices"),
            latest,
            _count(m.stg_customers, "customers"),
            _count(m.dim_customer_ltv.filter(F.col("current_status") == "active"), "active_customers"),
            churn,
            _count(m.rej_subscriptions, "quarantined_subscriptions"),
            _count(m.rej_invoices, "quarantined_invoices"),
        ]
    )


def report_figures(m: BillingModels) -> DataFrame:
    """About thirty headline figures quoted in the report prose, as one typed row."""
    heads = mrr_headlines(m)
    scale = plan_revenue_share(m).filter(F.col("plan_name") == "scale").select(
        F.col("share").alias("scale_share")
    )
    scale = F.broadcast(scale)
    funnel = row_funnel(m)
    churn = churn_summary(m)
    conc = revenue_concentration(m).select(F.col("share").alias("top10_share"))
    active = _count(m.dim_customer_ltv.filter(F.col("current_status") == "active"), "active_customers")
    mixed = _count(mixed_status_customers(m), "mixed_status_customers")
    row = _cross([heads, funnel, churn, conc, active, mixed]).join(scale, how="left")
    return row.select(
        F.lit(m.cfg.cutoff).alias("cutoff"),
        "first_month",
        "last_month",
        "last_month_mrr_eur",
        F.col("last_month_paying_subscriptions"),
        "peak_month",
        "peak_mrr_eur",
        F.col("total_revenue_eur").alias("revenue_eur"),
        "scale_share",
        "churned_subscriptions",
        "churned_mrr_eur",
        "churned_last_12_months",
        "paid_invoices",
        F.col("stg_customers").alias("customers"),
        "active_customers",
        "top10_share",
        F.col("pending_cancellations"),
        "mixed_status_customers",
        "raw_customers",
        "raw_subscriptions",
        "raw_invoices",
        (F.col("raw_customers") + F.col("raw_subscriptions") + F.col("raw_invoices")).alias("raw_rows"),
        "collapsed",
        "rej_subscriptions",
        "rej_invoices",
        (F.col("rej_subscriptions") + F.col("rej_invoices")).alias("rejected_rows"),
        "stg_customers",
        "stg_subscriptions",
        "stg_invoices",
        (F.col("stg_customers") + F.col("stg_subscriptions") + F.col("stg_invoices")).alias("usable_rows"),
    )


def report_payload(m: BillingModels, top_k: int = 25) -> DataFrame:
    """The report as one document in rows: ``section``, ``sort_key`` and ``item``, a JSON object.

    Sections follow each other in the order in which they are read, and items
    within one by ``sort_key``. Every country and every quarantined row has an
    item of its own, so no row grows with the data.
    """

    def highest_first(amount: str) -> Column:
        return F.format_string("%020.2f", F.lit(10**15) - F.col(amount).cast("double"))

    sections = [
        ("row counts", row_funnel(m), F.lit("")),
        ("monthly revenue by plan", m.fct_mrr_monthly_by_plan, F.concat_ws(" ", "revenue_month", "plan_name")),
        ("monthly churn", m.fct_churn_monthly, F.col("churn_month").cast("string")),
        ("top customers", top_customers(m, top_k), F.lpad(F.col("rank").cast("string"), 10, "0")),
        ("customers by status", status_distribution(m), F.col("current_status")),
        ("revenue by country", revenue_by_country(m), F.concat_ws(" ", highest_first("revenue_eur"), "country")),
        ("quarantine by reason", reject_reason_counts(m), F.concat_ws(" ", "entity", "reject_reason")),
        ("quarantined rows", quarantine_ledger(m), F.concat_ws(" ", "reason", "id")),
    ]
    rows = [
        df.select(
            F.lit(place).alias("_place"),
            F.lit(name).alias("section"),
            key.alias("sort_key"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("item"),
        )
        for place, (name, df, key) in enumerate(sections)
    ]
    return reduce(DataFrame.union, rows).orderBy("_place", "sort_key", "item").drop("_place")
