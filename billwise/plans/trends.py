"""How billing changes over time: MRR movement, restatements, retention, unpaid and missing invoices, value drift.

Invoices are reduced to one row per subscription and month before they meet
subscriptions, so a subscription with very many invoices is no hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE, money_sum
from billwise.operators.cleaning import zero_fill
from billwise.operators.joins import salted_join
from billwise.plans.marts import paid_by_cutoff, plan_grid
from billwise.plans.staging import classify_invoices, typed_invoices

# Columns whose values are watched, by table.
WATCHED_COLUMNS = {
    "raw_customers": ("country",),
    "raw_subscriptions": ("plan_name", "status"),
    "raw_invoices": ("currency", "status"),
}


def _utc_month(time: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def _month_bit(day: str) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.month(day))


def mrr_movement(sub_months: DataFrame, stg_subs: DataFrame, spine: DataFrame) -> DataFrame:
    """Each month's change in billed MRR per plan as new, expansion, contraction and churned revenue.

    ``sub_months`` holds paid EUR per subscription and month. A subscription
    that returns after a month without revenue counts as new again.
    """
    versions = stg_subs.groupBy("subscription_id", "plan_name").agg(F.count(F.lit(1)).alias("_versions"))
    in_order = W.partitionBy("subscription_id", "plan_name").orderBy("invoice_month")
    eur, month = F.col("eur"), F.col("invoice_month")
    billed = (
        sub_months.where("_n > 0")
        .join(versions.hint("shuffle_hash"), "subscription_id")
        .select("subscription_id", "plan_name", "invoice_month", (F.col("_eur") * F.col("_versions")).cast("decimal(28,2)").alias("eur"))
        .withColumns(
            {
                "previous": F.when(F.lag(month).over(in_order) == F.add_months(month, -1), F.lag(eur).over(in_order)),
                "goes_on": F.coalesce(F.lead(month).over(in_order) == F.add_months(month, 1), F.lit(False)),
            }
        )
    )
    # A month's revenue beside that of the month before, and a month without revenue after the last one.
    zero = F.lit(0).cast("decimal(28,2)")
    this_month = F.struct(month.alias("revenue_month"), eur.alias("now"), F.coalesce("previous", zero).alias("before"))
    month_after = F.struct(F.add_months(month, 1).alias("revenue_month"), zero.alias("now"), eur.alias("before"))
    sides = F.when(F.col("goes_on"), F.array(this_month)).otherwise(F.array(this_month, month_after))
    now, before = F.col("now"), F.col("before")
    change = now - before
    parts = {
        "opening_mrr_eur": before,
        "new_mrr_eur": F.when(before == 0, now),
        "expansion_mrr_eur": F.when((before > 0) & (now > before), change),
        "contraction_mrr_eur": F.when((now > 0) & (now < before), change),
        "churned_mrr_eur": F.when(now == 0, -before),
        "closing_mrr_eur": now,
    }
    facts = (
        billed.select("plan_name", F.inline(sides))
        .groupBy("revenue_month", "plan_name")
        .agg(*[money_sum(value).alias(name) for name, value in parts.items()])
    )
    keys = ["revenue_month", "plan_name"]
    filled = zero_fill(facts, plan_grid(spine, stg_subs), keys, {name: F.lit(0) for name in parts})
    return filled.select(*keys, *[F.col(name).cast(MONEY_TYPE).alias(name) for name in parts])


def mrr_restatements(raw_inv: DataFrame, base_subs: DataFrame, stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """How the MRR of each invoice month grew with the months in which its invoices were loaded."""
    loaded = ["_loaded_at"]
    invoices = classify_invoices(typed_invoices(raw_inv, cfg, loaded), base_subs, cfg, loaded, cfg.hot_subscription_ids)
    paid = paid_by_cutoff(invoices.where("reject_reason is null"), cfg)
    subs = stg_subs.select(F.col("subscription_id").alias("_sid"))
    # Straight to months: totals per subscription would be nearly as many as the invoices.
    added = (
        salted_join(paid, subs, "subscription_id", "_sid", "inner", cfg.hot_subscription_ids, cfg.salt_buckets)
        .groupBy(F.trunc("invoice_date", "month").alias("invoice_month"), _utc_month("_loaded_at").alias("load_month"))
        .agg(F.count(F.lit(1)).alias("added_invoices"), money_sum(F.col("amount_eur").cast(MONEY_TYPE)).alias("added_mrr_eur"))
    )
    so_far = W.partitionBy("invoice_month").orderBy("load_month")
    return added.withColumn("known_mrr_eur", F.sum("added_mrr_eur").over(so_far).cast(MONEY_TYPE))


def receivables_aging(stg_inv: DataFrame, stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Unpaid EUR per customer id at the cutoff, split by the age of the invoices in days."""
    age = F.datediff(F.lit(cfg.cutoff), "invoice_date")
    ages = {
        "days_0_30_eur": age <= 30,
        "days_31_60_eur": age.between(31, 60),
        "days_61_90_eur": age.between(61, 90),
        "days_over_90_eur": age > 90,
    }
    unpaid = stg_inv.where(F.col("status").isin("open", "failed") & (F.col("invoice_date") <= F.lit(cfg.cutoff)))
    per_sub = unpaid.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_eur").alias("unpaid_eur"),
        *[F.sum(F.when(is_in, F.col("amount_eur"))).alias(name) for name, is_in in ages.items()],
        F.min("invoice_date").alias("oldest"),
    )
    return (
        per_sub.join(stg_subs.select("subscription_id", "customer_id"), "subscription_id")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("unpaid_invoices"),
            *[money_sum(name).alias(name) for name in ("unpaid_eur", *ages)],
            F.min("oldest").alias("oldest_invoice_date"),
        )
    )


def missing_invoices(raw_inv: DataFrame, stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Full months before the cutoff in which a running subscription received no invoice of any kind.

    A cancelled subscription is due until the month before its end, and never
    if its end is unknown. The expected amount is the highest price due.
    """
    last_full = F.add_months(F.lit(cfg.cutoff_month), -1)
    last = F.when(F.col("status") == "cancelled", F.least(F.add_months(F.trunc("end_date", "month"), -1), last_full)).otherwise(last_full)
    first_day, year_end = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(1))
    due = (
        stg_subs.where("subscription_id is not null and (status <> 'cancelled' or end_date is not null)")
        .select("subscription_id", "monthly_price", F.trunc("start_date", "month").alias("first"), last.alias("last"))
        .where("first <= last")
        .select("*", F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year"))
    )
    # One row per subscription and year, with a bit for each month that has an invoice.
    billed = (
        typed_invoices(raw_inv, cfg)
        .groupBy("subscription_id", F.year("invoice_date").alias("year"))
        .agg(F.bit_or(_month_bit("invoice_date")).alias("billed"))
    )
    return (
        due.join(billed.hint("shuffle_hash"), ["subscription_id", "year"], "left")
        .select("*", _months(F.greatest("first", first_day), F.least("last", year_end)).alias("missing_month"))
        .where(F.coalesce("billed", F.lit(0)).bitwiseAND(_month_bit("missing_month")) == 0)
        .groupBy("subscription_id", "year", "missing_month")
        .agg(F.max("monthly_price").cast("decimal(10,2)").alias("expected_eur"))
        .drop("year")
    )


def customer_cohort_retention(stg_cust: DataFrame, stg_subs: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Share of customers, by month of their first subscription, who hold one N months later.

    Paused subscriptions are held. Cancelled ones are held up to the month of
    their end, and left out if that is unknown.
    """
    stop = F.lit(cfg.cutoff_month)
    cancelled = F.col("status") == "cancelled"
    held = (
        stg_subs.where((F.col("start_date") <= F.lit(cfg.cutoff)) & (~cancelled | F.col("end_date").isNotNull()))
        .select(
            "customer_id",
            F.trunc("start_date", "month").alias("first"),
            F.when(cancelled, F.least(F.trunc("end_date", "month"), stop)).otherwise(stop).alias("last"),
        )
        .distinct()
        .join(stg_cust.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    cohorts = held.groupBy("customer_id").agg(F.min("first").alias("cohort_month"))
    months = held.select("customer_id", _months(F.col("first"), F.col("last")).alias("month")).distinct()
    since = F.months_between("month", "cohort_month").cast("int")
    retained = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    span = F.sequence(F.lit(0), F.months_between(stop, "cohort_month").cast("int"))
    grid = sizes.select("cohort_month", F.explode(span).alias("months_since"), "customers")
    kept = F.coalesce("retained_customers", F.lit(0))
    return grid.join(retained, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", kept.alias("retained_customers"), (kept / F.col("customers")).alias("retention")
    )


def source_value_drift(raw: dict[str, DataFrame]) -> DataFrame:
    """How far each load month's values of the watched columns differ from all loaded before.

    ``drift`` is 0 for equal shares and 1 for no value in common. It is taken
    as 1 less the shares both have in common, which needs only the month's own values.
    """
    counts = None
    for table, columns in WATCHED_COLUMNS.items():
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value")) for c in columns]))
        one = raw[table].select(F.lit(table).alias("source_table"), _utc_month("_loaded_at").alias("load_month"), values.alias("v"))
        one = one.select("source_table", "v.source_column", "load_month", "v.value")
        counts = one if counts is None else counts.union(one)
    column, month = ["source_table", "source_column"], ["source_table", "source_column", "load_month"]
    counts = counts.groupBy(*month, "value").agg(F.count(F.lit(1)).alias("n"))

    def earlier(*keys: str) -> Column:
        return F.sum("n").over(W.partitionBy(*keys).orderBy("load_month").rowsBetween(W.unboundedPreceding, -1))

    totals = counts.groupBy(*month).agg(F.sum("n").alias("n")).withColumn("all_before", earlier(*column))
    totals = totals.where("all_before is not null").withColumnRenamed("n", "rows")
    before = F.coalesce("before", F.lit(0))
    common = F.sum(F.least(F.col("n") / F.col("rows"), before / F.col("all_before")))
    return (
        counts.withColumn("before", earlier(*column, "value"))
        .join(totals, month)
        .groupBy(*month, "rows")
        .agg(F.count_if(before == 0).alias("new_values"), F.greatest(F.lit(0.0), 1 - common).alias("drift"))
    )
