"""Marts kept up to date with newly loaded rows, recomputing only what these touch.

Each run adds a layer to what is stored: the new customer and subscription rows
as exported, and the new invoices as totals per subscription and month and per
subscription alone. It then
writes new copies of the three marts and commits all of it together, so readers
keep the earlier marts until then, and a stopped run leaves nothing behind that
a later one would read.

- MRR and churn are sums over subscriptions: the touched subscriptions' earlier
  figures are taken out and their new ones put in. For a subscription that only
  got invoices, these are the figures of the months of these invoices.
- Customer rows are replaced for customers that own a touched subscription or
  have new rows themselves.

A run takes in rows by their load time, from where the last one stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG, BillingConfig
from billwise.functions.text import trim_spaces
from billwise.plans import marts, staging
from billwise.plans.models import MART_NAMES
from billwise.sources.files import new_run_id
from billwise.sources.raw import BUSINESS_COLUMNS, RAW_TABLES
from billwise.sources.sinks import commit_run, published_runs, replace_load, run_path

LAYERS = ("raw_customers", "raw_subscriptions", "invoice_totals", "subscription_totals")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _only(rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is in the one column of ``keys``, where NULL equals NULL; with ``left_anti`` all others."""
    return rows.join(keys.toDF("_key"), key.eqNullSafe(F.col("_key")), how)


def _merged(totals: DataFrame) -> DataFrame:
    """One row per subscription and month from the totals of several layers."""
    return totals.groupBy("subscription_id", "invoice_month").agg(
        F.sum("_eur").cast("decimal(28,2)").alias("_eur"),
        F.sum("_n").alias("_n"),
        F.min("_first_date").alias("_first_date"),
        F.bool_or("_rejected").alias("_rejected"),
    )


def _per_subscription(totals: DataFrame) -> DataFrame:
    """The totals over all months, with the month left NULL."""
    return _merged(totals.withColumn("invoice_month", F.lit(None).cast("date")))


def _added_up(mart: DataFrame, before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``mart`` with the figures ``before`` replaced by those ``after``."""
    figures = [c for c in mart.columns if c not in keys]
    less = before.select(*keys, *[(-F.col(c)).alias(c) for c in figures])
    return mart.unionByName(less).unionByName(after).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures])


def update_marts(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    until: dt.datetime | None = None,
    cfg: BillingConfig = DEFAULT_CONFIG,
) -> str:
    """Take in the raw rows loaded before ``until`` (by default all) and bring the marts under ``root`` up to date.

    Returns the id of the run that holds the marts. Without new rows that is the
    last one. Rows need a load time. One writer at a time may use ``root``.
    """
    runs = published_runs(spark, root)
    loaded = F.unix_micros("_loaded_at")
    if until is None:
        ends = [raw[t].agg(F.max(loaded)).first()[0] for t in RAW_TABLES]
        stop = max((e for e in ends if e is not None), default=0) + 1
    else:
        stop = (until - EPOCH) // dt.timedelta(microseconds=1)
    start = spark.read.parquet(run_path(root, "progress", runs[-1])).first()["loaded_before"] if runs else None

    arrived = F.col("_loaded_at") < F.timestamp_micros(F.lit(stop))
    if start is not None:
        arrived &= F.col("_loaded_at") >= F.timestamp_micros(F.lit(start))
    new = {t: raw[t].where(arrived) for t in RAW_TABLES}
    if runs and all(rows.isEmpty() for rows in new.values()):
        return runs[-1]

    run_id = new_run_id()

    def store(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(replace_load(rows, root, name, run_id))

    layer = {t: store(t, new[t].select(*BUSINESS_COLUMNS[t]).distinct()) for t in LAYERS[:2]}
    layer["invoice_totals"] = store("invoice_totals", marts.invoice_totals(new["raw_invoices"], cfg))
    layer["subscription_totals"] = store("subscription_totals", _per_subscription(layer["invoice_totals"]))
    if runs:
        earlier = {t: spark.read.parquet(*[run_path(root, t, r) for r in runs]) for t in LAYERS}
        last = {t: spark.read.parquet(run_path(root, t, runs[-1])) for t in (*MART_NAMES, "plans")}
        _store_changed(store, layer, earlier, last, cfg)
    else:
        _store_all(store, layer, cfg)
    store("progress", spark.range(1).select(F.lit(stop).cast("bigint").alias("loaded_before")))
    commit_run(spark, root, run_id, [*LAYERS, *MART_NAMES, "plans", "progress"])
    return run_id


def _store_all(store, layer: dict[str, DataFrame], cfg: BillingConfig) -> None:
    """The first run: all marts from all rows."""
    base = store("touched_subscriptions", staging.base_subscriptions(layer["raw_subscriptions"], cfg))
    subs = staging.stg_subscriptions(base, cfg)
    months = marts.subscription_months(layer["invoice_totals"], base)
    totals = layer["subscription_totals"]
    lifetimes = marts.subscription_months(totals, base)
    spine = store("spine", marts.spine_from_subscription_months(subs, lifetimes, cfg))
    store("plans", subs.select("plan_name").distinct())
    store("fct_mrr_monthly_by_plan", marts.mrr_from_subscription_months(months, subs, spine))
    store("fct_churn_monthly", marts.fct_churn_monthly(subs, spine, cfg))
    customers = staging.stg_customers(layer["raw_customers"], base, cfg)
    store("dim_customer_ltv", marts.dim_customer_ltv(customers, subs, base, totals, lifetimes, cfg))


def _changed_months(totals: DataFrame, layer: dict[str, DataFrame], raw_id: Column) -> DataFrame:
    """Totals of the months with new invoices, and all months of subscriptions with new rows of their own.

    Invoices without a subscription id belong to no subscription, so they are left out.
    """
    versions = layer["raw_subscriptions"].select(raw_id.alias("subscription_id")).distinct().hint("shuffle_hash")
    billed = layer["invoice_totals"].select("subscription_id", "invoice_month").hint("shuffle_hash")
    all_months = totals.join(versions, "subscription_id", "left_semi")
    others = totals.join(versions, "subscription_id", "left_anti").join(billed, ["subscription_id", "invoice_month"], "left_semi")
    return all_months.unionByName(others.where("subscription_id is not null"))


def _store_changed(
    store, layer: dict[str, DataFrame], earlier: dict[str, DataFrame], last: dict[str, DataFrame], cfg: BillingConfig
) -> None:
    """A later run: the last marts, changed where the new layer touches them."""
    everything = {t: earlier[t].unionByName(layer[t]) for t in LAYERS}
    raw_id, sub_id, owner = trim_spaces("subscription_id"), F.col("subscription_id"), F.col("customer_id")

    touched = layer["raw_subscriptions"].select(raw_id).union(layer["invoice_totals"].select(sub_id)).distinct()
    owned = everything["raw_subscriptions"].select(raw_id.alias("subscription_id"), trim_spaces("customer_id").alias("customer_id"))
    owners = _only(owned, sub_id, touched).select("customer_id").union(layer["raw_customers"].select(trim_spaces("customer_id")))
    owners = store("touched_customers", owners.distinct())
    # A customer's figures need all of the customer's subscriptions, each with all of its rows.
    needed = _only(owned, owner, owners).select("subscription_id").union(touched).distinct()
    base = staging.base_subscriptions(_only(everything["raw_subscriptions"], raw_id, needed), cfg)
    base = store("touched_subscriptions", base)
    totals = _merged(_only(everything["subscription_totals"], sub_id, base.select(sub_id).distinct()))
    # The earlier totals of the months that change.
    old_sums = store("touched_totals", _changed_months(earlier["invoice_totals"], layer, raw_id))

    def of_touched(base_subs: DataFrame, sums: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Usable subscriptions and those of their invoice months that change."""
        return staging.stg_subscriptions(base_subs, cfg), marts.subscription_months(_merged(sums), base_subs)

    subs, months = of_touched(_only(base, sub_id, touched), old_sums.unionByName(layer["invoice_totals"]))
    old_base = staging.base_subscriptions(_only(earlier["raw_subscriptions"], raw_id, touched), cfg)
    old_subs, old_months = of_touched(store("replaced_subscriptions", old_base), old_sums)

    # New rows can only move the first month back and add plans.
    old_spine = last["fct_churn_monthly"].select(F.col("churn_month").alias("month_start"))
    spine = store("spine", old_spine.union(marts.spine_from_subscription_months(subs, months, cfg)).distinct())
    plans = store("plans", last["plans"].union(subs.select("plan_name")).distinct())
    mrr = _added_up(
        last["fct_mrr_monthly_by_plan"],
        marts.mrr_facts(old_months, old_subs),
        marts.mrr_facts(months, subs),
        ["revenue_month", "plan_name"],
    )
    store("fct_mrr_monthly_by_plan", marts.filled_mrr(mrr, marts.plan_grid(spine, plans)))
    churn = _added_up(
        last["fct_churn_monthly"], marts.churn_facts(old_subs, cfg), marts.churn_facts(subs, cfg), ["churn_month"]
    )
    store("fct_churn_monthly", marts.filled_churn(churn, spine))

    all_subs = staging.stg_subscriptions(base, cfg)
    customers = staging.stg_customers(_only(everything["raw_customers"], trim_spaces("customer_id"), owners), base, cfg)
    changed = marts.dim_customer_ltv(customers, all_subs, base, totals, marts.subscription_months(totals, base), cfg)
    kept = _only(last["dim_customer_ltv"], owner, owners, "left_anti")
    store("dim_customer_ltv", kept.unionByName(changed))


# The entry that a mart's row belongs to, and its amount.
ENTRIES = {
    "fct_mrr_monthly_by_plan": (("revenue_month", "plan_name"), "mrr_eur"),
    "fct_churn_monthly": (("churn_month",), "churned_mrr_eur"),
    "dim_customer_ltv": (("customer_id",), "lifetime_paid_eur"),
}


def changed_entries(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """The months, plans and customers whose mart rows differ between two runs, with rows and EUR in each.

    Rows are compared with their number of repeats; NULL equals NULL.
    """
    return reduce(DataFrame.unionByName, [_changed(spark, root, mart, before, after) for mart in MART_NAMES])


def _changed(spark: SparkSession, root: str, mart: str, before: str, after: str) -> DataFrame:
    keys, amount = ENTRIES[mart]
    old, new = (spark.read.parquet(run_path(root, mart, run)) for run in (before, after))
    both = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    rows = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    entry = F.col(keys[0]).cast("string") if len(keys) == 1 else F.concat_ws(" ", *keys)

    def eur(times: str) -> Column:
        return F.sum((F.col(amount) * F.col(times)).cast("decimal(28,2)")).cast("decimal(18,2)")

    return (
        rows.groupBy(F.lit(mart).alias("mart"), entry.alias("entry"))
        .agg(
            F.sum("_old").alias("rows_before"),
            F.sum("_new").alias("rows_after"),
            eur("_old").alias("eur_before"),
            eur("_new").alias("eur_after"),
            F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
        )
        .where("_differs")
        .drop("_differs")
    )
