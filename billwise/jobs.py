"""Runnable billing queries: each takes a session and the folder holding the raw tables.

Every job reads the three raw tables (``raw_customers``, ``raw_subscriptions``,
``raw_invoices`` as Parquet under ``data_dir``) and returns a DataFrame.
Reports and checks run when the caller asks for rows; marts, loads and streams also store tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG
from billwise.functions.money import money_sum
from billwise.plans import audits, exchange_rates, history, model_checks, profiling, reports, source_checks, suite, trends
from billwise.plans.models import BillingModels
from billwise.session import work_root
from billwise.sources.raw import read_exchange_rates
from billwise.sources.sinks import publish, run_path


def models_at(spark: SparkSession, data_dir: str) -> BillingModels:
    """The models over ``data_dir``; the classified subscriptions are stored once when first used."""
    return BillingModels.from_path(spark, data_dir, DEFAULT_CONFIG, materialize_subscriptions=True)


# Staging and quarantine models.


def base_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw subscription rows, typed and classified."""
    return models_at(spark, data_dir).base_subscriptions


def base_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoices typed, converted to EUR and classified against their subscriptions."""
    return models_at(spark, data_dir).base_invoices


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with bad emails and implausible creation dates masked."""
    return models_at(spark, data_dir).stg_customers


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable subscriptions with trusted end dates and their state at the cutoff."""
    return models_at(spark, data_dir).stg_subscriptions


def stg_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable invoices with their month."""
    return models_at(spark, data_dir).stg_invoices


def rej_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined subscription rows with their reasons."""
    return models_at(spark, data_dir).rej_subscriptions


def rej_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined invoice rows with their reasons."""
    return models_at(spark, data_dir).rej_invoices


def int_paid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid invoices up to the cutoff with customer and plan: the revenue base."""
    return models_at(spark, data_dir).int_paid_invoices


def int_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the first usable activity to the cutoff month."""
    return models_at(spark, data_dir).int_month_spine


# Marts. Each is stored as a published table, and its stored rows are returned.


def _published(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    root = f"{work_root(spark)}/published/{mart}"
    run_id = publish(spark, root, {mart: models_at(spark, data_dir).model(mart)})
    # The rows of this very run: another one may have published in between.
    return spark.read.parquet(run_path(root, mart, run_id))


def fct_mrr_monthly_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed MRR, paid invoices and paying subscriptions per month and plan."""
    return _published(spark, data_dir, "fct_mrr_monthly_by_plan")


def fct_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned subscriptions and contractual MRR lost per month."""
    return _published(spark, data_dir, "fct_churn_monthly")


def dim_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lifetime paid EUR, plan mix, strongest status, exclusion flag."""
    return _published(spark, data_dir, "dim_customer_ltv")


# Changes over time.


def mrr_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change in billed MRR per plan: new, expansion, contraction and churned revenue."""
    m = models_at(spark, data_dir)
    return trends.mrr_movement(m.subscription_months, m.stg_subscriptions, m.int_month_spine)


def mrr_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's MRR kept growing as late invoices were loaded."""
    m = models_at(spark, data_dir)
    return trends.mrr_restatements(m.raw_invoices, m.base_subscriptions, m.stg_subscriptions, m.cfg)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer owes at the cutoff, by age of the unpaid invoices."""
    m = models_at(spark, data_dir)
    return trends.receivables_aging(m.stg_invoices, m.stg_subscriptions, m.cfg)


def missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a running subscription was never billed."""
    m = models_at(spark, data_dir)
    return trends.missing_invoices(m.raw_invoices, m.stg_subscriptions, m.cfg)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort of customers that still holds a subscription N months later."""
    m = models_at(spark, data_dir)
    return trends.customer_cohort_retention(m.stg_customers, m.stg_subscriptions, m.cfg)


def subscription_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each subscription with the time it was valid.

    The history is stored under ``root``, by default in a new work folder. Rows
    loaded by the end of the cutoff day are taken in first, later ones are then added.
    """
    raw = models_at(spark, data_dir).raw_subscriptions
    root = root or _run_folder(spark, "subscription_history")
    by_cutoff = F.to_date(F.to_utc_timestamp("_loaded_at", F.current_timezone())) <= F.lit(DEFAULT_CONFIG.cutoff)
    history.add_to_history(spark, root, raw.where(by_cutoff))
    history.add_to_history(spark, root, raw.where(~by_cutoff))
    return history.read_history(spark, root)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each running subscription is to be cancelled within 90 days, now and in a backtest."""
    from billwise.plans import churn_risk as model

    m = models_at(spark, data_dir)
    return model.churn_risk(m.stg_subscriptions, m.raw_invoices, m.cfg)


def revenue_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue per month and currency at the rates of each invoice's date, beside the fixed rates."""
    m = models_at(spark, data_dir)
    rates = exchange_rates.daily_rates(read_exchange_rates(spark, data_dir), m.cfg)
    return exchange_rates.revenue_at_dated_rates(m.raw_invoices, m.base_subscriptions, rates, m.cfg)


def contractual_mrr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue as contracted per plan, beside what was billed."""
    m = models_at(spark, data_dir)
    return history.contractual_mrr_monthly(subscription_history(spark, data_dir), m.fct_mrr_monthly_by_plan, m.cfg)


def deferred_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue earned in each month and plan, apart from what was billed ahead."""
    from billwise.plans import deferred_revenue

    m = models_at(spark, data_dir)
    return deferred_revenue.deferred_revenue_monthly(
        m.raw_invoices, m.base_subscriptions, m.stg_subscriptions, m.fct_mrr_monthly_by_plan, m.cfg
    )


def source_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the exported values of each load month differ from all loaded before."""
    return trends.source_value_drift(models_at(spark, data_dir).raw)


# Warn-level source checks.


def source_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for the raw columns declared not NULL."""
    return source_checks.source_not_null_checks(models_at(spark, data_dir).raw)


def source_unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw key values that occur more than once."""
    return source_checks.source_unique_checks(models_at(spark, data_dir).raw)


def source_accepted_values_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw enumerated values outside their accepted lists."""
    m = models_at(spark, data_dir)
    return source_checks.source_accepted_values_checks(m.raw, m.cfg)


def source_relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw child rows whose key matches no raw parent."""
    m = models_at(spark, data_dir)
    return source_checks.source_relationship_checks(m.raw, m.hot_subscription_ids, m.cfg.salt_buckets)


def source_positive_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prices and amounts that are not positive."""
    return source_checks.source_positive_checks(models_at(spark, data_dir).raw)


def source_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw emails without the email shape."""
    return source_checks.source_email_check(models_at(spark, data_dir).raw_customers)


def customer_created_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers created after the cutoff."""
    m = models_at(spark, data_dir)
    return source_checks.customer_created_by_cutoff(m.raw_customers, m.cfg)


def customer_created_before_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first raw subscription starts before their creation date."""
    m = models_at(spark, data_dir)
    return source_checks.customer_created_before_subscription(m.raw_customers, m.raw_subscriptions, m.cfg)


def subscription_end_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriptions ending before they start."""
    m = models_at(spark, data_dir)
    return source_checks.subscription_end_after_start(m.raw_subscriptions, m.cfg)


def subscription_dates_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriptions starting or ending after the cutoff."""
    m = models_at(spark, data_dir)
    return source_checks.subscription_dates_by_cutoff(m.raw_subscriptions, m.cfg)


def no_invoice_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoices dated after their raw subscription's end date."""
    m = models_at(spark, data_dir)
    return source_checks.no_invoice_after_cancellation(m.raw_invoices, m.raw_subscriptions, m.cfg, m.hot_subscription_ids)


# Error-level assertions and model checks.


def sources_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables that delivered no rows."""
    return audits.sources_not_empty(spark, models_at(spark, data_dir).raw)


def no_invoice_after_trusted_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable invoices after their subscription's trusted end date."""
    return audits.no_invoice_after_trusted_cancellation(models_at(spark, data_dir))


def invoices_dispositioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoices missing from, extra in, or in both of usable and quarantined."""
    return audits.invoices_dispositioned(models_at(spark, data_dir))


def subscriptions_dispositioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw subscriptions missing from, extra in, or in both outputs."""
    return audits.subscriptions_dispositioned(models_at(spark, data_dir))


def paid_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source paid EUR against MRR, quarantined paid and paid after the cutoff."""
    return audits.paid_revenue_bridge(models_at(spark, data_dir))


def paid_revenue_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row when paid revenue does not reconcile to the cent."""
    return audits.paid_revenue_conserved(models_at(spark, data_dir))


def ltv_reconciles_to_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row when lifetime value plus unattributed revenue differs from MRR."""
    return audits.ltv_reconciles_to_mrr(models_at(spark, data_dir))


def churn_reconciles_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row when churn totals differ from an independent raw selection."""
    return audits.churn_reconciles_to_source(models_at(spark, data_dir))


def ltv_covers_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids missing from or extra in the lifetime-value mart."""
    return audits.ltv_covers_all_customers(models_at(spark, data_dir))


def monthly_marts_cover_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart keys missing from or extra to the spine grid."""
    return audits.monthly_marts_cover_spine(models_at(spark, data_dir))


def invoice_month_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription-months with more than one usable invoice."""
    return audits.invoice_month_uniqueness(models_at(spark, data_dir))


def staging_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range prices, amounts and mart measures."""
    return model_checks.staging_range_checks(models_at(spark, data_dir))


def model_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for model columns declared not NULL."""
    return model_checks.model_not_null_checks(models_at(spark, data_dir))


def model_unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in model columns declared unique."""
    return model_checks.model_unique_checks(models_at(spark, data_dir))


def model_accepted_values_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model values outside their accepted lists."""
    return model_checks.model_accepted_values_checks(models_at(spark, data_dir))


def model_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email shape, country codes and usable invoices pointing to usable subscriptions."""
    return model_checks.model_shape_checks(models_at(spark, data_dir))


# The suite.


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 101 checks with severity, failures and status."""
    return suite.run_checks(spark, models_at(spark, data_dir).materialized())


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, warn and error totals of the suite."""
    return suite.suite_summary(run_checks(spark, data_dir))


def source_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 warn-level source diagnostics with failure counts."""
    return suite.source_diagnostics(spark, models_at(spark, data_dir))


# Profiles of the raw exports.


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of business columns in each raw table."""
    return profiling.raw_duplicate_rows(models_at(spark, data_dir).raw)


def malformed_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dates and amounts that cannot be typed."""
    m = models_at(spark, data_dir)
    return profiling.malformed_value_scan(m.raw, m.cfg)


def normalized_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of enumerated columns with their normalised form."""
    m = models_at(spark, data_dir)
    return profiling.normalized_value_variants(m.raw, m.cfg)


def conflicting_subscription_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription ids held by several typed rows."""
    return reports.conflicting_subscription_versions(models_at(spark, data_dir))


# Reports.


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting from raw to usable."""
    return reports.row_funnel(models_at(spark, data_dir))


def mixed_status_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an active subscription whose newest one is not active."""
    return reports.mixed_status_customers(models_at(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 customers with the highest lifetime paid revenue."""
    return reports.top_customers(models_at(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per current status."""
    return reports.status_distribution(models_at(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime revenue by country."""
    return reports.revenue_by_country(models_at(spark, data_dir))


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined row as (id, reason)."""
    return reports.quarantine_ledger(models_at(spark, data_dir))


def mrr_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR per plan as columns, one row per month."""
    return reports.mrr_monthly_pivot(models_at(spark, data_dir))


def mrr_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, latest and peak month figures and total revenue."""
    return reports.mrr_headlines(models_at(spark, data_dir))


def plan_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's billed revenue and share."""
    return reports.plan_revenue_share(models_at(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total churn and churn in the latest 12 months."""
    return reports.churn_summary(models_at(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue held by the ten highest-paying customers."""
    return reports.revenue_concentration(models_at(spark, data_dir))


def subscription_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable subscriptions and contractual MRR per state."""
    return reports.subscription_state_counts(models_at(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows and value per entity and reason."""
    return reports.reject_reason_counts(models_at(spark, data_dir))


def unattributed_paid_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid revenue with no known customer, per subscription."""
    return reports.unattributed_paid_revenue(models_at(spark, data_dir))


def approx_paying_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying subscriptions per month and plan."""
    return reports.approx_paying_subscriptions(models_at(spark, data_dir))


def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the report, as one row."""
    return reports.report_figures(models_at(spark, data_dir))


def report_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested report document as one JSON value."""
    return reports.report_payload(models_at(spark, data_dir).materialized())


# Refresh, loads and streams. These write under the session's shared work
# folder (spark.checkpoint.dir), each run in a new sub-folder.


def refresh_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, build, check and publish; one row per mart with the outcome."""
    from billwise.plans.refresh import refresh_billing as run_refresh

    m = models_at(spark, data_dir)
    return run_refresh(spark, m.raw, cfg=m.cfg).as_frame(spark)


def incremental_refresh(
    spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Build the marts from the rows loaded before ``since``, take in all later ones, and show what these changed."""
    from billwise.plans import incremental

    raw, root = models_at(spark, data_dir).raw, _run_folder(spark, "incremental_marts")
    before = incremental.update_marts(spark, raw, root, until=since)
    after = incremental.update_marts(spark, raw, root)
    return incremental.changed_entries(spark, root, before, after)


def expire_mart_runs(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date] = (dt.date(2026, 6, 1), dt.date(2026, 7, 1), dt.date(2026, 8, 1)),
    keep: int = 2,
) -> DataFrame:
    """Publish the marts as of each run date, expire all but the latest runs, and show what readers get.

    Readers open every run before the expiry and finish after it.
    """
    from billwise.plans.incremental import ENTRIES
    from billwise.plans.models import MART_LEVELS, MART_NAMES
    from billwise.sources.retention import RunStore

    raw, store = models_at(spark, data_dir).raw, RunStore(spark, work_root(spark))
    runs = {}
    for day in run_dates:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        loaded = {t: rows.where(F.col("_loaded_at") < F.lit(start)) for t, rows in raw.items()}
        runs[day] = run_id = store.start()
        BillingModels(loaded).materialized(path_of=partial(store.path_of, run_id), levels=MART_LEVELS)
        store.commit(run_id, list(MART_NAMES))

    figures = []
    with ExitStack() as readers:
        opened = {day: readers.enter_context(store.reading(run_id)) for day, run_id in runs.items()}
        store.expire(keep)
        for day, tables in opened.items():
            for mart in MART_NAMES:
                total = tables[mart].agg(F.count(F.lit(1)), money_sum(ENTRIES[mart][1])).first()
                figures.append((day, mart, *total))
    store.expire(keep)
    available = store.available()
    rows = [(*figure, runs[figure[0]] in available) for figure in figures]
    return spark.createDataFrame(rows, "run_date date, mart string, rows bigint, eur decimal(18,2), available boolean")


def _run_folder(spark: SparkSession, kind: str) -> str:
    from billwise.session import work_root
    from billwise.sources.files import new_run_id

    return f"{work_root(spark)}/{kind}/{new_run_id()}"


def stream_invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw invoices into usable and quarantine sinks; returns both sinks' rows."""
    from billwise.sources.raw import read_raw_table, table_path
    from billwise.streaming.invoices import read_sink, start_invoice_quarantine

    run = _run_folder(spark, "invoice_stream")
    query = start_invoice_quarantine(
        spark,
        table_path(data_dir, "raw_invoices"),
        read_raw_table(spark, data_dir, "raw_subscriptions"),
        f"{run}/sinks",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return read_sink(spark, f"{run}/sinks")


def stream_mrr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw invoices into running MRR totals; returns the resulting MRR mart."""
    from billwise.sources.raw import read_raw_table, table_path
    from billwise.streaming.invoices import mrr_from_updates, start_mrr_stream

    run = _run_folder(spark, "mrr_stream")
    raw_subs = read_raw_table(spark, data_dir, "raw_subscriptions")
    query = start_mrr_stream(spark, table_path(data_dir, "raw_invoices"), f"{run}/updates", f"{run}/checkpoint")
    query.awaitTermination()
    return mrr_from_updates(spark, f"{run}/updates", raw_subs)


def incremental_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each raw table into an append-only snapshot; returns one profile row per table."""
    from billwise.sources.raw import RAW_TABLES, table_path
    from billwise.streaming.incremental import snapshot_profile, start_incremental_load

    run = _run_folder(spark, "incremental")
    out = None
    for table in RAW_TABLES:
        snap = f"{run}/{table}"
        start_incremental_load(spark, table, table_path(data_dir, table), snap, f"{run}/_checkpoints/{table}").awaitTermination()
        part = snapshot_profile(spark, table, snap)
        out = part if out is None else out.unionByName(part)
    return out


# Loads from external stand-ins: these take the prepared input location.


def ingest_raw_exports_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the raw_*.csv exports in ``export_dir`` into a new raw snapshot; rows per table."""
    from billwise.sources.csv import ingest_exports

    return ingest_exports(spark, export_dir, _run_folder(spark, "csv_snapshot"))


def snapshot_source_tables_from(spark: SparkSession, url: str, tables: dict[str, str]) -> DataFrame:
    """Copy source-database tables into a new raw snapshot and verify each copy.

    ``tables`` maps each table to the key column its parallel range reads split
    on. Returns rows written and whether the copy equals the source as a
    multiset of rows over all columns.
    """
    from billwise.sources.jdbc import jdbc_snapshot
    from billwise.sources.sinks import commit_run, replace_load
    from billwise.sources.files import new_run_id

    root = _run_folder(spark, "db_snapshot")
    run_id = new_run_id()
    read = jdbc_snapshot(spark, url, tables, key_columns=tables)
    results = []
    for table, df in read.items():
        path = replace_load(df, root, table, run_id)
        written = spark.read.parquet(path)
        source = spark.read.jdbc(url, table)
        matched = written.exceptAll(source).isEmpty() and source.exceptAll(written).isEmpty()
        results.append((table, written.count(), bool(matched)))
    commit_run(spark, root, run_id, list(read))
    return spark.createDataFrame(results, "source_table string, rows bigint, matched boolean")


def bootstrap_billing_from(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the CSV exports, run the full refresh and return the one-screen summary.

    Rows loaded from the exports get the load time; exports carry no row ids.
    """
    from billwise.plans.refresh import bootstrap_summary
    from billwise.plans.refresh import refresh_billing as run_refresh
    from billwise.sources.csv import csv_ingest
    from billwise.sources.raw import RAW_TABLES

    raw_text = csv_ingest(spark, export_dir)
    loader = {"_loaded_at": F.current_timestamp(), "_row_id": F.lit(None).cast("string")}
    # The refresh loads them into the raw snapshot first and then reads only that.
    loaded = {table: raw_text[table].withColumns(loader) for table in RAW_TABLES}
    return bootstrap_summary(run_refresh(spark, loaded, root=_run_folder(spark, "bootstrap")))


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid EUR, paid invoices and first invoice date per subscription and invoice month."""
    return models_at(spark, data_dir).subscription_months
