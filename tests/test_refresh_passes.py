"""The refresh types and copies each raw row as few times as it can, with unchanged figures."""

from billwise import jobs
from billwise.config import DEFAULT_CONFIG as CFG
from billwise.plans import BillingModels, marts, profiling, source_checks
from billwise.session import work_root
from billwise.sources.csv import write_export
from billwise.sources.files import glob_paths
from billwise.sources.raw import BUSINESS_COLUMNS, read_raw_tables

from conftest import data_root
from helpers import raw_tables
from test_checks import good_tables
from test_staging_rules import inv, sub


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_stored_invoices_are_not_typed_again_for_the_marts(spark, tmp_root):
    customers = [dict(customer_id=c, customer_name=c, email=None, country="DE", created_at="2020-01-01") for c in ("C1", "C2", "C3")]
    # S1 has two usable versions, S2 a usable and a rejected one; one invoice of S3 is rejected.
    subs = [sub("S1", cid="C1"), sub("S1", cid="C1", price="30"), sub("S2", cid="C2"), sub("S2", cid="C2", price="-1"), sub("S3", cid="C3")]
    invoices = [inv("I1", "S1"), inv("I2", "S1", status="open"), inv("I3", "S2"), inv("I4", "S3", amount="-5"), inv("I5", "S9"), inv("I6", None)]
    lazy = BillingModels(raw_tables(spark, customers, subs, invoices))
    stored_names = []

    def path_of(name):
        stored_names.append(name)
        return f"{tmp_root}/passes/{name}"

    stored = lazy.materialized(path_of=path_of)
    assert "invoice_totals" not in stored_names
    for name in ("subscription_months", "fct_mrr_monthly_by_plan", "dim_customer_ltv"):
        assert rows_of(getattr(stored, name)) == rows_of(getattr(lazy, name)), name


def test_payers_with_several_versions_count_once_per_plan(spark):
    subs = [sub("S1"), sub("S1", price="30"), sub("S1", plan="growth")]
    m = BillingModels(raw_tables(spark, (), subs, [inv("I1", "S1", amount="10")]))
    facts = marts.mrr_facts(m.subscription_months, m.stg_subscriptions)
    assert "distinct" not in optimized(facts)
    # Three versions give the invoice three times, and each version meets all of them.
    assert {r.plan_name: (int(r.mrr_eur), r.paid_invoices, r.paying_subscriptions) for r in facts.collect()} == {
        "starter": (60, 6, 1),
        "growth": (30, 3, 1),
    }


def test_invoice_dates_are_read_once(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.001"))
    late = source_checks.no_invoice_after_cancellation(raw["raw_invoices"], raw["raw_subscriptions"], CFG)
    assert optimized(late).count("malformed date in raw_invoices.invoice_date") == 1


def test_malformed_values_are_found_in_one_pass_per_table(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.001"))
    assert optimized(profiling.malformed_value_scan(raw, CFG)).count("Relation [") == 3
    # Malformed values made up for the test.
    bad = raw_tables(spark, (), [sub("S1", start="2026-13-01", price="x")], [inv("I1", "S1", amount="1,5"), inv("I2", "S1")])
    found = profiling.malformed_value_scan(bad, CFG).collect()
    assert sorted((r.column_name, r.value) for r in found) == [("amount", "1,5"), ("monthly_price", "x"), ("start_date", "2026-13-01")]


def test_bootstrap_copies_the_exports_once(spark, tmp_root):
    for table, df in good_tables(spark).items():
        write_export(df.select(*BUSINESS_COLUMNS[table]), f"{tmp_root}/once/{table}.csv")
    copies = f"{work_root(spark)}/*/*/raw/raw_invoices/run=*"
    before = set(glob_paths(spark, copies))
    assert jobs.bootstrap_billing_from(spark, f"{tmp_root}/once").first().paid_invoices == 2
    assert len(set(glob_paths(spark, copies)) - before) == 1
