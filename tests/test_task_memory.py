"""Queries over invoices stream them through each task instead of sorting them or holding a group for each."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from billwise import jobs
from billwise.operators import checks
from billwise.operators.checks import check_unique_combination

from conftest import data_root
from helpers import raw_tables


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", ["base_invoices", "stg_invoices", "rej_invoices", "approx_paying_subscriptions", "invoices_dispositioned"]
)
def test_invoices_are_not_sorted_to_meet_subscriptions(spark, no_broadcast, query):
    plan = plan_of(getattr(jobs, query)(spark, str(data_root() / "odd")))
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_restatements_hold_no_group_per_subscription(spark, no_broadcast):
    plan = plan_of(jobs.mrr_restatements(spark, str(data_root() / "odd")))
    assert "SortMergeJoin" not in plan
    assert "HashAggregate(keys=[subscription_id" not in plan


def test_partial_and_full_counts_are_in_different_tasks(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1)], "k string, n int")
    repeated = check_unique_combination(rows.repartition("k"), ["k", "n"])
    assert plan_of(repeated).count("Exchange") == 2
    assert sorted(map(tuple, repeated.collect()), key=str) == [("a", 1, 2), (None, 1, 2)]


@pytest.mark.parametrize("query", ["invoices_dispositioned", "model_unique_checks"])
def test_more_invoices_are_counted_in_more_tasks(spark, monkeypatch, query):
    root = str(data_root() / "odd")
    expected = sorted(map(tuple, getattr(jobs, query)(spark, root).collect()), key=str)
    invoices = jobs.models_at(spark, root).invoice_rows
    monkeypatch.setattr(checks, "ROWS_PER_TASK", invoices / 50)
    spread = getattr(jobs, query)(spark, root)
    tasks = re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan_of(spread))
    assert tasks and min(map(int, tasks)) >= 50
    assert sorted(map(tuple, spread.collect()), key=str) == expected


def _tables(spark, months):
    """One subscription from 2025-11 with an invoice of each amount in ``months``."""
    sub = {"subscription_id": "S1", "customer_id": "C1", "plan_name": "growth", "monthly_price": "50", "start_date": "2025-11-05", "status": "active"}
    invoices = [
        {"invoice_id": f"I{n}", "subscription_id": "S1", "invoice_date": day, "amount": eur, "currency": "EUR", "status": "paid"}
        for n, (day, eur) in enumerate(months.items())
    ]
    return raw_tables(spark, subscriptions=[sub], invoices=invoices)


def test_missing_months_over_a_turn_of_the_year(spark, no_broadcast):
    from billwise.plans.models import BillingModels
    from billwise.plans.trends import missing_invoices

    m = BillingModels(_tables(spark, {"2025-12-31": "50", "2026-01-01": "50", "2026-05-09": "50"}))
    missing = missing_invoices(m.raw_invoices, m.stg_subscriptions, m.cfg)
    assert "SortMergeJoin" not in plan_of(missing)
    months = [dt.date(2025, 11, 1), *[dt.date(2026, n, 1) for n in (2, 3, 4, 6)]]
    assert sorted(map(tuple, missing.collect())) == [("S1", month, Decimal("50.00")) for month in months]


def test_movement_with_a_gap(spark, no_broadcast):
    from billwise.plans.models import BillingModels
    from billwise.plans.trends import mrr_movement

    m = BillingModels(_tables(spark, {"2025-12-31": "50", "2026-01-01": "70", "2026-03-09": "20", "2026-04-09": "5"}))
    movement = mrr_movement(m.subscription_months, m.stg_subscriptions, m.int_month_spine)
    assert "HashAggregate(keys=[subscription_id, plan_name, month" not in plan_of(movement)
    parts = ("new", "expansion", "contraction", "churned")
    found = {r.revenue_month.isoformat()[:7]: [int(r[f"{p}_mrr_eur"]) for p in parts] for r in movement.where("opening_mrr_eur + closing_mrr_eur > 0").collect()}
    assert found == {
        "2025-12": [50, 0, 0, 0],
        "2026-01": [0, 20, 0, 0],
        "2026-02": [0, 0, 0, -70],
        "2026-03": [20, 0, 0, 0],
        "2026-04": [0, 0, -15, 0],
        "2026-05": [0, 0, 0, -5],
    }


def test_report_reads_stored_invoices(spark):
    report = jobs.report_payload(spark, str(data_root() / "odd"))
    assert any("/base_invoices/" in path for path in report.inputFiles())
