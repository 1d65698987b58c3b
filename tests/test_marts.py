"""Mart scenarios: customer status and revenue, churn months and MRR gaps."""

import datetime as dt
from decimal import Decimal

from billwise.plans import BillingModels

from helpers import raw_tables
from test_staging_rules import inv, sub

D = dt.date


def test_customer_status_and_revenue(spark):
    customers = [
        dict(customer_id=c, customer_name=c, email=None, country="DE", created_at="2020-01-01")
        for c in ("C1", "C2", "C3")
    ]
    subs = [
        sub("S1", "active", "2026-01-01", plan="growth", price="99", cid="C1"),
        sub("S2", "cancelled", "2025-01-01", "2025-06-01", plan="starter", cid="C1"),
        sub("S3", "paused", "2025-01-01", plan="scale", price="299", cid="C2"),
        sub("S4", "cancelled", "2026-01-01", "2026-09-01", plan="scale", price="299", cid="C2"),
    ]
    invs = [inv("I1", "S1", amount="99"), inv("I2", "S2", date="2025-03-01"), inv("I3", "S4", amount="299")]
    m = BillingModels(raw_tables(spark, customers, subs, invs))
    got = {r.customer_id: r for r in m.dim_customer_ltv.collect()}
    c1, c2, c3 = got["C1"], got["C2"], got["C3"]
    assert (c1.current_status, c1.current_plans, c1.plans_ever) == ("active", "growth", "growth, starter")
    assert (c1.lifetime_paid_eur, c1.paid_invoices) == (Decimal("128.00"), 2)
    assert (c2.current_status, c2.current_plans, c2.plans_ever) == ("pending_cancellation", "scale", "scale")
    assert (c2.lifetime_paid_eur, c2.paid_invoices) == (Decimal("299.00"), 1)
    assert (c3.current_status, c3.current_plans, c3.plans_ever) == ("no_eligible_subscription", None, None)
    assert (c3.lifetime_paid_eur, c3.paid_invoices, c3.subscriptions_count) == (Decimal("0.00"), 0, 0)
    assert not any(r.has_excluded_records for r in got.values())


def test_churn_months(spark):
    subs = [
        sub("S1", "cancelled", "2026-05-01", "2026-05-15", price="29"),
        sub("S2", "cancelled", "2026-05-01", "2026-05-20", price="99"),
        sub("S3", "cancelled", "2026-05-01", "2026-07-29", price="299"),
        sub("S4", "cancelled", "2026-05-01", None, price="299"),
        sub("S5", "paused", "2026-05-01", "2026-06-10", price="29"),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs))
    got = {r.churn_month: (r.churned_subscriptions, r.churned_mrr_eur) for r in m.fct_churn_monthly.collect()}
    assert got == {
        D(2026, 5, 1): (2, Decimal("128.00")),
        D(2026, 6, 1): (0, Decimal("0.00")),
        D(2026, 7, 1): (0, Decimal("0.00")),
    }


def test_mrr_zero_fill_and_cutoff(spark):
    subs = [sub("S1", plan="starter", start="2026-06-01"), sub("S2", plan="growth", price="99", start="2026-06-01")]
    invs = [
        inv("I1", "S1", date="2026-06-01"),
        inv("I2", "S1", date="2026-07-01"),
        inv("I3", "S2", date="2026-07-01", amount="99"),
        inv("I4", "S2", date="2026-07-28", amount="99"),
        inv("I5", "S2", date="2026-07-29", amount="99"),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invs))
    got = {(r.revenue_month, r.plan_name): tuple(r)[2:] for r in m.fct_mrr_monthly_by_plan.collect()}
    assert got == {
        (D(2026, 6, 1), "growth"): (Decimal("0.00"), 0, 0),
        (D(2026, 6, 1), "starter"): (Decimal("29.00"), 1, 1),
        (D(2026, 7, 1), "growth"): (Decimal("198.00"), 2, 1),
        (D(2026, 7, 1), "starter"): (Decimal("29.00"), 1, 1),
    }


def test_empty_and_future_only_spine(spark):
    m = BillingModels(raw_tables(spark))
    assert m.int_month_spine.count() == 0
    assert m.fct_mrr_monthly_by_plan.count() == 0
    future = BillingModels(raw_tables(spark, subscriptions=[sub("S1", start="2026-09-01")]))
    assert future.int_month_spine.count() == 0


def test_ties_do_not_depend_on_partitioning(spark):
    from billwise.plans import reports

    customers = [
        dict(customer_id=f"C{i}", customer_name=f"N{i}", email=None, country="DE", created_at="2020-01-01")
        for i in range(30)
    ]
    subs = [sub(f"S{i}", cid=f"C{i}") for i in range(30)]
    invs = [inv(f"I{i}", f"S{i}") for i in range(30)]
    raw = raw_tables(spark, customers, subs, invs)
    first = [r.customer_id for r in reports.top_customers(BillingModels(raw)).orderBy("rank").collect()]
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    second = [r.customer_id for r in reports.top_customers(BillingModels(shuffled)).orderBy("rank").collect()]
    assert first == second == sorted(f"C{i}" for i in range(30))[:25]


def test_marts_equal_totals_over_single_paid_invoices(spark):
    """Marts multiply totals per subscription; the revenue base has every invoice on its own."""
    from pyspark.sql import functions as F

    subs = [sub("S1"), sub("S1", "paused"), sub("S1", plan="growth"), sub("S1", plan="gold"), sub("S2"), sub("S3", plan="gold", cid="C3")]
    invs = [inv("I1", "S1"), inv("I2", "S1", date="2026-07-02"), inv("I3", "S2"), inv("I4", "S2", amount="-1"), inv("I5", "S3"), inv("I6", "S9"), inv("I7", None)]
    customers = [dict(customer_id=c, customer_name=c) for c in ("C1", "C3", "C4")]
    m = BillingModels(raw_tables(spark, customers, subs, invs))
    single = m.int_paid_invoices.groupBy("invoice_month", "plan_name").agg(F.sum("amount_eur"), F.count(F.lit(1)), F.count_distinct("subscription_id"))
    mart = m.fct_mrr_monthly_by_plan.where("paid_invoices > 0")
    assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, single.collect()))
    assert m.int_paid_invoices.count() == 19
    assert {r.customer_id: r.has_excluded_records for r in m.dim_customer_ltv.collect()} == {"C1": True, "C3": True, "C4": False}


def joins_single_invoices(df):
    """Whether a scan of invoice dates meets a join before an aggregate in the optimised plan."""

    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for at, line in enumerate(plan):
        if "invoice_date" in line and ("LogicalRDD" in line or "Relation" in line):
            level = depth(line)
            for above in reversed(plan[:at]):
                if depth(above) < level:
                    level = depth(above)
                    if "Join" in above:
                        return True
                    if "Aggregate" in above:
                        break
    return False


def test_no_single_invoice_is_joined_in_marts(spark):
    m = BillingModels(raw_tables(spark, subscriptions=[sub("S1")], invoices=[inv("I1", "S1")]))
    assert joins_single_invoices(m.int_paid_invoices)
    for mart in (m.fct_mrr_monthly_by_plan, m.fct_churn_monthly, m.dim_customer_ltv):
        assert not joins_single_invoices(mart)
