"""Coverage and date checks on hand-built rows, each with known violations."""

from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG as CFG
from billwise.plans import BillingModels, audits, source_checks

from helpers import raw_tables
from test_staging_rules import inv, sub


def customer(cid, created="2020-01-01"):
    return dict(customer_id=cid, customer_name=cid, email=None, country="DE", created_at=created)


def test_dates_that_contradict_subscriptions(spark):
    raw = raw_tables(
        spark,
        [customer("C1", "2026-03-01"), customer("C2", "2026-03-01"), customer("C3", None), customer(None, "2026-03-01")],
        [
            sub("S1", start="2026-02-01", end="2026-05-31", cid="C1"),
            sub("S2", start="2026-04-01", cid="C1"),
            sub("S3", start="2026-03-01", cid="C2"),
            sub("S4", cid="C3"),
            sub("S5", cid=None),
        ],
        [inv("I1", "S1", date="2026-05-31"), inv("I2", "S1", date="2026-06-01", status="open"), inv("I3", "S2"), inv("I4", None)],
    )
    early = source_checks.customer_created_before_subscription(raw["raw_customers"], raw["raw_subscriptions"], CFG)
    assert [(r.customer_id, str(r.first_subscription_start)) for r in early.collect()] == [("C1", "2026-02-01")]
    late = source_checks.no_invoice_after_cancellation(raw["raw_invoices"], raw["raw_subscriptions"], CFG)
    assert [(r.invoice_id, str(r.end_date)) for r in late.collect()] == [("I2", "2026-05-31")]


def test_marts_with_missing_and_repeated_rows(spark):
    m = BillingModels(raw_tables(spark, [customer("C1"), customer("C2")], [sub("S1", start="2026-06-01")], [inv("I1", "S1")]))
    assert audits.ltv_covers_all_customers(m).count() == 0 and audits.monthly_marts_cover_spine(m).count() == 0
    ltv, mrr, churn = m.dim_customer_ltv, m.fct_mrr_monthly_by_plan, m.fct_churn_monthly
    # C1 twice, C2 not at all; July without MRR; June's churn twice.
    one = ltv.where("customer_id = 'C1'")
    m.__dict__["dim_customer_ltv"] = one.union(one)
    m.__dict__["fct_mrr_monthly_by_plan"] = mrr.where("revenue_month < '2026-07-01'")
    m.__dict__["fct_churn_monthly"] = churn.union(churn.where(F.col("churn_month") == "2026-06-01"))
    assert sorted(r.customer_id for r in audits.ltv_covers_all_customers(m).collect()) == ["C1", "C2"]
    assert sorted(r.key for r in audits.monthly_marts_cover_spine(m).collect()) == ["2026-06-01", "2026-07-01 starter"]
