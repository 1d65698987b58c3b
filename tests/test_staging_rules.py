"""Typing, classification and trusted-date rules on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from billwise.plans import BillingModels

from helpers import raw_tables

D = dt.date


def sub(sid, status="active", start="2026-01-01", end=None, plan="starter", price="29", cid="C1"):
    return dict(subscription_id=sid, customer_id=cid, plan_name=plan, monthly_price=price,
                start_date=start, end_date=end, status=status)


def inv(iid, sid, date="2026-06-01", amount="29.00", currency="EUR", status="paid"):
    return dict(invoice_id=iid, subscription_id=sid, invoice_date=date, amount=amount, currency=currency, status=status)


def test_subscription_state_scenarios(spark):
    subs = [
        sub("S1", "active", "2026-01-01"),
        sub("S2", "active", "2026-08-01"),
        sub("S3", "cancelled", "2026-01-01", "2026-09-01"),
        sub("S4", "cancelled", "2026-01-01", "2026-06-01"),
        sub("S5", "cancelled", "2026-03-01", "2026-02-01"),
        sub("S6", "active", "2026-01-01", plan="legacy"),
        sub("S7", "paused", "2026-09-01"),
        sub("S8", "cancelled", "2026-09-01", "2026-10-01"),
        sub("S9", "cancelled", "2026-07-28", "2026-07-28"),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs))
    got = {r.subscription_id: (r.end_date, r.subscription_state) for r in m.stg_subscriptions.collect()}
    assert got == {
        "S1": (None, "active"),
        "S2": (None, "pending"),
        "S3": (D(2026, 9, 1), "pending_cancellation"),
        "S4": (D(2026, 6, 1), "cancelled"),
        "S5": (None, "cancelled"),
        "S7": (None, "pending"),
        "S8": (D(2026, 10, 1), "cancelled"),
        "S9": (D(2026, 7, 28), "cancelled"),
    }


def test_first_matching_reason_wins_and_nulls(spark):
    subs = [
        sub("A", plan=None, price="-1", start=None, status="trial"),
        sub("B", price=None),
        sub("C", price="0.004"),
        sub("D", start="   "),
        sub("E", status=None),
        sub("F", plan=" Growth ", status="ACTIVE "),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs))
    reasons = {r.subscription_id: r.reject_reason for r in m.base_subscriptions.collect()}
    assert reasons == {
        "A": "unknown_plan",
        "B": "non_positive_price",
        "C": "non_positive_price",
        "D": "missing_start_date",
        "E": "unknown_status",
        "F": None,
    }


def test_invoice_reasons_currency_and_rounding(spark):
    subs = [sub("S1"), sub("S2", plan="legacy")]
    invs = [
        inv("I1", "S1", currency="SEK", amount="15.00"),
        inv("I2", "S1", currency="SEK", amount="-15.00", status="failed"),
        inv("I3", "S1", amount="0.004"),
        inv("I4", "S1", date=""),
        inv("I5", "S1", amount=None),
        inv("I6", "S1", currency="usd"),
        inv("I7", "S1", status="void"),
        inv("I8", "SX"),
        inv("I9", "S2"),
        inv("I10", " S1", status=" PAID ", amount=" 1135.005 "),
        inv("I11", None),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invs))
    rows = {r.invoice_id: r for r in m.base_invoices.collect()}
    assert rows["I1"].amount_eur == Decimal("1.31") and rows["I1"].reject_reason is None
    assert rows["I2"].amount_eur == Decimal("-1.31") and rows["I2"].reject_reason == "non_positive_amount"
    assert rows["I3"].reject_reason == "non_positive_amount"
    assert rows["I4"].reject_reason == "missing_invoice_date"
    assert rows["I5"].reject_reason == "missing_amount"
    assert rows["I6"].reject_reason == "unsupported_currency" and rows["I6"].fx_rate_to_eur is None
    assert rows["I7"].reject_reason == "unknown_status"
    assert rows["I8"].reject_reason == "unknown_subscription"
    assert rows["I9"].reject_reason == "rejected_subscription"
    assert rows["I10"].reject_reason is None and rows["I10"].amount == Decimal("1135.01")
    assert rows["I11"].reject_reason == "unknown_subscription"


def test_dedup_before_trim_keeps_case_variants(spark):
    subs = [sub("S1"), sub("S1"), sub("s1"), sub("S1 ")]
    m = BillingModels(raw_tables(spark, subscriptions=subs))
    ids = sorted(r.subscription_id for r in m.base_subscriptions.collect())
    assert ids == ["S1", "S1", "s1"]


@pytest.mark.parametrize("bad", ["2020", "abc", "2020-02-30", "2020-1-05"])
def test_malformed_date_fails(spark, bad):
    m = BillingModels(raw_tables(spark, subscriptions=[sub("S1", start=bad)]))
    with pytest.raises((PySparkException, CapturedException, Exception)):
        m.base_subscriptions.collect()


def test_malformed_amount_fails(spark):
    m = BillingModels(raw_tables(spark, subscriptions=[sub("S1")], invoices=[inv("I1", "S1", amount="12,50")]))
    with pytest.raises(Exception):
        m.base_invoices.collect()


def test_customer_masks(spark):
    customers = [
        dict(customer_id="C1", customer_name="Åsa ", email="a@b.se", country=" se", created_at="2026-01-01"),
        dict(customer_id="C2", customer_name="Bo", email="a b@c.se", country="", created_at="2026-08-01"),
        dict(customer_id="C3", customer_name="Ce", email="x@y.z\n", country=None, created_at="2026-03-01"),
        dict(customer_id="C4", customer_name="Di", email="x@@y.z", country="DE", created_at="2026-02-01"),
        dict(customer_id="C5", customer_name="Ed", email="nodot@host", country="DE", created_at="   "),
    ]
    subs = [sub("S1", cid="C3", start="2026-02-01", plan="legacy")]
    m = BillingModels(raw_tables(spark, customers=customers, subscriptions=subs))
    got = {r.customer_id: r for r in m.stg_customers.collect()}
    assert got["C1"].email == "a@b.se" and got["C1"].country == "SE" and got["C1"].customer_name == "Åsa"
    assert got["C1"].created_at == D(2026, 1, 1)
    assert got["C2"].email is None and got["C2"].email_raw == "a b@c.se" and got["C2"].country is None
    assert got["C2"].created_at is None and got["C2"].created_at_raw == "2026-08-01"
    # The first start counts even though that subscription is rejected.
    assert got["C3"].email is None and got["C3"].created_at is None
    assert got["C4"].email is None
    assert got["C5"].email is None and got["C5"].created_at_raw is None
