"""Churn risk: what it may know, whom it scores, and whether it tells the two groups apart."""

import datetime as dt
import random

from billwise.config import DEFAULT_CONFIG as CFG
from billwise.plans import BillingModels
from billwise.plans.churn_risk import churn_risk_on

from helpers import raw_tables
from test_staging_rules import inv, sub

DAY = dt.date(2026, 4, 29)


def scores(spark, subs, invs=()):
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invs))
    return sorted((r.subscription_id, r.churned, r.churn_probability) for r in churn_risk_on(m.stg_subscriptions, m.raw_invoices, DAY, CFG).collect())


def made_up_subscriptions(n=600):
    """Young subscriptions end often, old ones hardly ever."""
    rng = random.Random(6)
    out = []
    for k in range(n):
        start = DAY - dt.timedelta(days=rng.randint(1, 1500))
        end = start + dt.timedelta(days=rng.randint(20, 200)) if rng.random() < 0.4 else None
        out.append(sub(f"S{k:04}", "cancelled" if end else "active", str(start), end and str(end)))
    return out


def test_the_future_changes_no_score(spark):
    subs = made_up_subscriptions()
    invs = [inv("I1", "S0001", date="2026-04-01", status="failed")]
    before = scores(spark, subs, invs)
    later = [dict(s) for s in subs]
    for s in later:
        # Nobody leaves after the day, whatever was exported.
        if s["end_date"] and s["end_date"] > str(DAY):
            s.update(status="active", end_date=None)
    after = scores(spark, later, [*invs, inv("I2", "S0002", date="2026-04-30", status="failed")])
    assert [(sid, round(p, 9)) for sid, _, p in before] == [(sid, round(p, 9)) for sid, _, p in after]
    assert any(churned for _, churned, _ in before) and not any(churned for _, churned, _ in after)


def test_young_subscriptions_are_at_higher_risk(spark):
    found = scores(spark, made_up_subscriptions())
    left, stayed = ([p for _, churned, p in found if churned is c] for c in (True, False))
    assert sum(left) / len(left) > 2 * sum(stayed) / len(stayed)
    assert all(0 <= p <= 1 for _, _, p in found)


def test_who_is_scored(spark):
    subs = [
        sub("A", start=str(DAY)),
        sub("B", start="2026-04-30"),
        sub("C", "cancelled", end=str(DAY)),
        sub("D", "cancelled", end="2026-04-30"),
        sub("E", "cancelled", end="2026-07-28"),
        sub("F", "cancelled", end="2026-07-29"),
        sub("G", "cancelled", end=None),
        sub("H", "paused"),
        sub("H", "active"),
    ]
    assert [(sid, churned) for sid, churned, _ in scores(spark, subs)] == [
        ("A", False), ("D", True), ("E", True), ("F", False), ("H", False), ("H", False)
    ]
    assert scores(spark, []) == []
