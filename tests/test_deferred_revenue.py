"""Earned and deferred revenue against a plain loop over days."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG as CFG
from billwise.plans import BillingModels
from billwise.plans.deferred_revenue import deferred_revenue_monthly, earned_at_once

from helpers import raw_tables
from test_staging_rules import inv, sub

CENT = Decimal("0.01")


def next_month(day):
    year, month = (day.year + day.month // 12, day.month % 12 + 1)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def by_days(amount, day):
    days = [day + dt.timedelta(n) for n in range((next_month(day) - day).days)]
    return (amount * sum(d.month == day.month for d in days) / len(days)).quantize(CENT, ROUND_HALF_UP)


def test_parts_of_every_day(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(n) for n in range(460)]
    amounts = [Decimal(a) for a in ("0.01", "0.15", "29.00", "99.99", "9999999999999.99")]
    rows = spark.createDataFrame([(a, d) for a in amounts for d in days], "amount decimal(18,2), day date")
    for r in rows.withColumn("got", earned_at_once(F.col("amount"), F.col("day"))).collect():
        assert r.got == by_days(r.amount, r.day), r


def test_months_carry_over(spark):
    subs = [sub("S1", start="2026-01-01"), sub("S2", plan="growth"), sub("S2", "paused", plan="growth"), sub("S3", plan="gold")]
    invs = [
        inv("I1", "S1", date="2026-01-31", amount="28"),
        inv("I1", "S1", date="2026-01-31", amount="28"),
        inv("I2", "S1", date="2026-07-28", amount="31"),
        inv("I3", "S2", date="2026-06-16", amount="10.01"),
        inv("I4", "S3"),
        inv("I5", "S1", date="2026-07-29"),
        inv("I6", "S1", date="2026-05-05", status="open"),
    ]
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invs))
    got = deferred_revenue_monthly(m.raw_invoices, m.base_subscriptions, m.stg_subscriptions, m.fct_mrr_monthly_by_plan, CFG).collect()
    earned, billed = defaultdict(Decimal), defaultdict(Decimal)
    for r in m.int_paid_invoices.collect():
        now = by_days(r.amount_eur, r.invoice_date)
        billed[r.invoice_month, r.plan_name] += r.amount_eur
        earned[r.invoice_month, r.plan_name] += now
        earned[next_month(r.invoice_month), r.plan_name] += r.amount_eur - now
    assert len(got) == 14
    deferred = defaultdict(Decimal)
    for r in sorted(got):
        key = r.revenue_month, r.plan_name
        deferred[r.plan_name] += billed[key] - earned[key]
        assert (r.billed_eur, r.earned_eur, r.deferred_eur) == (billed[key], earned[key], deferred[r.plan_name])
    first = min(r for r in got if r.plan_name == "starter")
    assert (first.earned_eur, first.deferred_eur) == (Decimal("2.00"), Decimal("54.00"))
