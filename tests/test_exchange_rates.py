"""Revenue at dated exchange rates, on hand-built rows with ties, gaps and repeats."""

import datetime as dt
from decimal import Decimal

import pytest

from billwise.config import DEFAULT_CONFIG as CFG
from billwise.plans import BillingModels, exchange_rates

from helpers import raw_tables
from test_staging_rules import inv, sub

D = Decimal


def rates_frame(spark, rows):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    data = [(c, day, rate, at + dt.timedelta(days=later), row) for c, day, rate, later, row in rows]
    return spark.createDataFrame(data, "currency string, valid_from string, rate_to_eur string, _loaded_at timestamp, _row_id string")


RATES = [
    ("SEK", "2026-01-05", "0.10", 0, "a"),
    (" sek", "2026-01-07 ", "0.09", 0, "b"),
    ("SEK", "2026-01-07", "0.08", 1, "a"),
    ("SEK", "2026-01-07", "0.07", 1, "c"),
    ("SEK", "2026-01-08", "0", 5, "d"),
    ("SEK", "2026-01-09", "", 5, "e"),
    ("USD", "2026-01-06", "0.905", 0, "f"),
    ("USD", "2026-12-01", "0.5", 0, "g"),
    (None, "2026-01-01", "1", 0, "h"),
]


def test_each_day_has_the_latest_rate_before_it(spark):
    got = {(r.currency, r.day): r.dated_rate for r in exchange_rates.daily_rates(rates_frame(spark, RATES), CFG).collect()}
    day = lambda n: dt.date(2026, 1, n)
    assert [got.get(("SEK", day(n))) for n in range(4, 11)] == [None, D("0.10"), D("0.10"), *[D("0.07")] * 4]
    assert got["USD", CFG.cutoff] == D("0.905") and got["SEK", CFG.cutoff] == D("0.07")
    assert max(d for _, d in got) == CFG.cutoff


def test_malformed_rates_fail(spark):
    with pytest.raises(Exception, match="malformed"):
        exchange_rates.daily_rates(rates_frame(spark, [("SEK", "2026-01-05", "0,1", 0, "a")]), CFG).collect()


def test_revenue_per_month_and_currency(spark):
    subs = [sub("S1"), sub("S2"), sub("S2", "paused"), sub("S3", plan="gold")]
    money = [
        ("S1", "EUR", "2026-01-06", "10.00"),
        ("S1", " sek ", "2026-01-06", "100.05"),  # 10.005 rounds up
        ("S1", "SEK", "2026-01-20", "100"),
        ("S1", "SEK", "2026-01-04", "100"),  # no rate yet
        ("S2", "USD", "2026-01-06", "10"),  # two usable rows: counted four times
        ("S1", "NOK", "2026-01-06", "10"),
        ("S3", "EUR", "2026-01-06", "10"),
        ("S1", "USD", "2026-09-01", "10"),  # after the cutoff
    ]
    invoices = [dict(inv(f"I{k}", s, date=day, amount=amount), currency=c) for k, (s, c, day, amount) in enumerate(money)]
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invoices))
    rates = exchange_rates.daily_rates(rates_frame(spark, RATES), CFG)
    got = {r.currency: tuple(r)[2:] for r in exchange_rates.revenue_at_dated_rates(m.raw_invoices, m.base_subscriptions, rates, CFG).collect()}
    assert got == {
        "EUR": (1, D("10.00"), D("10.00"), D("10.00"), D("0.00")),
        "SEK": (2, D("200.05"), D("17.01"), D("17.40"), D("-0.39")),
        "USD": (4, D("40.00"), D("36.20"), None, None),
    }
    # Where all currencies have fixed rates, the rows are those of the revenue base.
    assert m.int_paid_invoices.where("invoice_date = '2026-01-06'").count() == 2
