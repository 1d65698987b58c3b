"""Published marts, the report document and final newlines in amounts, on hand-built rows."""

import json

import pytest
from billwise.plans import BillingModels, reports

from helpers import raw_tables

CUSTOMERS = [dict(customer_id=f"C{i}", customer_name="x", email="a@b.c", country=f"L{i}", created_at="2024-01-01") for i in range(300)]
SUBSCRIPTIONS = [
    dict(subscription_id=f"S{i}", customer_id=f"C{i}", plan_name="starter", monthly_price="29", start_date="2024-01-05", status="active")
    for i in range(300)
]


def invoice(i, amount="29", **more):
    return dict(invoice_id=f"I{i}", subscription_id=f"S{i}", invoice_date="2024-01-05", amount=amount, currency="EUR", status="paid") | more


def test_report_lists_every_country_and_quarantined_row(spark):
    invoices = [invoice(i) for i in range(300)] + [invoice(i, "-1") for i in range(150)]
    m = BillingModels(raw_tables(spark, CUSTOMERS, SUBSCRIPTIONS, invoices))
    sections = {}
    for r in reports.report_payload(m).collect():
        sections.setdefault(r.section, []).append(json.loads(r.item))
    assert len(sections["revenue by country"]) == 300
    assert len(sections["quarantined rows"]) == 150
    assert {r["reason"] for r in sections["quarantined rows"]} == {"non_positive_amount"}
    january = sections["monthly revenue by plan"][0]
    assert (january["revenue_month"], january["mrr_eur"], january["paid_invoices"]) == ("2024-01-01", 8700.0, 300)


@pytest.mark.parametrize("bad", ["12.50\n", "12,50", "1e3"])
def test_amount_with_a_final_newline_is_refused(spark, bad):
    m = BillingModels(raw_tables(spark, CUSTOMERS[:1], SUBSCRIPTIONS[:1], [invoice(0, bad)]))
    with pytest.raises(Exception, match="malformed amount"):
        m.base_invoices.collect()
