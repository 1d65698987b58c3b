"""Each check passes on good rows and reports deliberately damaged rows."""

import pytest
from pyspark.sql import functions as F

from billwise.operators import checks as C
from billwise.plans import BillingModels, audits, suite

from helpers import raw_tables
from test_staging_rules import inv, sub


def good_tables(spark):
    customers = [dict(customer_id="C1", customer_name="Ann", email="ann@example.com", country="DE", created_at="2020-01-01")]
    subs = [sub("S1", cid="C1", start="2026-01-01")]
    invs = [inv("I1", "S1", date="2026-01-01"), inv("I2", "S1", date="2026-02-01")]
    return raw_tables(spark, customers, subs, invs)


def test_generic_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, -1), ("b", None)], "k string, v int")
    assert C.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in C.check_unique(df, "k").collect()] == [("a", 2)]
    assert C.check_accepted_values(df, "k", ["a"]).collect()[0]["value"] == "b"
    assert C.check_accepted_range(df, "v", min_value=0).count() == 1
    assert C.check_expression(df, F.col("v") > 0).count() == 1
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in C.check_relationship(df, "k", parent, "k").collect()] == ["b"]
    left = spark.createDataFrame([("x",), ("x",), (None,)], "id string")
    right = spark.createDataFrame([("x",), ("y",)], "id string")
    diff = sorted(((r.problem, r.id) for r in C.multiset_difference(left, right, "id").collect()), key=str)
    assert diff == sorted([("extra", "y"), ("missing", None), ("missing", "x")], key=str)


def test_error_suite_clean_on_good_rows(spark):
    m = BillingModels(good_tables(spark))
    rows = suite.run_checks(spark, m).collect()
    assert len(rows) == 101
    assert sum(r.severity == "warn" for r in rows) == 28
    errors = [r.check_name for r in rows if r.status == "error"]
    assert errors == []


def test_damaged_rows_fail_error_checks(spark):
    raw = good_tables(spark)
    # Made-up damage for the test: a conflicting second version of S1 and an empty invoice table.
    damaged = dict(raw)
    damaged["raw_subscriptions"] = raw["raw_subscriptions"].unionByName(
        raw_tables(spark, subscriptions=[sub("S1", cid="C1", start="2026-01-01", status="cancelled", end="2026-03-01")])[
            "raw_subscriptions"
        ]
    )
    m = BillingModels(damaged)
    assert audits.paid_revenue_conserved(m).count() == 1
    assert audits.invoice_month_uniqueness(m).count() == 2
    empty = dict(raw)
    empty["raw_invoices"] = raw["raw_invoices"].limit(0)
    assert [r.source_table for r in audits.sources_not_empty(spark, empty).collect()] == ["raw_invoices"]
    names = {r.check_name: r.status for r in suite.run_checks(spark, m).collect()}
    assert names["stg_subscriptions.subscription_id.unique"] == "error"
    assert names["paid_revenue_conserved"] == "error"


def test_invoice_after_trusted_end_is_reported(spark):
    subs = [sub("S1", status="cancelled", start="2026-01-01", end="2026-02-01")]
    invs = [inv("I1", "S1", date="2026-03-01")]
    m = BillingModels(raw_tables(spark, subscriptions=subs, invoices=invs))
    assert [r.invoice_id for r in audits.no_invoice_after_trusted_cancellation(m).collect()] == ["I1"]


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 7)], "k string, n bigint")
    out = C.repeat_rows(df, "n", chunk=2)
    assert sorted(r.k for r in out.collect()) == ["a"] * 5 + ["b"] + ["c"] * 7


def test_positive_check_reads_sign_from_text(spark):
    from billwise.plans import source_checks

    subs = [
        sub("P1", price="0.004"),
        sub("P2", price="-0.00"),
        sub("P3", price="0"),
        sub("P4", price=" +5 "),
        sub("P5", price="00.10"),
        sub("P6", price=None),
        sub("P7", price="  "),
        sub("P8", price="-29.00"),
    ]
    raw = raw_tables(spark, subscriptions=subs)
    bad = sorted(r.value for r in source_checks.source_positive_checks(raw).collect())
    assert bad == ["-0.00", "-29.00", "0"]
    broken = raw_tables(spark, subscriptions=[sub("X", price="12,50")])
    with pytest.raises(Exception):
        source_checks.source_positive_checks(broken).collect()
