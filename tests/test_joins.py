"""Salted joins return exactly the plain join, with hot keys split over buckets."""

import pytest

from billwise.operators.joins import salted_join
from billwise.plans import BillingModels
from billwise.sources.raw import read_raw_tables
from billwise.testing import diff_rows

from conftest import data_root


@pytest.fixture
def sides(spark):
    # One key holds most rows of the big side; NULL keys, unmatched keys and repeats on both sides.
    big = [("H", i) for i in range(300)] + [("a", 1), ("a", 2), ("b", 3), (None, 4), ("zz", 5)]
    small = [("H", "h1"), ("H", "h2"), ("a", "a1"), ("b", "b1"), ("b", "b2"), (None, "n1")]
    return (
        spark.createDataFrame(big, "k string, v int"),
        spark.createDataFrame(small, "sk string, w string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(spark, sides, how):
    big, small = sides
    plain = big.join(small, big["k"] == small["sk"], how)
    salted = salted_join(big, small, "k", "sk", how, ["H", "a"], 8)
    assert not diff_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])


def test_invoices_with_forced_hot_ids_match(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.001"))
    plain = BillingModels(raw)
    plain.__dict__["hot_subscription_ids"] = []
    forced = BillingModels(raw)
    forced.__dict__["hot_subscription_ids"] = ["S0000000001", "S0000000002", "S0000000003"]
    for name in ("base_invoices", "int_paid_invoices"):
        a = [tuple(r) for r in forced.model(name).collect()]
        b = [tuple(r) for r in plain.model(name).collect()]
        assert not diff_rows(a, b), name


def test_raw_checks_with_forced_hot_ids_match(spark):
    from billwise.config import DEFAULT_CONFIG
    from billwise.plans import source_checks

    raw = read_raw_tables(spark, str(data_root() / "odd"))
    hot = ["S0000000001", "S0000000002"]
    for plain, salted in [
        (
            source_checks.source_relationship_checks(raw),
            source_checks.source_relationship_checks(raw, hot, 8),
        ),
        (
            source_checks.no_invoice_after_cancellation(raw["raw_invoices"], raw["raw_subscriptions"], DEFAULT_CONFIG),
            source_checks.no_invoice_after_cancellation(
                raw["raw_invoices"], raw["raw_subscriptions"], DEFAULT_CONFIG, hot
            ),
        ),
    ]:
        assert not diff_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])
