"""Cleaning operators on hand-built text."""

import datetime as dt
from decimal import Decimal

import pytest

from billwise.operators.checks import check_unique_combination
from billwise.operators.cleaning import clean_email, mask_invalid, normalize_text, strict_cast


def test_text_is_trimmed_and_folded(spark):
    df = spark.createDataFrame([(" Ab ", " Ab ", " ab\t", "  "), (None, "", None, None)], "a string, b string, c string, d string")
    got = normalize_text(df, {"a": "trim", "b": "lower", "c": "upper", "d": "trim_blank_null"}).collect()
    assert [tuple(r) for r in got] == [("Ab", "ab", "AB\t", None), (None, "", None, None)]
    with pytest.raises(ValueError):
        normalize_text(df, {"a": "title"})


def test_typing_is_strict(spark):
    df = spark.createDataFrame([(" 2026-02-28", "1.005"), ("", None)], "day string, amount string")
    types = {"day": "date", "amount": "decimal(6,2)"}
    assert [tuple(r) for r in strict_cast(df, types).collect()] == [(dt.date(2026, 2, 28), Decimal("1.01")), (None, None)]
    bad = spark.createDataFrame([("2026-02-30", "1,5")], df.schema)
    for name, typ in types.items():
        with pytest.raises(Exception, match=f"sales.{name}"):
            strict_cast(bad, {name: typ}, table="sales").collect()
    with pytest.raises(ValueError):
        strict_cast(df, {"day": "int"})


def test_usual_dates_are_cast_not_matched_to_a_pattern(spark):
    df = spark.createDataFrame([("2024-02-29",), ("0001-01-01",), ("9999-12-31",)], "day string")
    typed = strict_cast(df, {"day": "date"})
    assert "gettimestamp" not in typed._jdf.queryExecution().optimizedPlan().toString()
    assert [r.day for r in typed.collect()] == [dt.date(2024, 2, 29), dt.date(1, 1, 1), dt.date(9999, 12, 31)]


def test_invalid_values_are_masked_and_kept_aside(spark):
    df = spark.createDataFrame([(" a@b.de",), ("a@@b.de",), (" ",), (None,)], "email string")
    assert [(r.email, r.email_raw) for r in clean_email(df).collect()] == [("a@b.de", "a@b.de"), (None, "a@@b.de"), (None, None), (None, None)]
    masked = mask_invalid(df, "email", df.email.contains("@@"), raw_col="before").collect()
    assert [(r.email, r.before) for r in masked] == [(None, " a@b.de"), ("a@@b.de", "a@@b.de"), (None, " "), (None, None)]


def test_repeated_combinations(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1), ("b", 1)], "k string, v int")
    assert [tuple(r) for r in check_unique_combination(df, ["k", "v"]).collect()] == [("a", None, 2)]
