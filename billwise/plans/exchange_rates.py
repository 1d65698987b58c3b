"""Paid revenue at the exchange rate of each invoice's own date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE, RATE_TYPE, to_cents
from billwise.functions.parse import strict_date, strict_decimal
from billwise.functions.text import blank_to_null, upper_trim
from billwise.operators.cleaning import classify_rows
from billwise.plans.marts import paid_by_cutoff, usable_versions
from billwise.plans.staging import invoice_value_rules, typed_invoices


def daily_rates(raw_rates: DataFrame, cfg: BillingConfig) -> DataFrame:
    """The rate of each currency on every day up to the cutoff: ``currency``, ``day`` and ``dated_rate``.

    A rate holds from its first day until the currency's next one. Of several
    for a day, the one loaded last counts, then the one with the highest row
    id. Incomplete rates and those of 0 or less are ignored, malformed ones
    fail the job.

    One row per currency and day lets invoices find their rate by equality.
    """
    typed = raw_rates.select(
        F.nullif(upper_trim("currency"), F.lit("")).alias("currency"),
        strict_date("valid_from", "raw_fx_rates.valid_from", cfg.date_format).alias("day"),
        strict_decimal(blank_to_null("rate_to_eur"), 18, "raw_fx_rates.rate_to_eur", 8).alias("rate"),
        F.struct("_loaded_at", "_row_id").alias("loaded"),
    )
    counted = typed.where("currency is not null and day is not null and rate > 0")
    stated = counted.groupBy("currency", "day").agg(F.max_by("rate", "loaded").alias("dated_rate"))
    last = F.coalesce(F.date_sub(F.lead("day").over(W.partitionBy("currency").orderBy("day")), 1), F.lit(cfg.cutoff))
    until = stated.withColumn("last", F.least(last, F.lit(cfg.cutoff))).where("day <= last")
    return until.select("currency", F.explode(F.sequence("day", "last")).alias("day"), F.col("dated_rate").cast(RATE_TYPE).alias("dated_rate"))


def revenue_at_dated_rates(raw_inv: DataFrame, base_subs: DataFrame, rates: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Paid revenue per invoice month and currency, at dated and at fixed rates.

    Counts the paid invoices of the revenue base, and also those in currencies
    that only ``rates`` knows. EUR is always 1. Where a currency has no fixed
    rate, the fixed amount and the difference are NULL.
    """
    values = typed_invoices(raw_inv, cfg)
    dated = values.join(
        rates.withColumnRenamed("currency", "_currency"),
        (F.col("currency") == F.col("_currency")) & (F.col("invoice_date") == F.col("day")) & (F.col("currency") != "EUR"),
        "left",
    )
    # A rate on the invoice's date makes its currency a supported one.
    dated = dated.withColumns(
        {
            "fixed_eur": F.col("amount_eur"),
            "fx_rate_to_eur": F.when(F.col("currency") == "EUR", F.lit(1).cast(RATE_TYPE)).otherwise(F.col("dated_rate")),
        }
    )
    sound = classify_rows(dated, invoice_value_rules(cfg)).where("reject_reason is null")
    per_sub = (
        paid_by_cutoff(sound, cfg)
        .groupBy("subscription_id", F.trunc("invoice_date", "month").alias("invoice_month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount"),
            F.sum(to_cents(F.col("amount"), F.col("fx_rate_to_eur"))).alias("dated_eur"),
            F.sum("fixed_eur").alias("fixed_eur"),
        )
    )
    # The revenue base has an invoice once for each pair of usable rows of its subscription.
    times = F.col("_usable") * F.col("_usable")
    fixed, at_date = F.col("fixed_eur").cast(MONEY_TYPE), F.col("dated_eur").cast(MONEY_TYPE)
    return (
        per_sub.join(usable_versions(base_subs).where("_usable > 0"), "subscription_id")
        .groupBy("invoice_month", "currency")
        .agg(
            F.sum(F.col("n") * times).alias("paid_invoices"),
            *[F.sum((F.col(c) * times).cast("decimal(28,2)")).alias(c) for c in ("amount", "dated_eur", "fixed_eur")],
        )
        .select(
            "invoice_month",
            "currency",
            "paid_invoices",
            F.col("amount").cast(MONEY_TYPE).alias("amount"),
            at_date.alias("dated_eur"),
            fixed.alias("fixed_eur"),
            (at_date - fixed).cast(MONEY_TYPE).alias("fx_effect_eur"),
        )
    )
