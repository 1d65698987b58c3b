"""Revenue earned in each month, apart from revenue billed ahead.

A paid invoice pays for one month from its date. The share of days that fall in
the next month is deferred there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.functions.money import MONEY_TYPE
from billwise.operators.cleaning import classify_rows
from billwise.plans.marts import paid_by_cutoff, usable_versions
from billwise.plans.staging import invoice_value_rules, typed_invoices


def earned_at_once(amount: Column, day: Column) -> Column:
    """The part of ``amount`` for the days up to the end of the month of ``day``, rounded half up to cents.

    The amount pays from ``day`` up to the same day of the next month, or that
    month's last day if it is shorter. Whole cents and days keep halves exact.
    """
    days = F.date_diff(F.add_months(day, 1), day)
    at_once = F.date_diff(F.last_day(day), day) + 1
    doubled = (amount * 200).cast("decimal(28,0)") * at_once + days
    cents = F.floor(doubled / (days * 2))
    return (cents / 100).cast(MONEY_TYPE)


def deferred_revenue_monthly(
    raw_inv: DataFrame, base_subs: DataFrame, stg_subs: DataFrame, mrr: DataFrame, cfg: BillingConfig
) -> DataFrame:
    """Billed, earned and deferred revenue for every month and plan of the MRR mart ``mrr``.

    What is deferred at a month's end is what was deferred before it, plus what
    was billed, less what was earned.
    """
    sound = classify_rows(typed_invoices(raw_inv, cfg), invoice_value_rules(cfg)).where("reject_reason is null")
    paid = paid_by_cutoff(sound, cfg).withColumn("_now", earned_at_once(F.col("amount_eur"), F.col("invoice_date")))
    per_sub = paid.groupBy("subscription_id", F.trunc("invoice_date", "month").alias("billed_month")).agg(
        F.sum("_now").alias("_now"), F.sum(F.col("amount_eur") - F.col("_now")).alias("_later")
    )
    # An invoice counts once for each pair of usable rows of its subscription, as in the MRR mart.
    counted = per_sub.join(usable_versions(base_subs).where("_usable > 0"), "subscription_id")
    billed = (
        counted.join(stg_subs.select("subscription_id", "plan_name"), "subscription_id")
        .groupBy("billed_month", "plan_name")
        .agg(*[F.sum((F.col(c) * F.col("_usable")).cast("decimal(28,2)")).alias(c) for c in ("_now", "_later")])
    )
    nothing = F.lit(0).cast(MONEY_TYPE)
    # Each month's deferred part is earned a month later.
    parts = billed.select(
        "plan_name",
        F.inline(
            F.array(
                F.struct(F.col("billed_month").alias("_month"), F.col("_now").alias("_earned"), F.col("_later").alias("_deferred")),
                F.struct(F.add_months("billed_month", 1).alias("_month"), F.col("_later").alias("_earned"), nothing.alias("_deferred")),
            )
        ),
    )
    sums = parts.groupBy(F.col("_month").alias("revenue_month"), "plan_name").agg(
        F.sum("_earned").alias("_earned"), F.sum("_deferred").alias("_deferred")
    )
    return mrr.join(sums, ["revenue_month", "plan_name"], "left").select(
        "revenue_month",
        "plan_name",
        F.col("mrr_eur").alias("billed_eur"),
        F.coalesce("_earned", nothing).cast(MONEY_TYPE).alias("earned_eur"),
        F.coalesce("_deferred", nothing).cast(MONEY_TYPE).alias("deferred_eur"),
    )
