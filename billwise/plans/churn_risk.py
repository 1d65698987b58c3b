"""How likely each running subscription is to be cancelled within 90 days.

Past days, 90 days apart, show how often subscriptions of which age, plan and
payment record were cancelled soon after. A logistic regression learns from
them, across the cluster, and scores the subscriptions of the day in question.
Only what had happened by that day is used: end dates after it are not looked
at, nor are invoices dated or loaded later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.config import BillingConfig
from billwise.plans.staging import typed_invoices
from billwise.session import work_root
from billwise.sources.files import new_run_id
from billwise.sources.sinks import replace_load

HORIZON = 90  # days
# Past days to learn from: two years of outcomes.
PAST_DAYS = 8


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(replace_load(df, f"{work_root(spark)}/models", name, new_run_id()))


def _payment_record(raw_inv: DataFrame, day: dt.date, cfg: BillingConfig) -> DataFrame:
    """Invoices of each subscription in each stretch of 90 days up to ``day``, and how many of them failed.

    ``back`` counts the stretches from ``day`` backwards, from 0.
    """
    known = (F.col("invoice_date") <= F.lit(day)) & (
        F.to_date(F.to_utc_timestamp("_loaded_at", F.current_timezone())) <= F.lit(day)
    )
    back = F.floor(F.datediff(F.lit(day), "invoice_date") / HORIZON).cast("int")
    return (
        typed_invoices(raw_inv, cfg, ["_loaded_at"])
        .where(known)
        .groupBy("subscription_id", back.alias("back"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(F.col("status") == "failed").alias("failed"))
    )


def _features(rows: DataFrame, record: DataFrame, cfg: BillingConfig) -> DataFrame:
    """``rows`` with a vector of what was known ``back`` stretches before the day in question."""
    age = F.datediff("as_of", "start_date")
    invoices = F.coalesce("invoices", F.lit(0))
    facts = {
        "age": F.least(age, F.lit(1460)) / 365,
        "log_age": F.log(F.greatest(age, F.lit(0)) + 30.0),
        "failed_share": F.coalesce("failed", F.lit(0)) / F.greatest(invoices, F.lit(1)),
        "unbilled": ((invoices == 0) & (age > 31)).cast("double"),
        **{f"is_{plan}": (F.col("plan_name") == plan).cast("double") for plan in cfg.plans[1:]},
    }
    joined = rows.join(record, ["subscription_id", "back"], "left").withColumns(facts)
    return VectorAssembler(inputCols=list(facts), outputCol="features").transform(joined)


def churn_risk_on(stg_subs: DataFrame, raw_inv: DataFrame, day: dt.date, cfg: BillingConfig) -> DataFrame:
    """One row for each usable subscription row in force on ``day``.

    ``churn_probability`` is the estimated chance of a cancellation within 90
    days. ``churned`` tells whether it came, NULL while these days aren't over.
    """
    record = _stored(_payment_record(raw_inv, day, cfg), "payment_record")
    cancelled = F.col("status") == "cancelled"
    # Seen from the day, a later cancellation has not happened.
    ended = F.when(cancelled & (F.col("end_date") <= F.lit(day)), F.col("end_date"))
    as_of = F.date_sub(F.lit(day), F.col("back") * HORIZON)
    past = (
        stg_subs.select("subscription_id", "plan_name", "start_date", ended.alias("ended"), F.explode(F.sequence(F.lit(1), F.lit(PAST_DAYS))).alias("back"))
        .withColumn("as_of", as_of)
        .where("start_date <= as_of and (ended is null or ended > as_of)")
        .withColumn("label", F.coalesce(F.datediff("ended", "as_of") <= HORIZON, F.lit(False)).cast("double"))
    )
    examples = _features(past, record, cfg).select("features", "label", F.lit(1.0).alias("weight"))
    # Half an example of either outcome, so that a table without cancellations has a model too.
    new = stg_subs.sparkSession.createDataFrame(
        [(None, cfg.plans[0], day, 0, day, y) for y in (0.0, 1.0)],
        "subscription_id string, plan_name string, start_date date, back int, as_of date, label double",
    )
    examples = examples.union(_features(new, record.limit(0), cfg).select("features", "label", F.lit(0.5)))
    # Fitting reads the examples again and again.
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(_stored(examples, "churn_examples"))

    now = stg_subs.where((F.col("start_date") <= F.lit(day)) & (~cancelled | (F.col("end_date") > F.lit(day))))
    now = now.select("subscription_id", "plan_name", "start_date", "status", "end_date", F.lit(0).alias("back"), F.lit(day).alias("as_of"))
    over = day + dt.timedelta(days=HORIZON) <= cfg.cutoff
    happened = cancelled & (F.col("end_date") <= F.date_add(F.lit(day), HORIZON))
    return model.transform(_features(now, record, cfg)).select(
        F.lit(day).alias("score_date"),
        "subscription_id",
        F.get(vector_to_array("probability"), F.lit(1)).alias("churn_probability"),
        (happened if over else F.lit(None).cast("boolean")).alias("churned"),
    )


def churn_risk(stg_subs: DataFrame, raw_inv: DataFrame, cfg: BillingConfig) -> DataFrame:
    """Scores at the cutoff, and 90 days before it, where they can be held against what happened."""
    earlier = cfg.cutoff - dt.timedelta(days=HORIZON)
    return churn_risk_on(stg_subs, raw_inv, earlier, cfg).union(churn_risk_on(stg_subs, raw_inv, cfg.cutoff, cfg))
