"""The repeatable billing refresh and the end-to-end bootstrap.

A refresh snapshots the raw tables, builds every model, runs the whole check
suite and publishes the three marts only when no error-level check fails:

1. The raw tables are copied, unchanged, into a new run of the raw snapshot,
   and everything after reads that copy, so the run sees one consistent input.
2. Every typed raw value is scanned; a malformed date or amount fails the run
   before anything is built or published.
3. The shared models are stored once, the marts straight into a new,
   unpublished run folder; the suite runs over the stored rows and its 101
   result rows come back to the caller.
4. With no error-level failure the run is committed, which publishes exactly
   the mart rows that were checked; otherwise the earlier published marts
   stay as they were.

Every write goes to a fresh folder, so a rerun, a retried task or a restart
after a crash never appends to or corrupts earlier output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG, BillingConfig
from billwise.plans import profiling, reports, suite
from billwise.plans.models import MART_NAMES, BillingModels
from billwise.sources.files import new_run_id
from billwise.sources.raw import RAW_TABLES, raw_schema
from billwise.sources.sinks import commit_run, publish, replace_load, run_path
from billwise.session import work_root


class MalformedInputError(ValueError):
    """Raw text that cannot be typed; the refresh stops before publishing."""


@dataclass
class RefreshResult:
    run_id: str
    published: bool
    error_checks_failed: int
    checks: DataFrame
    mart_rows: dict[str, int]
    models: BillingModels

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m, self.mart_rows[m], self.error_checks_failed, self.published) for m in MART_NAMES]
        return spark.createDataFrame(rows, "mart string, rows bigint, error_checks_failed bigint, published boolean")


def snapshot_raw(spark: SparkSession, raw: dict[str, DataFrame], root: str, run_id: str) -> dict[str, DataFrame]:
    """Copy the raw tables into a new snapshot run and return them read back from it."""
    for table in RAW_TABLES:
        replace_load(raw[table], f"{root}/raw", table, run_id)
    commit_run(spark, f"{root}/raw", run_id, list(RAW_TABLES))
    return {t: spark.read.schema(raw_schema(t)).parquet(run_path(f"{root}/raw", t, run_id)) for t in RAW_TABLES}


def refresh_billing(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str | None = None,
    cfg: BillingConfig = DEFAULT_CONFIG,
) -> RefreshResult:
    """Run one refresh over ``raw`` and publish the marts under ``root/marts`` if it passes."""
    root = (root or f"{work_root(spark)}/billing").rstrip("/")
    run_id = new_run_id()
    snapshot = snapshot_raw(spark, raw, root, run_id)

    malformed_path = f"{root}/malformed/{run_id}"
    profiling.malformed_value_scan(snapshot, cfg).write.parquet(malformed_path)
    malformed = spark.read.parquet(malformed_path)
    total = malformed.count()
    if total:
        first = malformed.first()
        raise MalformedInputError(
            f"{total} malformed raw values, listed in {malformed_path}, nothing published; "
            f"one is {first.source_table}.{first.column_name}={first.value!r}"
        )

    # Marts are written straight into their run folders, unpublished until the
    # run is committed; everything else goes to the run's work folder.
    mart_root = f"{root}/marts"

    def path_of(name: str) -> str:
        return run_path(mart_root, name, run_id) if name in MART_NAMES else f"{root}/models/{run_id}/{name}"

    models = BillingModels(snapshot, cfg).materialized(path_of=path_of)
    # The suite result is bounded (one row per check), so it is taken once to
    # the driver and handed back as a small frame.
    suite_rows = suite.run_checks(spark, models)
    checks = spark.createDataFrame(suite_rows.collect(), suite_rows.schema)
    errors = checks.filter(F.col("status") == "error").count()

    mart_rows = {name: models.model(name).count() for name in MART_NAMES}
    if errors == 0:
        commit_run(spark, mart_root, run_id, list(MART_NAMES))
    return RefreshResult(run_id, errors == 0, int(errors), checks, mart_rows, models)


def bootstrap_summary(result: RefreshResult) -> DataFrame:
    """The one-screen summary after a refresh, from the freshly built marts."""
    return reports.billing_summary(result.models)


VIEW_MODELS = (
    "base_subscriptions",
    "base_invoices",
    "stg_customers",
    "stg_subscriptions",
    "stg_invoices",
    "rej_subscriptions",
    "rej_invoices",
    "int_paid_invoices",
    "int_month_spine",
)


def publish_marts(spark: SparkSession, models: BillingModels, root: str) -> str:
    """Store the three marts as a new published run and expose every other model as a view.

    The marts are written under ``root`` and committed together; the staging,
    quarantine and intermediate models become temporary views named after
    them, so SQL users can query every layer. Returns the run id.
    """
    run_id = publish(spark, root, {name: models.model(name) for name in MART_NAMES})
    for name in VIEW_MODELS:
        models.model(name).createOrReplaceTempView(name)
    for name in MART_NAMES:
        spark.read.parquet(run_path(root, name, run_id)).createOrReplaceTempView(name)
    return run_id
