"""All billing models over one set of raw tables, built lazily and shared.

``BillingModels`` wires the staging, quarantine, intermediate and mart
functions together in dependency order. Each attribute is a lazy DataFrame;
nothing runs until an action, and models used by several others are built
once as the same logical plan, so Spark can reuse their shuffles.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import DEFAULT_CONFIG, BillingConfig
from billwise.plans import marts, staging
from billwise.sources.raw import read_raw_tables

MODEL_NAMES = (
    "base_subscriptions",
    "base_invoices",
    "stg_customers",
    "stg_subscriptions",
    "stg_invoices",
    "rej_subscriptions",
    "rej_invoices",
    "int_paid_invoices",
    "int_month_spine",
    "fct_mrr_monthly_by_plan",
    "fct_churn_monthly",
    "dim_customer_ltv",
)

MART_NAMES = ("fct_mrr_monthly_by_plan", "fct_churn_monthly", "dim_customer_ltv")

# Models stored by ``BillingModels.materialized``, in dependency levels: the
# models of one level depend only on earlier levels and are written concurrently.
STORED_LEVELS = (
    ("base_subscriptions",),
    ("base_invoices",),
    ("int_paid_invoices", "subscription_months"),
    ("int_month_spine",),
    MART_NAMES,
)

# What the marts alone need.
MART_LEVELS = (("base_subscriptions", "invoice_totals"), ("subscription_months",), ("int_month_spine",), MART_NAMES)


class BillingModels:
    """The billing model graph over ``raw`` (raw_customers, raw_subscriptions, raw_invoices)."""

    def __init__(
        self,
        raw: dict[str, DataFrame],
        cfg: BillingConfig = DEFAULT_CONFIG,
        materialize_subscriptions: bool = False,
    ):
        """``materialize_subscriptions`` stores the classified subscriptions once.

        Most models read the classified subscriptions in several branches of one
        plan, and Catalyst pushes different filters and columns into each, so the
        branches cannot share a shuffle. Writing them once as a Parquet table
        under the session's shared ``spark.checkpoint.dir`` turns those branches
        into reads of one stored table.
        """
        self.raw = raw
        self.cfg = cfg
        self.materialize_subscriptions = materialize_subscriptions
        self.invoices_stored = False

    @classmethod
    def from_path(
        cls,
        spark: SparkSession,
        root: str,
        cfg: BillingConfig = DEFAULT_CONFIG,
        materialize_subscriptions: bool = False,
    ) -> "BillingModels":
        return cls(read_raw_tables(spark, root), cfg, materialize_subscriptions)

    @property
    def raw_customers(self) -> DataFrame:
        return self.raw["raw_customers"]

    @property
    def raw_subscriptions(self) -> DataFrame:
        return self.raw["raw_subscriptions"]

    @property
    def raw_invoices(self) -> DataFrame:
        return self.raw["raw_invoices"]

    @cached_property
    def invoice_rows(self) -> int:
        """Number of raw invoices, which sets how many tasks group them by their ids."""
        return self.raw_invoices.count()

    @cached_property
    def base_subscriptions(self) -> DataFrame:
        base = staging.base_subscriptions(self.raw_subscriptions, self.cfg)
        if not self.materialize_subscriptions:
            return base
        from billwise.session import work_root
        from billwise.sources.files import new_run_id

        spark = self.raw_subscriptions.sparkSession
        path = f"{work_root(spark)}/models/{new_run_id()}/base_subscriptions"
        base.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    @cached_property
    def hot_subscription_ids(self) -> list[str]:
        """Subscription ids whose invoices joins spread over several tasks."""
        return list(self.cfg.hot_subscription_ids)

    @cached_property
    def base_invoices(self) -> DataFrame:
        return staging.base_invoices(
            self.raw_invoices, self.base_subscriptions, self.cfg, self.hot_subscription_ids
        )

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers, self.base_subscriptions, self.cfg)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.base_subscriptions, self.cfg)

    @cached_property
    def rej_subscriptions(self) -> DataFrame:
        return staging.rej_subscriptions(self.base_subscriptions)

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.base_invoices)

    @cached_property
    def rej_invoices(self) -> DataFrame:
        return staging.rej_invoices(self.base_invoices)

    @cached_property
    def int_paid_invoices(self) -> DataFrame:
        return marts.int_paid_invoices(
            self.stg_invoices, self.stg_subscriptions, self.cfg, self.hot_subscription_ids
        )

    @cached_property
    def invoice_totals(self) -> DataFrame:
        return marts.invoice_totals(self.raw_invoices, self.cfg)

    @cached_property
    def invoice_rejections(self) -> DataFrame:
        """Subscription ids with ``_rejected``, which is true where one of their invoices was rejected."""
        if self.invoices_stored:
            return self.rej_invoices.select("subscription_id", F.lit(True).alias("_rejected"))
        return self.invoice_totals

    @cached_property
    def subscription_months(self) -> DataFrame:
        # Stored invoices are typed and matched already; raw ones are reduced before they are matched.
        if self.invoices_stored:
            return marts.months_of_usable_invoices(self.stg_invoices, self.cfg)
        return marts.subscription_months(self.invoice_totals, self.base_subscriptions)

    @cached_property
    def int_month_spine(self) -> DataFrame:
        return marts.spine_from_subscription_months(self.stg_subscriptions, self.subscription_months, self.cfg)

    @cached_property
    def fct_mrr_monthly_by_plan(self) -> DataFrame:
        return marts.mrr_from_subscription_months(
            self.subscription_months, self.stg_subscriptions, self.int_month_spine
        )

    @cached_property
    def fct_churn_monthly(self) -> DataFrame:
        return marts.fct_churn_monthly(self.stg_subscriptions, self.int_month_spine, self.cfg)

    @cached_property
    def dim_customer_ltv(self) -> DataFrame:
        return marts.dim_customer_ltv(
            self.stg_customers,
            self.stg_subscriptions,
            self.base_subscriptions,
            self.invoice_rejections,
            self.subscription_months,
            self.cfg,
        )

    def materialized(
        self,
        folder: str | None = None,
        path_of: Callable[[str], str] | None = None,
        levels: Sequence[Sequence[str]] = STORED_LEVELS,
    ) -> "BillingModels":
        """A copy whose shared models are written once as Parquet tables and read back.

        Many checks and reports read the same models; storing the base tables,
        the paid-invoice base, the spine and the marts once cuts the lineage,
        types every column (so a malformed value fails here, before anything is
        published), and lets every later job read stored columns with pruning
        and pushdown. Tables go to a new folder under the session's shared
        ``spark.checkpoint.dir`` unless ``folder`` is given; ``path_of`` can
        place individual models elsewhere (the refresh puts the marts straight
        into their unpublished run folders). ``levels`` names the models to store.
        """
        from billwise.session import work_root
        from billwise.sources.files import new_run_id

        spark = self.raw_subscriptions.sparkSession
        root = (folder or f"{work_root(spark)}/models/{new_run_id()}").rstrip("/")
        out = BillingModels(self.raw, self.cfg)
        out.__dict__["hot_subscription_ids"] = self.hot_subscription_ids

        def store(name: str) -> DataFrame:
            path = path_of(name) if path_of else f"{root}/{name}"
            getattr(out, name).write.mode("errorifexists").parquet(path)
            return spark.read.parquet(path)

        with ThreadPoolExecutor(max_workers=max(len(level) for level in levels)) as pool:
            for level in levels:
                # Plans are built here, in this thread; only the writes run in the pool.
                for name in level:
                    getattr(out, name)
                stored = dict(zip(level, pool.map(store, level)))
                out.__dict__.update(stored)
                out.invoices_stored = out.invoices_stored or "base_invoices" in stored
        return out

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)
