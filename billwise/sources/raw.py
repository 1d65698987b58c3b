"""The three raw billing exports: fixed all-text schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOADER_COLUMNS = ("_loaded_at", "_row_id")

BUSINESS_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id", "customer_name", "email", "country", "created_at"),
    "raw_subscriptions": (
        "subscription_id",
        "customer_id",
        "plan_name",
        "monthly_price",
        "start_date",
        "end_date",
        "status",
    ),
    "raw_invoices": (
        "invoice_id",
        "subscription_id",
        "invoice_date",
        "amount",
        "currency",
        "status",
    ),
}

RAW_TABLES = tuple(BUSINESS_COLUMNS)


def business_schema(table: str) -> T.StructType:
    """All-text schema of a table's business columns, as an export delivers them."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS[table]])


def raw_schema(table: str) -> T.StructType:
    """Business columns as text plus the two loader columns of the warehouse copy."""
    return T.StructType(
        business_schema(table).fields
        + [
            T.StructField("_loaded_at", T.TimestampType(), True),
            T.StructField("_row_id", T.StringType(), True),
        ]
    )


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table from ``root`` with its fixed schema (no inference)."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(root, table))


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw tables under ``root``, keyed by table name."""
    return {t: read_raw_table(spark, root, t) for t in RAW_TABLES}


def read_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Published exchange rates: currency, first day and rate as text, with the loader columns."""
    text = [T.StructField(c, T.StringType(), True) for c in ("currency", "valid_from", "rate_to_eur")]
    loader = raw_schema("raw_invoices").fields[-2:]
    return spark.read.schema(T.StructType(text + loader)).parquet(table_path(root, "raw_fx_rates"))
