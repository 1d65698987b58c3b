"""CSV exports: read ``raw_*.csv`` as all-text tables and load them into the raw snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.sources.files import glob_paths, new_run_id
from billwise.sources.raw import BUSINESS_COLUMNS, business_schema
from billwise.sources.sinks import commit_run, replace_load

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(path: str) -> str:
    """``.../raw_customers.csv`` -> ``raw_customers``."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(".csv")] if name.endswith(".csv") else name


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export as all text: a known table by its fixed schema, any other by its header.

    Only an empty cell is NULL, so ``NA`` or a quoted space stays text, and
    quoted newlines stay inside values. A malformed file fails the read.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return (reader.schema(business_schema(table)) if table in BUSINESS_COLUMNS else reader).csv(path)


def csv_ingest(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Every ``raw_*.csv`` export under ``export_dir`` as a table named after its file."""
    out = {}
    for path in glob_paths(spark, f"{export_dir.rstrip('/')}/raw_*.csv"):
        table = export_name(path)
        out[table] = read_export(spark, path, table)
    return out


def ingest_exports(spark: SparkSession, export_dir: str, snapshot_root: str) -> DataFrame:
    """Load every export into the raw snapshot, replacing it, and report rows per table.

    All tables are written under one new run and committed together, so a
    malformed file leaves the earlier snapshot unchanged.
    """
    run_id = new_run_id()
    tables = csv_ingest(spark, export_dir)
    counts = []
    for table, df in tables.items():
        path = replace_load(df, snapshot_root, table, run_id)
        counts.append((table, spark.read.parquet(path).count()))
    commit_run(spark, snapshot_root, run_id, list(tables))
    return spark.createDataFrame(counts, "source_table string, rows bigint")


def write_export(df: DataFrame, path: str) -> None:
    """Write business columns as a CSV export: header, double-quote quoting, NULL and '' as empty cells."""
    cleaned = df.select(*[F.col(c) for c in df.columns])
    (
        cleaned.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
