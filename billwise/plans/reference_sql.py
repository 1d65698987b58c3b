"""DuckDB reference SQL over the raw tables, used to test the Spark queries of the same name."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Queries whose SQL reads models, not raw tables, are in this sub-folder.
MODEL_SQL_DIR = SQL_DIR / "models"


def all_reference_sql() -> dict[str, str]:
    """SQL by query name, over raw_customers, raw_subscriptions and raw_invoices."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def model_reference_sql() -> dict[str, str]:
    """SQL by query name, over the stored models and the raw tables."""
    return {p.stem: p.read_text() for p in sorted(MODEL_SQL_DIR.glob("*.sql"))}
