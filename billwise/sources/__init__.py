"""Sources and sinks: raw table readers, CSV exports, JDBC snapshots, table writers."""

from billwise.sources.raw import (
    BUSINESS_COLUMNS,
    LOADER_COLUMNS,
    RAW_TABLES,
    business_schema,
    raw_schema,
    read_raw_table,
    read_raw_tables,
)

__all__ = [
    "BUSINESS_COLUMNS",
    "LOADER_COLUMNS",
    "RAW_TABLES",
    "business_schema",
    "raw_schema",
    "read_raw_table",
    "read_raw_tables",
]
