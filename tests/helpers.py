"""Small raw tables built inside tests: every business column is text, like an export."""

import datetime as dt
import itertools

from billwise.sources.raw import BUSINESS_COLUMNS, raw_schema

_ids = itertools.count(1)


def raw_frame(spark, table, rows):
    """A raw table from dicts of business columns; loader columns are filled in."""
    cols = BUSINESS_COLUMNS[table]
    data = []
    for r in rows:
        n = next(_ids)
        data.append(tuple(r.get(c) for c in cols) + (dt.datetime(2026, 1, 1), f"{n:016x}"))
    return spark.createDataFrame(data, raw_schema(table))


def raw_tables(spark, customers=(), subscriptions=(), invoices=()):
    return {
        "raw_customers": raw_frame(spark, "raw_customers", customers),
        "raw_subscriptions": raw_frame(spark, "raw_subscriptions", subscriptions),
        "raw_invoices": raw_frame(spark, "raw_invoices", invoices),
    }
