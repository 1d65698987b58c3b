"""CSV exports and JDBC snapshots round-trip exactly."""

from billwise.sources.csv import csv_ingest, write_export
from billwise.sources.raw import BUSINESS_COLUMNS

from helpers import raw_frame


def test_csv_round_trip_keeps_text(spark, tmp_root):
    rows = [
        dict(customer_id="C1", customer_name='Ann "A" Smith', email="a@b.c", country="NA", created_at="2020-01-01"),
        dict(customer_id="C2", customer_name="multi\nline", email=None, country=" ", created_at=None),
    ]
    df = raw_frame(spark, "raw_customers", rows).select(*BUSINESS_COLUMNS["raw_customers"])
    folder = f"{tmp_root}/exports"
    write_export(df, f"{folder}/raw_customers.csv")
    back = csv_ingest(spark, folder)["raw_customers"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_of_an_unknown_table_is_read_by_its_header(spark, tmp_root):
    df = spark.createDataFrame([("SEK", "0.087"), ("USD", None)], "currency string, rate string")
    write_export(df, f"{tmp_root}/unknown/raw_rates.csv")
    back = csv_ingest(spark, f"{tmp_root}/unknown")["raw_rates"]
    assert back.columns == df.columns and sorted(map(tuple, back.collect())) == [("SEK", "0.087"), ("USD", None)]
