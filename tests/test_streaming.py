"""Streams match the batch models and survive a stop and restart mid-stream."""

import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from billwise.sources.raw import read_raw_tables
from billwise.streaming.incremental import snapshot_profile, start_incremental_load

from conftest import data_root


def landing_copy(spark, raw_inv, chunks, folder):
    """Split the invoices into arrival-ordered files, one folder write per chunk."""
    ordered = raw_inv.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("_loaded_at", "_row_id")))
    for i in range(1, chunks + 1):
        ordered.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def stop_after_first_batch(query):
    """Let a continuously triggered query commit at least one batch, then stop it."""
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in query.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    query.stop()


def test_incremental_load_copies_each_row_once(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.001"))
    run = tempfile.mkdtemp(prefix="inc-")
    landing = f"{run}/landing"
    landing_copy(spark, raw["raw_customers"], 3, landing)
    stop_after_first_batch(
        start_incremental_load(spark, "raw_customers", landing, f"{run}/snap", f"{run}/ck", max_files_per_trigger=1, available_now=False)
    )
    start_incremental_load(spark, "raw_customers", landing, f"{run}/snap", f"{run}/ck", max_files_per_trigger=1).awaitTermination()
    prof = snapshot_profile(spark, "raw_customers", f"{run}/snap").collect()[0]
    assert prof.rows == raw["raw_customers"].count() == prof.distinct_row_ids
    snap = spark.read.parquet(f"{run}/snap")
    assert snap.exceptAll(raw["raw_customers"]).isEmpty() and raw["raw_customers"].exceptAll(snap).isEmpty()
