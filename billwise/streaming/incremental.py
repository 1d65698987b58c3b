"""Incremental raw loads: append newly arrived raw rows to a snapshot, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwise.sources.files import stream_path
from billwise.sources.raw import raw_schema


def start_incremental_load(
    spark: SparkSession,
    table: str,
    source: str,
    snapshot: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream one raw table from its landing folder into an append-only snapshot.

    Rows are copied unchanged. The file sink records each committed batch in
    its log, and the source offsets live in the checkpoint, so stopping and
    restarting at any point loses and repeats nothing. Late rows with old
    business dates are loaded like any other row.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(stream_path(spark, source))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", snapshot)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def snapshot_profile(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    """rows, distinct _row_id values and the latest _loaded_at of a snapshot."""
    return (
        spark.read.schema(raw_schema(table))
        .parquet(snapshot)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("_row_id").cast("bigint").alias("distinct_row_ids"),
            F.max("_loaded_at").alias("max_loaded_at"),
        )
        .select(F.lit(table).alias("source_table"), "*")
    )
