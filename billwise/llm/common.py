"""Helpers shared by the text operators: reading inputs, stored intermediates, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.session import work_root
from billwise.sources.files import new_run_id


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared work folder."""
    return f"{work_root(spark)}/{name}-{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts lineage and fixes the row order and partition of every row, so a
    later job that is retried after losing an executor sees the same rows.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows, 1.5 times as many at most, spread over ``df`` by a hash of the columns ``key``.

    Only a count and the sampled rows are gathered, so the work in one place
    stays the same for any number of tasks.
    """
    share = min(1.0, rows / max(1, df.count()))
    drawn = F.pmod(F.xxhash64(*key, F.lit(29)), F.lit(10**9)) < F.lit(share * 10**9)
    return df.where(drawn).limit(rows + rows // 2)


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[list[list]]:
    """Columns of small row slices as Python lists, so memory follows a slice and not an Arrow batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield [part.column(i).to_pylist() for i in range(part.num_columns)]
