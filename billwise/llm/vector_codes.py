"""Vectors as short codes: each part is replaced by the number of the nearest codebook entry.

Codebooks come from k-means on every part position. Metric trees over blocks of
vectors are grown once and stored; every round then walks them instead of the
vectors. Spark adds up what the blocks find. The driver only ever holds the
codebooks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, stored
from billwise.llm.metric_trees import Forest, entry_totals, grow_forest, nearest_entries

# Components are taken in steps of 1/STEPS.
STEPS = 256
# Vectors of one forest.
BLOCK = 4096
# Distances stay exact in 64 bits below this component.
HIGHEST = 2**19


def _whole_numbers(vectors: list | np.ndarray, parts: int) -> np.ndarray:
    """Vectors (vector x part x place) in whole steps, rounded down."""
    values = np.asarray(vectors, np.float64)
    if values.ndim != 2 or values.shape[1] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    if len(values) and np.abs(values).max() >= HIGHEST:
        raise ValueError(f"vector components must be below {HIGHEST}")
    return np.floor(values * STEPS).astype(np.int32).reshape(len(values), parts, -1)


def _forest_task(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of vectors: its other columns as lists, and its forest."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            values = _whole_numbers(block.column("_vector").to_pylist(), parts)
            lists = [
                pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), pa.concat_arrays([block.column(k)]))
                for k in range(block.num_columns - 1)
            ]
            names = block.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([grow_forest(values).to_bytes()], pa.binary())], names=[*names, "_forest"])


def _totals_task(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What all blocks of a task add up to, as one row for each part and entry."""
    counts, sums = np.zeros(book.shape[:2], np.int64), np.zeros(book.shape, np.int64)
    for batch in batches:
        for raw in batch.column("_forest"):
            more = entry_totals(Forest.from_bytes(raw.as_py()), book)
            counts += more[0]
            sums += more[1]
    part, entry = np.nonzero(counts)
    columns = [part, entry, counts[part, entry], *sums[part, entry].T]
    names = ["part", "entry", "count", *[f"s{k}" for k in range(book.shape[2])]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _codes_task(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            forest = Forest.from_bytes(batch.column("_forest")[row].as_py())
            codes = nearest_entries(forest, book)
            error = ((forest.values - book[np.arange(book.shape[0]), codes]) ** 2).sum(axis=(1, 2))
            text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            columns = [batch.column(k)[row].values for k in range(batch.num_columns - 1)]
            names = [*batch.schema.names[:-1], "code", "error"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string()), pa.array(error, pa.int64())], names=names)


def compress_vectors(
    rows: DataFrame, vector: str, key: str, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of the column ``vector``, and the codebooks (part x entry x place).

    Components count in steps of 1/256, rounded down. ``code`` has two hex
    digits for each of ``parts`` equal parts; ``error`` is the squared distance
    to the entries, in steps. Codebooks begin with the vectors of the
    ``entries`` lowest values of ``key``, 256 at most; an entry that no part is
    nearest to stays as it is, and of equally near entries the first counts.
    Rows whose vector is null or has null or infinite components, or NaN, are
    left out. Repeated rows count each time. Without any vector, both results
    are empty. Vectors of different lengths, or with components of 2**19 and
    more, fail the job. Input columns ``code`` and ``error`` are replaced.
    """
    spark = rows.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    names = [c for c in rows.columns if c not in (vector, "code", "error")]
    kept = rows.where(F.col(vector).isNotNull() & sound).select(*names, F.col(vector).alias("_vector"))
    first = kept.orderBy(key, "_vector").select("_vector").limit(entries).collect()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_vector")
    coded = schema + ", code string, error bigint"
    if not first:
        return spark.createDataFrame([], coded), np.zeros((parts, 0, 0), np.int64)
    book = _whole_numbers([r["_vector"] for r in first], parts).astype(np.int64).transpose(1, 0, 2)
    lists = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in kept.schema if f.name != "_vector")
    forests = stored(kept.mapInArrow(functools.partial(_forest_task, parts=parts), lists + ", _forest binary"), "vector-forests")
    sums = [f"s{k}" for k in range(book.shape[2])]
    for _ in range(rounds):
        found = forests.select("_forest").mapInArrow(
            functools.partial(_totals_task, book=book),
            "part bigint, entry bigint, count bigint, " + ", ".join(f"{s} bigint" for s in sums),
        )
        book = book.copy()
        for r in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("count", *sums)]).collect():
            book[r["part"], r["entry"]] = [r[s] // r["count"] for s in sums]
    return forests.mapInArrow(functools.partial(_codes_task, book=book), coded), book


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codes, book = compress_vectors(rows, "embedding", "vec_id")
    codes = stored(codes, "vector-codes")
    # Stored, so that Spark knows its size before it plans the join.
    by_label = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
