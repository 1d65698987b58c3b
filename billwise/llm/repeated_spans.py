"""Removal of long byte strings that occur more than once in a corpus.

Windows of bytes are grouped by content-defined anchors, which any two equal
windows share. Spark brings the groups of one anchor together. Where all that
the windows around an anchor cover is repeated, one hash settles them at once.
Only around the edges of repeats is each window compared by itself. Strings
count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.anchors import anchored_runs
from billwise.llm.common import read_table, stored, text_batches
from billwise.llm.shingles import prefix_hashes, span_hashes

WINDOW = 200
GRAM = 100
# Bytes looked at together; longer texts are cut into overlapping segments, which changes no result.
SEGMENT = 1 << 20


def _segments(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in groups of about SEGMENT bytes: bytes, segment bounds, text number and place in the text by segment."""
    parts, total = [], 0
    for k, t in enumerate(texts):
        for at in range(0, max(0, len(t) - window + 1), SEGMENT):
            parts.append((t[at : at + SEGMENT + window - 1], k, at))
            total += len(parts[-1][0])
            if total >= SEGMENT:
                yield _group(parts)
                parts, total = [], 0
    if parts:
        yield _group(parts)


def _group(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = np.frombuffer(b"".join(p[0] for p in parts), np.uint8)
    bounds = np.cumsum([0] + [len(p[0]) for p in parts])
    return x, bounds, np.array([p[1] for p in parts]), np.array([p[2] for p in parts])


def _runs_task(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_batches(batches):
        ids = np.array(ids, np.int64)
        for x, bounds, owner, place in _segments([t.encode() for t in texts], window):
            runs = anchored_runs(x, bounds, window, gram)
            part = np.searchsorted(bounds, runs["first"], side="right") - 1
            move = place[part] - bounds[part]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[owner[part]]),
                    pa.array((runs["first"] + move).astype(np.int64)),
                    pa.array((runs["last"] - runs["first"] + 1).astype(np.int32)),
                    pa.array(runs["key"].view(np.int64)),
                    pa.array(runs["content"].view(np.int64)),
                ],
                names=["text_id", "first", "windows", "key", "content"],
            )


def _windows_task(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A hash of each window in the runs that are asked for."""
    for ids, _, texts, wanted in text_batches(batches, 32):
        for text_id, text, runs in zip(ids, texts, wanted, strict=True):
            raw = text.encode()
            first = np.array([r["first"] for r in runs])
            count = np.array([r["windows"] for r in runs])
            settled = np.repeat([r["same"] > 1 for r in runs], count)
            at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            for low in range(0, len(raw), SEGMENT):
                here = (at >= low) & (at < low + SEGMENT)
                if not here.any():
                    continue
                hashes = prefix_hashes(np.frombuffer(raw[low : low + SEGMENT + window], np.uint8))
                start = at[here] - low
                yield pa.RecordBatch.from_arrays(
                    [
                        # Windows known to be repeated only stand for others to meet: their place isn't needed.
                        pa.array(np.where(settled[here], 0, text_id)),
                        pa.array(np.where(settled[here], -1, at[here]).astype(np.int32)),
                        pa.array(span_hashes(hashes, start, start + window).view(np.int64)),
                    ],
                    names=["text_id", "first", "hash"],
                )


def _cut_task(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts, starts, counts in text_batches(batches):
        removed, spans, kept = [], [], []
        for text, first, windows in zip(texts, starts, counts, strict=True):
            raw = text.encode()
            if not first:
                removed.append(0), spans.append(0), kept.append(raw)
                continue
            order = np.argsort(first)
            start = np.array(first)[order]
            reach = np.maximum.accumulate(start + np.array(windows)[order] - 1 + window)
            new = np.ones(len(start), bool)
            new[1:] = start[1:] > reach[:-1]
            begin, end = start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
            removed.append(int((end - begin).sum()))
            spans.append(len(begin))
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(raw)])))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``kept``, its bytes without repeats, and what was removed.

    A byte goes if a string of ``window`` bytes that covers it also begins at
    another place, in this text or any other. Strings are judged on the input,
    never across texts. ``n_bytes`` and ``n_removed`` count bytes, ``n_spans``
    the removed stretches. Null texts count as empty; texts shorter than
    ``window`` stay as they are; repeated rows lose all that they share.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("text_id", F.xxhash64("text"))
    long = rows.where(F.octet_length("text") >= window).select("text_id", "text")
    runs = long.mapInArrow(
        functools.partial(_runs_task, window=window, gram=gram),
        "text_id bigint, first bigint, windows int, key bigint, content bigint",
    )
    by_key = W.partitionBy("key")
    alike = W.partitionBy("key", "content")
    shared = (
        runs.withColumn("low", F.min("content").over(by_key))
        .withColumn("mixed", F.max("content").over(by_key) != F.col("low"))
        .withColumn("same", F.count(F.lit(1)).over(alike))
        .withColumn("nth", F.row_number().over(alike.orderBy("text_id", "first")))
        .where("mixed or same > 1")
    )
    shared = stored(shared.select("text_id", "first", "windows", "same", (F.col("mixed") & (F.col("nth") == 1)).alias("compare")), "shared-runs")
    # Edges of repeats: one of each content is compared window by window with the others of its key.
    wanted = shared.where("compare").groupBy("text_id").agg(F.collect_list(F.struct("first", "windows", "same")).alias("runs"))
    # Both joins deal out the same columns of the same rows by text_id, so Spark moves the texts once for both.
    hashes = rows.join(wanted.hint("merge"), "text_id").mapInArrow(
        functools.partial(_windows_task, window=window), "text_id bigint, first int, hash bigint"
    )
    edges = (
        hashes.withColumn("same", F.count(F.lit(1)).over(W.partitionBy("hash")))
        .where("same > 1 and first >= 0")
        .select("text_id", F.col("first").cast("bigint").alias("first"), F.lit(1).alias("windows"))
    )
    repeated = (
        shared.where("same > 1")
        .select("text_id", "first", "windows")
        .union(edges)
        .distinct()
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
        .select("text_id", F.col("runs.first").alias("first"), F.col("runs.windows").alias("windows"))
    )
    return (
        rows.join(repeated.hint("merge"), "text_id", "left")
        .select("doc_id", "text", "first", "windows")
        .mapInArrow(
            functools.partial(_cut_task, window=window),
            "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
        )
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeats of 200 bytes and more takes from each document, with a checksum of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
