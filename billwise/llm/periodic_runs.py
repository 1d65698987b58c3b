"""Stretches of text that repeat the same words over and over, found by minimizers at several scales.

A run is a stretch of words in which words ``period`` apart are equal, at least
``REPEATS`` periods long, and which no neighbouring word extends.

- Periods up to ``SHORT`` words are found by comparing the text with itself at each lag.
- Longer periods fall into scales, each twice the one before. At a scale every
  place has the hash of the block of words that begins there, and the lowest
  hash in each window is its minimizer. Inside a run, windows repeat at the
  distance of the period, and so do their minimizers. Neighbouring places of
  equal minimizers therefore give the period, and comparing words both ways
  from there gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.anchors import sliding_min
from billwise.llm.common import text_batches
from billwise.llm.shingles import mix

REPEATS = 4
LEAST_WORDS = 6
SHORT = 8


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, given as its words: (first word, length, period), sorted."""
    # Longest first, so that the texts long enough for a scale come before all others.
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    numbers: dict[bytes, int] = {}
    x = np.zeros(starts[-1], np.int64)
    for at, k in zip(starts.tolist(), order):
        x[at : at + len(texts[k])] = [numbers.setdefault(w, len(numbers)) for w in texts[k]]
        # Each text ends in a number that no other place has, so nothing repeats across texts.
        x[at + len(texts[k])] = -1 - k
    found: dict[tuple[int, int], int] = {}
    # Periods ascend: a stretch keeps its smallest one, of which later ones are multiples.
    for first, length, period in [*_short_periods(x), *_long_periods(x, sizes, starts)]:
        found.setdefault((first, length), period)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if found:
        owners = np.searchsorted(starts, [first for first, _ in found], side="right") - 1
        for ((first, length), period), owner in zip(found.items(), owners.tolist()):
            out[order[owner]].append((first - int(starts[owner]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _short_periods(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, min(SHORT, len(x) - 1) + 1):
        same = np.zeros(len(x) - lag + 2, np.int8)
        same[1:-1] = x[lag:] == x[:-lag]
        edges = np.flatnonzero(same[1:] != same[:-1])
        first, length = edges[::2], edges[1::2] - edges[::2] + lag
        for k in np.flatnonzero(length >= max(LEAST_WORDS, REPEATS * lag)).tolist():
            yield int(first[k]), int(length[k]), lag


def _long_periods(x: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    block = 1
    h = mix(x.view(np.uint64) + np.uint64(1))
    while True:
        # Blocks of twice the size, from two neighbouring ones.
        h = mix(h[:-block] * np.uint64(3) + h[block:]) if len(h) > block else h[:0]
        block *= 2
        if block <= SHORT:
            continue
        # This scale has the periods above half a block, up to a block. Shorter texts hold no such run.
        long_enough = int((sizes >= REPEATS * (block // 2 + 1)).sum())
        if not long_enough:
            return
        x, h = x[: starts[long_enough]], h[: starts[long_enough]]
        at = _minimizers(h, block // 2)
        # Places of equal blocks side by side, in order.
        at = at[np.argsort(h[at], kind="stable")]
        lag = at[1:] - at[:-1]
        near = (h[at[1:]] == h[at[:-1]]) & (lag > block // 2) & (lag <= block)
        pairs = np.stack([lag[near], at[:-1][near]], axis=1)
        done, last_lag = -1, 0
        for lag_, place in pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].tolist():
            if lag_ == last_lag and place < done:
                continue
            after = _equal_words(x, place, lag_, 1)
            first = place - _equal_words(x, place - 1, lag_, -1)
            done, last_lag = place + after, lag_
            if done + lag_ - first >= REPEATS * lag_:
                yield first, done + lag_ - first, lag_


def _minimizers(h: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the lowest of some stretch of ``width`` values, equal ones included."""
    if len(h) < width:
        return np.zeros(0, np.int64)
    lowest = np.zeros(len(h) + width - 1, np.uint64)
    lowest[width - 1 : len(h)] = sliding_min(h, width)
    return np.flatnonzero(~sliding_min(~lowest, width) == h)


def _equal_words(x: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many places in a row, from ``place`` on in steps of 1 or -1, equal the one ``lag`` further."""
    count, look = 0, 64
    while True:
        low, high = (place, min(place + look, len(x) - lag)) if step > 0 else (max(0, place - look + 1), place + 1)
        if low >= high:
            return count
        differ = np.flatnonzero((x[low:high] != x[low + lag : high + lag])[::step])
        if len(differ):
            return count + int(differ[0])
        count += high - low
        place += step * (high - low)
        look *= 2


def _runs_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]
    for doc_ids, texts in text_batches(batches, 64):
        # Without an argument, split() parts bytes at space and at \t, \n, \v, \f and \r.
        words = [(t or "").encode().split() for t in texts]
        runs = find_runs(words)
        collapsed = []
        for text, spans in zip(words, runs):
            if spans:
                keep = np.ones(len(text), bool)
                for first, length, period in spans:
                    keep[first + period : first + length] = False
                text = [text[k] for k in np.flatnonzero(keep).tolist()]
            collapsed.append(b" ".join(text).decode())
        flat = np.array([r for spans in runs for r in spans], np.int64).reshape(-1, 3)
        offsets = np.cumsum([0] + [len(spans) for spans in runs]).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=fields)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(collapsed, pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its ``runs`` and ``collapsed``, the text with each run cut to one period.

    ``runs`` is an array of (start, length, period) in words, sorted by start
    and period. In ``collapsed``, a word goes if any run has it after its first
    period; the others are joined by single spaces. A null text, or one without
    words, has no runs and an empty ``collapsed``. Rows are judged one by one,
    so repeated rows give repeated results and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _runs_task, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_digest(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one with most repeats, and checksums of all runs and of the rest.

    Of runs with equally many repeats the first counts, then the one with the
    smaller period. Without runs, its columns are null.
    """
    # Repeats are compared as exact fractions.
    most = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
