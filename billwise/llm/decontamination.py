"""Training documents that hold benchmark items.

Every passage of every document is a query to a BM25 index of the items. Items
that score above a threshold are checked word by word: a leak is a passage
that holds most of the five-word shingles of an item and also at least half of
the words of its answer, its last sentence. A question alone is no leak.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, text_batches
from billwise.llm.item_index import ItemIndex

SHINGLE = 5
OVERLAP = 0.8
# Share of the answer's words that a passage must hold. Answers are short, so one edit may change most of their shingles.
ANSWER_OVERLAP = 0.5
# Score, as a share of the item's own, from which an item is checked word by word.
LEAST_SCORE = 0.5
# Items in one index, which every task holds. More items make more indexes, each with its own pass over the documents.
ITEMS_PER_INDEX = 2_000


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Distinct shingles; fewer words than a shingle has are one shingle."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class LeakFinder:
    """An index of test items (id, text) that finds them in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [i for i, _ in items]
        texts = [t.lower() for _, t in items]
        words = [t.split() for t in texts]
        self.shingles = [_shingles(w) for w in words]
        # The last sentence or line that has text after an earlier one.
        split = [re.split(r"(?<=[.?!])\s+|\n", t.strip()) for t in texts]
        self.answers = [set(s[-1].split()) for s in split]
        self.index = ItemIndex(words)
        self.bounds = self.index.block_bounds()
        # Passages overlap by half, so each item lies whole in one of them.
        self.step = max(128, *map(len, words)) if words else 128

    def find(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Items held by a text: item number to (score, share of its shingles, share of its answer's words)."""
        words = (text or "").lower().split()
        if not words or not self.ids:
            return {}
        terms = np.fromiter(map(self.index.terms.get, words, repeat(-1)), np.int64, len(words))
        place = np.flatnonzero(terms >= 0)
        terms = terms[place]
        # Where each word stood before, so that a passage counts it once.
        order = np.argsort(terms, kind="stable")
        before = np.full(len(terms), -1)
        again = terms[order[1:]] == terms[order[:-1]]
        before[order[1:][again]] = place[order[:-1][again]]
        starts = np.arange(0, max(1, len(words) - self.step), self.step)
        found: dict[int, tuple[float, float, float]] = {}
        for a, low, high in zip(
            starts.tolist(),
            np.searchsorted(place, starts).tolist(),
            np.searchsorted(place, starts + 2 * self.step).tolist(),
        ):
            inside = terms[low:high][before[low:high] < a]
            if not len(inside) or self.bounds[inside].sum(axis=0).max() < LEAST_SCORE - 1e-4:
                continue
            inside = set(inside.tolist())
            b = a + 2 * self.step
            held = None
            for item, score in self.index.search(inside, LEAST_SCORE):
                held = held or _shingles(words[a:b])
                share = len(self.shingles[item] & held) / len(self.shingles[item])
                if share >= OVERLAP and share > found.get(item, (0, 0, 0))[1]:
                    answer = self.answers[item]
                    answered = len(answer.intersection(words[a:b])) / len(answer)
                    if answered >= ANSWER_OVERLAP:
                        found[item] = (score, share, answered)
        return found


def leak_finders(items: DataFrame) -> list[LeakFinder]:
    """Indexes of ``items`` (``item_id``, ``text``), each of about ITEMS_PER_INDEX items. Items without words are left out."""
    usable = items.select("item_id", "text").where(F.col("text").rlike(r"\S"))
    parts = -(-usable.count() // ITEMS_PER_INDEX)
    out = []
    for k in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"]))
        out.append(LeakFinder([(r["item_id"], r["text"]) for r in rows]))
    return out


def _find_task(batches: Iterator[pa.RecordBatch], finder) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in text_batches(batches, 1024):
        rows = [
            (doc_id, finder.value.ids[item], *found)
            for doc_id, text in zip(doc_ids, texts)
            for item, found in finder.value.find(text).items()
        ]
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                names=["doc_id", "item_id", "score", "overlap", "answer_overlap"],
            )


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` and item that it holds: ``score``, ``overlap`` and ``answer_overlap``.

    ``overlap`` is the share of the item's shingles found together in one
    passage, ``answer_overlap`` that of its answer's words. Words are compared in lower case. Null and empty texts hold
    nothing; repeated items are each reported.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, score double, overlap double, answer_overlap double"
    out = spark.createDataFrame([], schema)
    for finder in leak_finders(items):
        task = functools.partial(_find_task, finder=spark.sparkContext.broadcast(finder))
        out = out.union(docs.select("doc_id", "text").mapInArrow(task, schema))
    return out


def _clean_task(batches: Iterator[pa.RecordBatch], finder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        yield batch.filter(pa.array([not finder.value.find(t.as_py()) for t in texts], pa.bool_()))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, columns unchanged. Rows with null or empty texts stay, as do repeated rows."""
    for finder in leak_finders(items):
        task = functools.partial(_clean_task, finder=docs.sparkSession.sparkContext.broadcast(finder))
        docs = docs.mapInArrow(task, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
