"""Text quality by nearest-neighbour voting among labelled documents.

A document's terms are its pairs of neighbouring characters and a few marks of its shape (repeated
words and lines, capitals, symbols, length). Term weights of the labelled
documents are reduced by a truncated singular value decomposition to a small
latent-semantic space. The labelled vectors are broadcast; every document is
mapped into the space, its cosine to every labelled vector is worked out in
blocks, and the labels of the nearest ones vote with their similarity.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, spread_sample, text_batches

# Bytes are grouped into 64 kinds: a letter in either case, a digit, white space, each ASCII mark, four kinds of others.
_MARKS_OF_ASCII = [b for b in range(33, 127) if not chr(b).isalnum()]
KINDS = np.array(
    [
        (b | 32) - 97 if chr(b).isalpha() and b < 128
        else 26 if 48 <= b <= 57
        else 28 + _MARKS_OF_ASCII.index(b) if b in _MARKS_OF_ASCII
        else 27 if b < 128
        else 60 + (b >> 4 & 3)
        for b in range(256)
    ],
    np.uint16,
)
PAIRS = 64 * 64
# Names of the marks of shape; each share of them is written in tenths.
MARKS = ("repeated", "duplicate", "capitals", "symbols", "digits")
TERMS = PAIRS + 11 * len(MARKS) + 16
DIMENSIONS = 48
NEIGHBOURS = 25
# Labelled documents used, about: the broadcast holds this many vectors of DIMENSIONS numbers.
LABELLED_ROWS = 4000
THRESHOLD = 0.3
SYMBOLS = np.frombuffer(b"#*$%&|<>!@~^{}[]\\=_", np.uint8)
# Weight of a mark of shape against all byte pairs of a document together.
MARK_WEIGHT = 0.6


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a text and how much each counts; a text without words has its length mark only."""
    raw = (text or "").encode()
    x = np.frombuffer(raw, np.uint8)
    words = raw.split()
    n = max(1, len(words))
    marks = []
    if words:
        pairs = set(zip(words, words[1:]))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        counts = np.bincount(x, minlength=256)
        upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
        shares = (
            (len(words) - 1 - len(pairs)) / n,
            1 - len(set(lines)) / max(1, len(lines)),
            upper / max(1, upper + lower),
            min(1.0, int(counts[SYMBOLS].sum()) / n),
            int(counts[48:58].sum()) / len(x),
        )
        marks = [PAIRS + 11 * k + int(10 * s + 0.5) for k, s in enumerate(shares)]
    marks.append(PAIRS + 11 * len(MARKS) + min(15, len(words).bit_length()))
    if len(x) > 1:
        kinds = KINDS[x]
        found = np.bincount(kinds[:-1] << 6 | kinds[1:], minlength=PAIRS)
        at = np.flatnonzero(found)
        weight = np.sqrt(found[at])
        weight /= np.linalg.norm(weight)
    else:
        at, weight = np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate([at, marks]).astype(np.int64), np.concatenate([weight, np.full(len(marks), MARK_WEIGHT)])


@dataclass
class Neighbours:
    """The latent-semantic map (terms x dimensions), the labelled vectors of length 1, and their labels."""

    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.project.shape[1]), np.float32)
        for k, text in enumerate(texts):
            at, weight = terms(text)
            out[k] = weight.astype(np.float32) @ self.project[at]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        cosine = self.embed(texts) @ self.vectors.T
        k = min(neighbours, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        close = np.take_along_axis(cosine, near, axis=1)
        # Similarities count from the farthest of the neighbours, so that near ones weigh more.
        weight = np.maximum(close - close.min(axis=1, keepdims=True), 0) + 1e-3
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0.0, 1.0)


def learn(texts: list[str | None], labels: list[int], dimensions: int = DIMENSIONS, seed: int = 5) -> Neighbours:
    """The map and vectors of labelled texts, by a randomised singular value decomposition."""
    rows = [terms(t) for t in texts]
    seen = np.zeros(TERMS)
    for at, _ in rows:
        seen[at] += 1
    used = np.flatnonzero(seen)
    column = np.full(TERMS, -1)
    column[used] = np.arange(len(used))
    rarity = np.log((1 + len(rows)) / (1 + seen[used])) + 1
    matrix = np.zeros((len(rows), len(used)), np.float32)
    for k, (at, weight) in enumerate(rows):
        matrix[k, column[at]] = weight * rarity[column[at]]
    rng = np.random.default_rng(seed)
    basis = matrix @ rng.normal(size=(len(used), min(dimensions + 10, len(used), len(rows)))).astype(np.float32)
    for _ in range(3):
        basis, _ = np.linalg.qr(matrix @ (matrix.T @ basis))
    _, _, right = np.linalg.svd(basis.T @ matrix, full_matrices=False)
    project = np.zeros((TERMS, min(dimensions, len(right))), np.float32)
    project[used] = right[:dimensions].T * rarity[:, None]
    out = Neighbours(project, np.zeros(0), np.array(labels, np.float32))
    out.vectors = out.embed(texts)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Neighbours | None:
    """Learn from about ``rows`` labelled documents, spread over the table; None if there are none.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are left out.
    """
    # The sample of labels is taken first: it is small, so that documents are not shuffled to meet it.
    drawn = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    drawn = spread_sample(drawn, rows, "doc_id")
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return learn([r["text"] for r in found], [int(r["quality"]) for r in found])


def _score_task(batches: Iterator[pa.RecordBatch], model, threshold: float) -> Iterator[pa.RecordBatch]:
    for doc_ids, held_out, texts in text_batches(batches, 256):
        score = model.value.score(texts) if model else np.full(len(texts), 0.5)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array(held_out, pa.bool_()),
                pa.array(score.astype(np.float64)),
                pa.array((score >= threshold).astype(np.int32)),
            ],
            names=["doc_id", "held_out", "score", "predicted"],
        )


def score_quality(
    docs: DataFrame, model: Neighbours | None, held_out: Column | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    Whole texts are read; null texts count as empty. Without a model every
    text scores 0.5. ``held_out`` is passed through.
    """
    rows = docs.select("doc_id", (F.lit(False) if held_out is None else held_out).alias("held_out"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model) if model else None
    return rows.mapInArrow(
        functools.partial(_score_task, model=shared, threshold=threshold),
        "doc_id bigint, held_out boolean, score double, predicted int",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled documents and held out on the rest."""
    docs = read_table(spark, folder, "documents")

    def held_out(df: DataFrame) -> Column:
        return F.coalesce(F.pmod(F.crc32(df["doc_id"].cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))

    labels = read_table(spark, folder, "labels")
    return score_quality(docs, fit_quality(docs, labels.where(~held_out(labels))), held_out(docs))
