"""Language of texts by a byte convolutional network.

Texts are cut into windows of a fixed number of bytes. Filters of several
widths slide over a window's bytes; each filter's highest response in the
window (max pooling) feeds a softmax over the languages. A text's language is
the one with the highest mean log-probability over all of its windows.

Bytes are one-hot inputs, so a filter is a table with a weight for each byte at
each of its positions, and a convolution is a sum of table rows. For
prediction, the tables of two neighbouring positions are joined into one table
over byte pairs, for all filters together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, text_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
# Documents a language is learned from, about; the sample that reaches the driver is bounded by it.
DOCS_PER_LANGUAGE = 800
# Pieces that training takes from a sampled document, evenly spread over its whole text, each of a window's length.
PIECES = 8


@dataclass
class ByteNet:
    """Filter tables by width, each (width, 256, filters), and the softmax layer over pooled responses."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest responses of all filters in windows ``x`` (n, WINDOW), and where they are."""
        high, where = [], []
        n = x.shape[1] - max(self.filters) + 1
        for width, table in self.filters.items():
            r = table[0][x[:, :n]]
            for j in range(1, width):
                r = r + table[j][x[:, j : j + n]]
            at = r.argmax(axis=1)
            where.append(at)
            high.append(np.take_along_axis(r, at[:, None], axis=1)[:, 0])
        return np.concatenate(high, axis=1), where

    @functools.cached_property
    def pair_tables(self) -> list[tuple[int, int, np.ndarray]]:
        """(position, first filter, table over byte pairs): the responses of all filters are sums of their rows.

        Filters are in the order of their widths, so those that reach a position are the last ones.
        """
        out = []
        for at in range(0, max(self.filters), 2):
            reach = [t for t in self.filters.values() if len(t) > at]
            rows = [(t[at][:, None] + (t[at + 1][None] if len(t) > at + 1 else 0)) + np.zeros((256, 256, 1), t.dtype) for t in reach]
            table = np.concatenate(rows, axis=2).reshape(65536, -1)
            out.append((at, (len(self.filters) - len(reach)) * FILTERS, np.ascontiguousarray(table, np.float32)))
        return out

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        """Per window, the log-probability of each language."""
        pairs = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
        n = x.shape[1] - max(self.filters) + 1
        response = None
        for at, first, table in self.pair_tables:
            part = table.take(pairs[:, at : at + n], axis=0)
            if response is None:
                response = part
            else:
                response[:, :, first:] += part
        high = response.max(axis=1)
        z = high @ self.weights + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def windows(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last one of each filled up with spaces, and the text each belongs to."""
    counts = [max(1, -(-len(t) // length)) for t in texts]
    flat = b"".join(t.ljust(n * length) for t, n in zip(texts, counts))
    return np.frombuffer(flat, np.uint8).reshape(-1, length), np.repeat(np.arange(len(texts)), counts)


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> ByteNet:
    """Fit a network to labelled texts by Adam on cross-entropy, in mini-batches of windows.

    Each language weighs the same, whatever its number of texts.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    x, owner = windows([t.encode() for t in texts])
    y = np.array([names.index(g) for g in languages])[owner]
    weigh = len(y) / (len(names) * np.bincount(y, minlength=len(names)))
    n_pooled = FILTERS * len(WIDTHS)
    net = ByteNet(
        names,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.3, (n_pooled, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    params = [*net.filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            high, where = net.pooled(x[rows])
            z = high @ net.weights + net.bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p *= (weigh[y[rows]] / len(rows))[:, None]
            grads = []
            back = p @ net.weights.T
            for k, (width, table) in enumerate(net.filters.items()):
                g = np.zeros_like(table)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(width):
                    # Only the bytes under a filter's highest response move its weights.
                    seen = np.take_along_axis(x[rows], where[k] + j, axis=1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)[None]), part)
                grads.append(g)
            grads += [high.T @ p, p.sum(axis=0)]
            for param, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _spread_pieces(text: Column) -> Column:
    """Pieces from start to end of a text, joined by spaces; a text no longer than all of them stays whole."""
    room = F.length(text) - WINDOW

    def piece(i: Column) -> Column:
        return F.substring(text, F.floor(i * room / (PIECES - 1)).cast("int") + 1, F.lit(WINDOW))

    pieces = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), piece), " ")
    return F.when(F.length(text) <= PIECES * WINDOW, text).otherwise(pieces)


def fit_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> ByteNet | None:
    """Learn the languages of ``docs`` (``text``, ``lang``); None if no row has both.

    About ``per_language`` documents of each language are taken, spread over
    the table by a hash of their text. Equal texts are drawn together and count
    once, so that what reaches one place stays bounded.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for g, n in counts.items() for x in (g, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    pieces = known.select("lang", "text", _spread_pieces(F.col("text")).alias("pieces"))
    rows = pieces.where(drawn).select("lang", F.col("pieces").alias("text")).distinct().collect()
    if not rows:
        rows = pieces.select("lang", F.col("pieces").alias("text")).limit(per_language).collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def _predict_task(batches: Iterator[pa.RecordBatch], net: ByteNet | None) -> Iterator[pa.RecordBatch]:
    for columns in text_batches(batches, 64):
        texts, lettered = columns[-2:]
        predicted: list = [UNKNOWN] * len(texts)
        score = [0.0] * len(texts)
        use = [i for i, t in enumerate(texts) if lettered[i]] if net else []
        total, n = np.zeros((len(texts), len(net.languages) if net else 0)), np.zeros(len(texts))
        if use:
            x, owner = windows([texts[i].encode() for i in use])
            for at in range(0, len(x), 32):
                logp = net.log_probabilities(x[at : at + 32])
                np.add.at(total, np.array(use)[owner[at : at + 32]], logp)
                np.add.at(n, np.array(use)[owner[at : at + 32]], 1)
        for i in use:
            mean = total[i] / n[i]
            p = np.exp(mean - mean.max())
            predicted[i], score[i] = net.languages[int(mean.argmax())], float(p.max() / p.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.bool_()), pa.array(predicted), pa.array(score)],
            names=["doc_id", "held_out", "lang_pred", "score"],
        )


def predict_languages(docs: DataFrame, net: ByteNet | None, held_out: Column | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``lang_pred`` and ``score``, its probability.

    Whole texts are read. A text that is null or has no letter gets ``und``
    and 0, as do all texts without a network. ``held_out`` is passed through.
    """
    rows = docs.select(
        "doc_id",
        (F.lit(False) if held_out is None else held_out).alias("held_out"),
        "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    return rows.mapInArrow(
        functools.partial(_predict_task, net=net), "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents and held out on the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    return predict_languages(docs, fit_languages(docs.where(~held_out)), held_out)
