"""Codes of vectors against k-means that compares every part with every entry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwise.llm.metric_trees import entry_totals, grow_forest, nearest_entries
from billwise.llm.vector_codes import compress_vectors


def plain_codes(vectors, parts, entries, rounds):
    values = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    codes = np.zeros(values.shape[:2], int)
    book = values[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        for p in range(parts):
            codes[:, p] = ((values[:, p][:, None] - book[p]) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(codes[:, p]) if turn < rounds else ():
                own = values[codes[:, p] == k, p]
                book[p, k] = own.sum(axis=0) // len(own)
    return codes, book


@pytest.mark.parametrize("spread", [1, 40, 4000])
def test_trees_give_the_nearest_entry_with_ties_to_the_first(spread):
    rng = np.random.default_rng(spread)
    values = rng.integers(-spread, spread + 1, (3000, 2, 3)).astype(np.int32)
    values[:500] = values[0]
    book = values[rng.integers(0, 3000, 20)].astype(np.int64).transpose(1, 0, 2)
    book[:, 7] = book[:, 3]
    forest = grow_forest(values)
    want = ((values[:, :, None].astype(int) - book[None]) ** 2).sum(axis=3).argmin(axis=2)
    assert (nearest_entries(forest, book) == want).all()
    counts, sums = entry_totals(forest, book)
    for p in range(2):
        assert counts[p].tolist() == np.bincount(want[:, p], minlength=20).tolist()
        assert (sums[p][want[0, p]] == values[want[:, p] == want[0, p], p].sum(axis=0)).all()


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype(np.float32).tolist()
    vectors[5] = vectors[6]
    rows = [(k, k % 3 or None, v) for k, v in enumerate(vectors)]
    bad = [(-1, 1, None), (-2, 1, [1.0] * 7 + [None]), (-3, 1, [float("nan")] * 8), (-4, 1, [float("-inf")] * 8)]
    df = spark.createDataFrame([*bad, *rows], "id bigint, label int, v array<float>").withColumn("code", F.lit(1)).repartition(4)
    out, book = compress_vectors(df, "v", "id", parts=4, entries=10)
    codes, want_book = plain_codes(vectors, 4, 10, 2)
    assert (book == want_book).all()
    got = {r.id: (r.code, r.label) for r in out.collect()}
    assert got == {k: (codes[k].astype(np.uint8).tobytes().hex(), k % 3 or None) for k in range(300)}


def test_without_vectors_codes_are_empty(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, v array<double>")
    out, book = compress_vectors(df, "v", "id")
    assert out.columns == ["id", "code", "error"] and out.count() == 0 and book.size == 0
