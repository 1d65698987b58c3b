"""Periodic runs against a comparison of each text with itself at every lag."""

import random

from pyspark.sql import functions as F

from billwise.llm.periodic_runs import collapse_runs, find_runs, run_digest


def runs_by_lags(words):
    """All runs by their definition: at each lag, stretches of equal words, smallest period first."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - at >= max(6, 4 * lag) and end > at:
                found.setdefault((at, end + lag - at), lag)
            at = max(end, at + 1)
    return sorted([(*k, period) for k, period in found.items()], key=lambda r: (r[0], r[2]))


def test_runs_equal_a_comparison_at_every_lag():
    rng = random.Random(5)
    for _ in range(200):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = []
            while len(words) < rng.randint(0, 500):
                names = rng.choice([1, 3, 50])
                piece = [b"%d" % rng.randint(0, names) for _ in range(rng.randint(1, 100))]
                words += (piece * 8)[: rng.randint(1, len(piece) * 7)] if rng.random() < 0.5 else piece
            texts.append(words)
        assert find_runs(texts) == [runs_by_lags(w) for w in texts]


def test_rows_of_every_kind(spark):
    rows = [
        (1, "start " + "a b " * 5 + "end"),
        (1, "start " + "a b " * 5 + "end"),
        (2, None),
        (3, " \n"),
        (4, "x\ty\vz\fx\ry\nz x  y z"),
        (5, "no break " * 6),
        (None, "one two three"),
        (6, "w " * 100_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("other"))
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert got == [
        (0, [], "one two three"),
        (1, [(1, 10, 2)], "start a b end"),
        (1, [(1, 10, 2)], "start a b end"),
        (2, [], ""),
        (3, [], ""),
        (4, [], "x y z x y z x y z"),
        (5, [(0, 6, 1)], "no break"),
        (6, [(0, 100_000, 1)], "w"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_digest_names_the_run_with_most_repeats(spark):
    text = "a b " * 4 + "- " + "c " * 6 + "- " + "d " * 6
    (row,) = run_digest(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 9, 6, 1, 6000)
