"""Operators where size matters: very many rows, matches or near copies, against plain versions."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billwise.llm import near_dedup, personal_data, sharding
from billwise.llm.shingles import word_shingles

from conftest import data_root


def test_words_of_alternating_letters_differ():
    # Polynomial hashes modulo a power of two can't tell these two apart.
    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    owner, hashes = word_shingles([word, other], 4)
    assert owner.tolist() == [0, 1] and hashes[0] != hashes[1]


def test_rows_are_dealt_exactly_beyond_a_billion():
    rows = [4_000_000_000, 0, 1, 5_999_999_999]
    matrix = sharding.communication_matrix(rows, 3)
    assert matrix.sum(axis=1).tolist() == rows
    assert sorted(matrix.sum(axis=0).tolist()) == [3_333_333_333, 3_333_333_333, 3_333_333_334]


@pytest.mark.parametrize("good, bad, n", [(7, 9, 6), (3, 40, 20), (30, 5, 25)])
def test_large_draws_follow_the_hypergeometric_law(monkeypatch, good, bad, n):
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 0)
    rng, draws = np.random.default_rng(1), 20_000
    seen = np.bincount([sharding.hypergeometric(rng, good, bad, n) for _ in range(draws)], minlength=good + 1)
    for k in range(good + 1):
        p = math.comb(good, k) * (math.comb(bad, n - k) if n >= k else 0) / math.comb(good + bad, n)
        assert abs(seen[k] - draws * p) <= 5 * math.sqrt(draws * p) + 1


def shingle_sets(rows, words):
    out = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if w:
            out[i] = frozenset(tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1)))
    return out


def components(rows, words=4):
    """Lowest id reachable over links, by comparing all pairs."""
    sets = shingle_sets(rows, words)
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            a, b = sets[i], sets[j]
            if 100 * len(a) < 80 * len(b):
                break
            if 100 * (both := len(a & b)) >= 80 * (len(a) + len(b) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def check_components(spark, rows):
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == components(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_near_duplicates_equal_all_pairs(spark, folder):
    docs = spark.read.parquet(f"{data_root() / folder}/documents.parquet")
    check_components(spark, [tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_many_copies_that_are_only_just_alike(spark):
    rng = random.Random(3)
    core = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(400):
        words = list(core)
        for _ in range(rng.randint(2, 9)):
            # Edits often fall on the same places, so that some texts are alike only by what they changed.
            at = rng.choice([10, 30, 50, 70, 90, 110, rng.randrange(len(words))])
            words[at : at + 1] = rng.choice([[], [f"e{rng.randint(0, 3)}"], [f"x{i}", "y"]])
        rows.append((i, " ".join(words)))
    check_components(spark, rows)


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_base_spans(text):
    found = []
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    for rank, (pattern, holds) in enumerate(rules):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "") if holds(m[0])]
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.read.parquet(f"{data_root() / 'odd'}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.find_personal_data(docs, keep=["doc_id"]).collect()}
    assert got == {i: plain_base_spans(t) for i, t in rows} and any(got.values())


def test_text_with_very_many_emails(spark):
    # The addresses are made up for the test.
    docs = spark.range(1).select(F.repeat(F.lit("é a1@b.co "), 100_000).alias("text"), F.lit("own").alias("spans"), F.lit(7).alias("row"))
    row = personal_data.redact_personal_data(docs).first()
    assert (row.text, row.spans, row.row) == ("é <email> " * 100_000, "own", 7)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = np.random.default_rng(4)
    parts = ["lo", "mi", "ter", "na", "ve", "sol", "ka", "bri"]
    texts = [" ".join("".join(w) for w in rng.choice(parts, (200, 3))) for _ in range(3)]
    texts = [f"The people of {k} said that this is what they have: {t}." for k, t in enumerate(texts)]
    rows = [(0, texts[0]), (1, texts[1]), (2, texts[1]), (3, "short"), (4, None), (5, texts[2])]
    df = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[2])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = df
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == df.columns, name
    assert {r.doc_id for r in docs.collect()} == {0, 1}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1}
