"""Text operators against plain versions of the same rules, on small tables that include odd rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwise.llm import (
    decontamination,
    frame_codec,
    language_id,
    near_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sharding,
    token_files,
)
from billwise.llm.tokens import WordEncoder, tokenizer_path, word_encoder

WORDS = re.compile("[^\x20\x09-\x0D]+")


def made_up_text(seed, n, vocabulary=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in rng.integers(0, vocabulary, n))


def edited(text, every):
    words = text.split()
    words[::every] = [w + "x" for w in words[::every]]
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    long = made_up_text(1, 600)
    return [
        (0, long),
        (1, long),
        (2, edited(long, 300)),
        (3, edited(long, 7)),
        (4, None),
        (5, ""),
        (6, "one two"),
        (7, "One  TWO\n"),
        (8, made_up_text(2, 300) + " " + " ".join(long.split()[100:180])),
        (9, "é😀 " * 300),
        (10, "a" * 5000),
        (11, made_up_text(3, 20_000)),
        (12, "  \n\t "),
        (13, "x y z\n" * 80),
        (13, "x y z\n" * 80),
        (None, "a row without an id, which has some words"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns carry names that the operators use themselves.
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns({"shard": F.lit("s"), "kept": F.lit(1), "spans": F.lit(2), "band": F.lit(3)}).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")


def test_word_encoder_equals_whole_texts(rows):
    encoder = word_encoder(tokenizer_path())
    texts = [t for _, t in rows] + ["A <|endoftext|>b IT'S  \tz\r\n Ä̈ ́x İstanbul ΣΑΣ <|ENDOFTEXT|>"]
    assert encoder.by_word
    assert encoder.encode(texts) == [encoder._ids(t or "").tobytes() for t in texts]


def test_word_encoder_on_mixed_characters():
    """Made-up words of letters, marks, digits and characters that change when they are normalised."""
    encoder = WordEncoder(tokenizer_path(), max_words=500)
    letters = list("abcXYZ'.,%(<|>0159 \n\t-_=éßÉñΣσςİıÅ가क़Ω中ﬁǅʰªº²½😀") + ["e\u0301", "\u212a", "\u1100\u1161", "\U00031350"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(letters, n)) for n in rng.integers(0, 40, 4000)]
    for at in range(0, len(texts), 200):
        part = texts[at : at + 200]
        assert encoder.encode(part) == [encoder._ids(t).tobytes() for t in part]


def test_packing_places_every_id_once(docs, rows):
    pieces = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    lengths = pieces.groupby("sequence_id")["length"]
    assert (pieces.offset == lengths.cumsum() - pieces.length).all()
    assert all(n & (n - 1) == 0 and n <= 2048 for n in lengths.sum())
    encoder, got = word_encoder(tokenizer_path()), Counter()
    for p in pieces.sort_values(["doc_id", "start"]).itertuples():
        got[p.doc_id if p.doc_id == p.doc_id else None] += p.length
    want = Counter()
    for doc_id, text in rows:
        want[doc_id] += len(encoder.encode([text])[0]) // 4 + 1
    assert got == want


def test_packing_of_nothing(empty):
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, [0, 2**32 - 1] * 600, list(range(5000))])
def test_frame_codec_round_trip(ids):
    ids = np.array(ids, np.uint32)
    blocks = frame_codec.encode_blocks(ids)
    starts = np.cumsum([0] + [len(b) for b in blocks])[:-1]
    if len(ids):
        assert (frame_codec.decode_blocks(b"".join(blocks), starts, len(ids)) == ids).all()


def test_token_files_round_trip(spark, docs, rows, tmp_root):
    files = token_files.write_token_files(docs, f"file://{tmp_root}/tokens")
    got = token_files.read_token_files(spark, files).orderBy("start").collect()
    encoder, at = word_encoder(tokenizer_path()), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for r, (doc_id, text) in zip(got, order, strict=True):
        ids = encoder.encode([text])[0] + (2).to_bytes(4, "little")
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, at, len(ids) // 4, ids)
        at += r.n_tokens


def test_shards_have_exact_sizes_and_gapless_slots(docs, empty):
    got = sharding.shuffle_into_shards(docs, 5).select("doc_id", "shard", "slot").toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_communication_matrix_sums():
    rows = [100, 0, 7, 5000]
    matrix = sharding.communication_matrix(rows, 8)
    assert matrix.sum(axis=1).tolist() == rows and np.ptp(matrix.sum(axis=0)) <= 1


def test_quality_statistics(docs, rows):
    got = {r.doc_id: r for r in quality_rules.measure_documents(docs).collect()}
    for doc_id, text in rows:
        text = text or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rule_order_never_changes_the_verdict(rows):
    texts = [t for _, t in rows]
    fitted = quality_rules.order_rules(texts)
    plain = quality_rules.Cascade(quality_rules.RULES)
    assert [fitted.keeps(quality_rules.Text(t)) for t in texts] == [plain.keeps(quality_rules.Text(t)) for t in texts]


def shingles(text, n):
    w = WORDS.findall((text or "").lower())
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates(docs, rows, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    sets = {d: shingles(t, 4) for d, t in rows if d is not None}
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                    component[a] = component[b] = min(component[a], component[b])
    assert {d: v for d, v in got.items() if d is not None} == {
        d: (len(s), component[d], component[d] == d) for d, s in sets.items()
    }
    assert near_dedup.near_duplicates(empty).count() == 0


def test_chain_of_near_duplicates_is_one_component(spark):
    # Each text differs from the next a little, and from the last a lot.
    words = made_up_text(9, 400, 10**6).split()
    chain = [(k, " ".join(words[20 * k :] + [f"n{i}" for i in range(20 * k)])) for k in range(8)]
    got = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_spans(docs, rows):
    window, texts = 200, [(t or "").encode() for _, t in rows]
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    want = Counter()
    for (doc_id, _), t in zip(rows, texts):
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - window + 1):
            if counts[t[i : i + window]] > 1:
                cut[i : i + window] = True
        want[doc_id, int(cut.sum()), np.frombuffer(t, np.uint8)[~cut].tobytes()] += 1
    got = Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect())
    assert got == want


def test_decontamination(spark):
    items = [(1, "what is the name of the tallest hill in the valley? it is the old stone hill"), (2, None), (3, "")]
    clean = made_up_text(4, 3000)
    # A made-up leak in the middle of a long text, and half of the same item.
    texts = [(1, clean), (2, clean + " " + items[0][1].upper() + " " + clean), (3, items[0][1][:40]), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(2, 1)]
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {1, 3, 4, 5}
    assert decontamination.find_leaks(docs, benchmark.where("item_id > 1")).count() == 0


def test_a_question_without_its_answer_is_no_leak(spark):
    question = made_up_text(8, 60)
    # Made-up items: an answer of two words and one of the whole item.
    benchmark = spark.createDataFrame([(1, question + "? forty two."), (2, made_up_text(9, 30))], "item_id bigint, text string")
    texts = [(1, question + "? unknown, sorry."), (2, question + "? forty two!"), (3, "so: " + made_up_text(9, 30) + " end")]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark)
    assert {(r.doc_id, r.item_id): r.answer_overlap for r in found.collect()} == {(2, 1): 0.5, (3, 2): 1.0}


def test_index_search_equals_full_scores():
    items = [made_up_text(k, 30, 60).split() for k in range(700)]
    index = decontamination.ItemIndex(items)
    for k in range(0, 700, 50):
        terms = {index.terms[w] for w in made_up_text(k, 45, 60).split() if w in index.terms}
        score = np.zeros(len(items))
        for t in terms:
            score[index.postings[t].items] += index.postings[t].parts
        got = dict(index.search(terms, 0.6))
        assert set(got) == set(np.flatnonzero(score >= 0.6).tolist())


# Personal data below is made up for the tests.
PERSONAL = [
    ("a@b.c_d@e.f x@y..z", "<email><email> x@y..z"),
    ("at 1.2.3.4.5 and 256.1.1.1", "at <ip>.5 and 256.1.1.1"),
    ("4111 1111 1111 1111, 4111111111111112", "<card>, 4111111111111112"),
    ("é😀 +1 (234) 567-8901.", "é😀 <phone>."),
    ("1" * 3000, "1" * 3000),
    ("", ""),
    (None, None),
]


def test_personal_data_is_redacted(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PERSONAL)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert got == {i: t for i, (_, t) in enumerate(PERSONAL)}


def test_secrets_are_found_and_plain_codes_left(spark):
    secret = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = [f'token = "{secret[k:]}{secret[:k]}" end' for k in range(20)]
    texts += [f"order number{k}abcdefghijk was sent" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert got == {k: int(k < 20) for k in range(40)}


def labelled_languages(n):
    # Made-up languages: words over different letters.
    rng = np.random.default_rng(0)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    for k in range(n):
        lang = sorted(letters)[k % 3]
        yield k, " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(40)), lang


def test_language_of_held_out_texts(spark, empty):
    docs = spark.createDataFrame(list(labelled_languages(240)), "doc_id bigint, text string, lang string")
    net = language_id.fit_languages(docs.where("doc_id < 180"))
    new = docs.where("doc_id >= 180").unionByName(
        spark.createDataFrame([(900, None, None), (901, "12 !", None)], docs.schema)
    )
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(new, net).collect()}
    assert got.pop(900) == got.pop(901) == ("und", 0.0)
    want = {d: g for d, _, g in labelled_languages(240)}
    assert sum(got[d][0] == want[d] for d in got) >= 58
    assert language_id.fit_languages(empty) is None


def test_languages_are_learned_from_the_ends_of_long_texts(spark):
    # Made-up texts that start alike for longer than all pieces together, each twice.
    same = "zz " * 2000
    rows = [(k, same + text * 40, lang) for k, text, lang in labelled_languages(90)]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string, lang string")
    net = language_id.fit_languages(docs)
    new = spark.createDataFrame([(k, t) for k, t, _ in labelled_languages(120) if k >= 90], "doc_id bigint, text string")
    want = {k: g for k, _, g in labelled_languages(120)}
    got = language_id.predict_languages(new, net).collect()
    assert len(got) == 30 and sum(r.lang_pred == want[r.doc_id] for r in got) >= 28


def test_quality_of_held_out_texts(spark):
    good = [(k, made_up_text(k, 80), 1) for k in range(0, 200, 2)]
    bad = [(k, "### ".join(made_up_text(k, 80).split()), 0) for k in range(1, 200, 2)]
    table = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit_quality(table, table.where("doc_id < 150").select("doc_id", "quality"))
    new = table.where("doc_id >= 150").select("doc_id", "text").union(spark.createDataFrame([(999, None)], "doc_id bigint, text string"))
    got = {r.doc_id: r for r in quality_classifier.score_quality(new, model).collect()}
    assert 0 <= got.pop(999).score <= 1
    assert all(r.predicted == 1 - d % 2 for d, r in got.items())


def test_checksum_of_ids_reads_them_as_little_endian():
    assert zlib.crc32(word_encoder(tokenizer_path()).encode([""])[0] + (1).to_bytes(4, "little")) == zlib.crc32(b"\1\0\0\0")
