"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. Every text becomes a set of word shingles, its signature and band hashes.
   Texts with equal sets form one class, so exact copies cost one row from here.
2. Classes that share a band hash may be linked. Each class is first compared
   with the class of its bands that meets most others, which connects most copies at one
   comparison each. In bands that still hold several components, texts like that class are
   told apart by what they changed of it, and only others are paired by band.
3. A link counts only if the full sets overlap enough. Links are grouped to
   components, whose lowest document id stands for all.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.common import read_table, stored, text_batches
from billwise.llm.components import connected_components
from billwise.llm.shingles import mix, word_shingles
from billwise.llm.superminhash import band_hashes, signatures

# 40 bands of 5: a pair at a similarity of 0.8 shares no band with a probability of 1e-7.
SIGNATURE = 200
BAND_ROWS = 5
SIMILARITY = 80  # per cent
BITS = ("bits0", "bits1", "bits2", "bits3")


def _set_keys(owner: np.ndarray, hashes: np.ndarray, sets: int) -> list[bytes | None]:
    """A 128-bit fingerprint of each set; null for an empty one."""
    sums = np.zeros((sets, 2), np.uint64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        for k, salt in enumerate((0x51, 0xA7)):
            sums[owner[starts], k] = np.add.reduceat(mix(hashes ^ np.uint64(salt << 40)), starts)
    filled = np.bincount(owner, minlength=sets) > 0
    return [s.tobytes() if f else None for s, f in zip(sums.astype(">u8"), filled)]


def _sketch_task(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in text_batches(batches, 64):
        owner, hashes = word_shingles(texts, words)
        bands = band_hashes(signatures(owner, hashes, len(texts), SIGNATURE), BAND_ROWS).view(np.int64)
        offsets = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array(np.bincount(owner, minlength=len(texts))),
                pa.array(_set_keys(owner, hashes, len(texts)), pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _signature_bits(signature: np.ndarray) -> np.ndarray:
    """The last bit of each component, packed in four 64-bit values: unlike components differ in half of the bits."""
    bits = np.zeros((len(signature), 256), np.uint8)
    bits[:, :SIGNATURE] = signature & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def _most_unlike_bits(similarity: int) -> int:
    """Bits that signatures of linked sets differ in at most: five standard deviations above the mean."""
    p = (1 - similarity / 100) / 2
    return math.ceil(SIGNATURE * p + 5 * math.sqrt(SIGNATURE * p * (1 - p)))


def _sets_task(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for (texts,) in text_batches(batches, 64):
        owner, hashes = word_shingles(texts, words)
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(_set_keys(owner, hashes, len(texts)), pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64))),
                *[pa.array(b) for b in _signature_bits(signatures(owner, hashes, len(texts), SIGNATURE)).T],
            ],
            names=["set_key", "shingles", *BITS],
        )


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap in ``similarity`` per cent of their union at least."""
    one = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def _changes_from_hub(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """For members that have half of their shingles in common with the hub of their band: ``changes``, all others of both.

    ``linked`` tells whether the two are similar enough to be linked.
    """
    one = sets.select("set_key", F.col("shingles").alias("own"))
    two = sets.select(F.col("set_key").alias("hub"), F.col("shingles").alias("of_hub"))
    sizes = F.size("own") + F.size("of_hub")
    return (
        members.join(one, "set_key")
        .join(two, "hub")
        .withColumn("changes", F.concat(F.array_except("own", "of_hub"), F.array_except("of_hub", "own")))
        .where(3 * F.size("changes") <= sizes)
        .select(
            "hub",
            "set_key",
            "root",
            "changes",
            F.size("own").alias("n"),
            ((100 + similarity) * F.size("changes") <= (100 - similarity) * sizes).alias("linked"),
        )
    )


def _like_hub(changes: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that may be linked, of classes that are both like one hub but not both linked to it.

    Such texts share what they have from the hub, so pairs are not sought there
    but among their changes. To be linked, a and b must have a certain number of
    changes in common, by their numbers of changes and shingles. One of them is
    then among any changes of b that leave out fewer than that. The rarest are
    taken, and most of these occur nowhere else.
    """
    c = 100 + similarity
    of_member = W.partitionBy("hub", "set_key").orderBy("times", "change")
    each = changes.select("hub", "set_key", "root", "linked", "n", F.size("changes").alias("all"), F.explode("changes").alias("change"))
    each = each.withColumn("times", F.count(F.lit(1)).over(W.partitionBy("hub", "change")))
    each = each.withColumn("place", F.row_number().over(of_member)).where("times > 1")
    # Of two texts in different components, one at least isn't linked to the hub.
    one, two = each.where("not linked").alias("one"), each.alias("two")
    common = F.floor((c * (F.col("one.all") + F.col("two.all")) - (100 - similarity) * (F.col("one.n") + F.col("two.n"))) / (2 * c))
    return (
        one.join(two, ["hub", "change"])
        .where("one.set_key <> two.set_key and one.root <> two.root")
        .where(F.col("two.place") <= F.col("two.all") - common)
        .select(F.least("one.set_key", "two.set_key").alias("a"), F.greatest("one.set_key", "two.set_key").alias("b"))
        .distinct()
    )


def _unlike_hub(apart: DataFrame, changes: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that may be linked, of classes that share a band and of which one at least is unlike its hub."""
    like = changes.select("hub", "set_key", F.lit(True).alias("like"))
    rows = apart.join(like, ["hub", "set_key"], "left").withColumn("like", F.coalesce("like", F.lit(False)))
    left, right = rows.where("not like").alias("l"), rows.alias("r")
    # Texts that share one common passage meet in many bands. Their signatures tell them apart before a pair is made.
    unlike = sum((F.bit_count(F.col(f"l.{b}").bitwiseXOR(F.col(f"r.{b}"))) for b in BITS), F.lit(0))
    return (
        left.join(right, "band")
        .where("(r.like or l.set_key < r.set_key) and l.root <> r.root")
        .where((100 * F.least("l.n", "r.n") >= similarity * F.greatest("l.n", "r.n")) & (unlike <= _most_unlike_bits(similarity)))
        .select(F.least("l.set_key", "r.set_key").alias("a"), F.greatest("l.set_key", "r.set_key").alias("b"))
    )


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is ``similarity`` per cent or more. ``component_id``
    is the lowest document id that links lead to, itself included, and ``kept``
    marks the document that has it. A text that is null or has no words has an
    empty set and is linked with nothing. Rows without an id take the component
    of their text and are not kept where another row has an id.
    """
    sketches = stored(
        docs.select("doc_id", "text").mapInArrow(
            functools.partial(_sketch_task, words=words),
            "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>",
        ),
        "sketches",
    )
    members = sketches.where("set_key is not null")
    classes = members.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    # Bands with at least two classes. Singles, by far the most, end here.
    same_band = W.partitionBy("band")
    bands = stored(
        classes.select("set_key", "first_id", "n", F.explode("bands").alias("band"))
        .withColumn("low", F.min("set_key").over(same_band))
        .withColumn("top", F.max("set_key").over(same_band))
        .withColumn("size", F.count(F.lit(1)).over(same_band))
        .where("top <> low")
        .drop("top", "low"),
        "bands",
    )
    wanted = bands.select("set_key", F.coalesce("first_id", F.lit(-1)).alias("_id")).distinct()
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "text")
    sets = stored(
        texts.join(wanted.select("_id").distinct().hint("merge"), "_id", "left_semi")
        .select("text")
        .mapInArrow(functools.partial(_sets_task, words=words), "set_key binary, shingles array<bigint>, " + ", ".join(f"{b} bigint" for b in BITS))
        .where("set_key is not null")
        .groupBy("set_key")
        .agg(*[F.first(c).alias(c) for c in ("shingles", *BITS)]),
        "shingle-sets",
    )
    # The text that others were made from shares more bands with them than they do with each other: it is the hub.
    met = bands.groupBy("set_key").agg(F.struct(F.sum("size").alias("met"), "set_key").alias("rank"))
    hubs = bands.join(met, "set_key").select("band", "set_key", "rank")
    best = hubs.groupBy("band").agg(F.max("rank").alias("hub"))
    to_hub = (
        hubs.join(best, "band").groupBy(F.col("set_key").alias("a")).agg(F.max("hub")["set_key"].alias("b")).where("a <> b")
    )
    links = stored(_confirmed(to_hub, sets, similarity), "near-links")
    roots = connected_components(links)
    # What the hubs left apart: classes of one band in different components.
    apart = bands.join(roots, bands["set_key"] == roots["node"], "left").select(
        "band", "set_key", "n", F.coalesce("root", "set_key").alias("root")
    )
    apart = apart.withColumn("low", F.min("root").over(same_band)).withColumn("top", F.max("root").over(same_band))
    apart = apart.where("top <> low").drop("top", "low").join(best.select("band", F.col("hub")["set_key"].alias("hub")), "band")
    apart = stored(apart.join(sets.select("set_key", *BITS), "set_key"), "apart")
    changes = stored(_changes_from_hub(apart.select("hub", "set_key", "root").distinct(), sets, similarity), "hub-changes")
    rest = _unlike_hub(apart, changes, similarity).union(_like_hub(changes, similarity)).distinct()
    to_hub = changes.where("linked").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    links = links.union(to_hub).union(_confirmed(rest, sets, similarity))
    roots = stored(connected_components(links), "near-roots")
    of_class = (
        members.groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"))
        .join(roots, F.col("set_key") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    lowest = of_class.groupBy("root").agg(F.min("first_id").alias("component"))
    of_class = of_class.join(lowest, "root").select("set_key", "component")
    # A text without words stands for itself.
    component = F.coalesce("component", "doc_id")
    return sketches.drop("bands").join(of_class, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
