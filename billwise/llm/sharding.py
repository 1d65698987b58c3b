"""Uniform shuffle of rows into shards of exact size, by a hypergeometric communication matrix.

In a uniform shuffle, how many rows of each input partition go to each shard
follows a multivariate hypergeometric law. Drawing those counts first makes
shard sizes exact. Rows are then permuted within their partition, dealt by
the counts, exchanged, and permuted again within their shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.common import read_table, stored

SEED = 20260728
# monotonically_increasing_id() keeps the partition above this many bits of row number.
_ROW_BITS = 33
# Rows that one task of the second permutation handles.
CELL_ROWS = 100_000
# numpy draws from fewer rows than this.
NUMPY_ROWS = 10**9


def communication_matrix(rows: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Rows that each partition sends to each shard, for a uniform shuffle into near-equal shards.

    Shard sizes differ by one at most. Row p sums to ``rows[p]``.
    """
    total = sum(rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    rng = np.random.default_rng(seed)
    out = np.zeros((len(rows), shards), np.int64)
    for p, n in enumerate(rows):
        out[p] = _draw(rng, room, n)
        room -= out[p]
    return out


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows, drawn without putting back, are among the ``good`` ones.

    Beyond NUMPY_ROWS, draws with putting back are
    made until one is accepted, each with the ratio of its two probabilities.
    """
    total = good + bad
    if total < NUMPY_ROWS:
        return int(rng.hypergeometric(good, bad, n))
    if 2 * n > total:
        return good - hypergeometric(rng, good, bad, total - n)
    p = good / total

    def ratio(k: int) -> float:
        """Logarithm of the ratio, but for a constant."""
        if not max(0, n - bad) <= k <= min(n, good):
            return -math.inf
        ways = math.lgamma(good - k + 1) + math.lgamma(bad - n + k + 1)
        return -ways - k * math.log(p) - (n - k) * math.log1p(-p)

    # The ratio is highest next to this count.
    top = math.floor(p * (n - 1))
    highest = max(ratio(k) for k in range(top - 1, top + 3))
    while True:
        k = int(rng.binomial(n, p))
        if math.log(1 - rng.random()) <= ratio(k) - highest:
            return k


def _draw(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """Multivariate hypergeometric counts, one shard at a time."""
    out, rest = np.zeros_like(room), int(room.sum())
    for s, size in enumerate(room.tolist()):
        rest -= size
        if n and size:
            # The last shard with room takes what is left.
            out[s] = n if not rest else hypergeometric(rng, size, rest, n)
            n -= int(out[s])
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, whatever the rows hold; null and
    repeated rows count like others. The input is stored first, which fixes
    every row's partition, so a retried task deals its rows as before. The
    driver holds one count per partition and shard. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    # The random order is stored with the rows; a hash of the row number gives it without a random state.
    base = df.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id())
    rows = stored(base, "shard-input")
    part = F.shiftright("_row", _ROW_BITS)
    sizes = {r["p"]: r["n"] for r in rows.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in order], shards, seed)
    ends = df.sparkSession.createDataFrame(
        [(int(p), [int(x) for x in np.cumsum(m)]) for p, m in zip(order, matrix, strict=True)],
        "_part bigint, _ends array<bigint>",
    )
    # First permutation: the row's place in a random order of its partition decides its shard. Only row numbers move.
    place = F.row_number().over(W.partitionBy("_part").orderBy(F.xxhash64("_row", F.lit(seed)), "_row"))
    cells = max(1, -(-sum(sizes.values()) // (shards * CELL_ROWS)))
    dealt = (
        rows.select("_row", part.alias("_part"))
        .withColumn("_place", place)
        .join(ends, "_part")
        .select(
            "_row",
            F.size(F.filter("_ends", lambda e: e < F.col("_place"))).alias("shard"),
            F.pmod(F.xxhash64("_row", F.lit(seed + 1)), F.lit(cells)).alias("_cell"),
        )
    )
    dealt = stored(dealt, "shard-deal")
    # Second permutation: shards are cut into random cells, and a cell's slots follow those of the cells before it.
    first = (
        dealt.groupBy("shard", "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(W.partitionBy("shard").orderBy("_cell")) - F.col("_n"))
        .drop("_n")
    )
    within = F.row_number().over(W.partitionBy("shard", "_cell").orderBy(F.xxhash64("_row", F.lit(seed + 2)), "_row"))
    slots = (
        dealt.withColumn("_within", within)
        .join(first, ["shard", "_cell"])
        .select("_row", "shard", (F.col("_before") + F.col("_within") - 1).alias("slot"))
    )
    # The exchange: rows move to their shards at every size, so that no plan depends on a table's size.
    return rows.join(slots.hint("merge"), "_row").drop("_row")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and a checksum of its text.

    Shards hold equal numbers of rows, which is the law named in ``law``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents").select("doc_id", "text"), shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
