"""Equi-joins that stay balanced when a few keys hold a large share of one side.

A usage-billed subscription can carry a third of all invoices. In a plain
shuffle join every row of that key lands in one task. ``salted_join`` spreads
the rows of the known hot keys of the large side over ``buckets`` salt
values and replicates the other side's rows of those keys once per bucket, so
each bucket joins a slice of the hot key. Rows of other keys join as usual.
The result is exactly the plain join for any salt values, because every
large-side row still meets every matching row of the other side once.

The other side is hashed, so a task holds only its share of the small side in
memory and streams the large side past it, however many rows one key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALT_OTHER = "_salt_other"


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    hot_keys: Sequence,
    buckets: int,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``, hot keys split over buckets.

    ``how`` is one of the joins that are decided per ``big`` row: ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. Each salted ``big`` row meets all
    of its ``small`` matches in its own bucket, so every one of these gives the
    plain join's rows. With no hot keys this is the plain join. The salt is a
    hash of the row, so a retried task gives every row the same bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join keeps rows of the large side; {how!r} is not supported")
    cond_plain = big[big_key] == small[small_key]
    if not hot_keys or buckets <= 1:
        return big.join(small.hint("shuffle_hash"), cond_plain, how)
    hot = list(hot_keys)
    big_salted = big.withColumn(
        SALT,
        F.when(F.col(big_key).isin(hot), F.pmod(F.xxhash64(*big.columns), F.lit(buckets)).cast("int")).otherwise(F.lit(0)),
    )
    small_salted = small.withColumn(
        SALT_OTHER,
        F.explode(
            F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    cond = (big_salted[big_key] == small_salted[small_key]) & (big_salted[SALT] == small_salted[SALT_OTHER])
    joined = big_salted.join(small_salted.hint("shuffle_hash"), cond, how)
    return joined.drop(SALT, SALT_OTHER) if how in ("inner", "left") else joined.drop(SALT)
