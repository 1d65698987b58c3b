"""Declarative data checks. Each returns its violations, so empty means pass.

Row-level checks can also be counted together in one pass over a table with
``count_violations``, which is how a suite of many checks stays one scan per
table instead of one scan per check.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.functions.text import col_of, is_valid_email
from billwise.operators.joins import salted_join


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL ('' is not NULL)."""
    return df.filter(F.col(col).isNull())


ROWS_PER_TASK = 1_000_000


def spread_by_key(df: DataFrame, key: str, rows: int | None) -> DataFrame:
    """``df`` dealt by ``key`` over enough tasks that each groups about ``ROWS_PER_TASK`` of the ``rows``.

    Grouping by a nearly unique key holds every row of a task in memory, so the
    number of tasks has to follow the number of rows. With ``rows`` None, Spark
    chooses it.
    """
    if rows is None:
        return df
    tasks = max(math.ceil(rows / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, key)


def check_unique(df: DataFrame, col: str, value_col: str = "value", rows: int | None = None) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its ``occurrences``.

    Give the rough number of ``rows`` of a large table, see ``spread_by_key``.
    """
    return (
        spread_by_key(df.filter(F.col(col).isNotNull()), col, rows)
        .groupBy(F.col(col).alias(value_col))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per key tuple held by more than one row; NULLs group together.

    Grouping by the tuple as one value puts a shuffle between the partial and
    the full counts, even where rows already lie together by one of the
    columns, so no task holds both in memory.
    """
    return (
        df.groupBy(F.struct(*cols).alias("_key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("_key.*", "occurrences")
    )


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str], value_col: str = "value") -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match), with its count."""
    c = F.col(col)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias(value_col))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def range_violation(c: str | Column, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """True when the value is out of bounds; NULL values pass."""
    col = col_of(c)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | ((col < min_value) if inclusive else (col <= min_value))
    if max_value is not None:
        cond = cond | ((col > max_value) if inclusive else (col >= max_value))
    return col.isNotNull() & cond


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the bounds; NULL passes."""
    return df.filter(range_violation(col, min_value, max_value, inclusive))


def check_relationship(
    child: DataFrame, col: str, parent: DataFrame, field: str, hot_keys: Sequence = (), buckets: int = 32
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value exactly.

    The parent keys are reduced to distinct values first, then anti-joined;
    child rows of ``hot_keys`` are salted over ``buckets`` tasks.
    """
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return salted_join(child.filter(F.col(col).isNotNull()), keys, col, "_parent_key", "left_anti", hot_keys, buckets)


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL result passes."""
    return df.filter(predicate == F.lit(False))


def check_valid_email(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that do not have the email shape (whole value, case kept)."""
    return df.filter(F.col(col).isNotNull() & ~is_valid_email(col))


def count_violations(df: DataFrame, checks: Mapping[str, Column], name_col: str = "check_name") -> DataFrame:
    """Count many row-level violations in one pass: one row per check with ``failures``.

    ``checks`` maps a check name to a boolean Column that is true on a failing
    row. All counts come from a single aggregation over ``df``.
    """
    names = list(checks)
    counts = df.agg(*[F.count_if(F.coalesce(checks[n], F.lit(False))).alias(f"_c{i}") for i, n in enumerate(names)])
    pairs = F.array(
        *[F.struct(F.lit(n).alias(name_col), F.col(f"_c{i}").cast("bigint").alias("failures")) for i, n in enumerate(names)]
    )
    return counts.select(F.inline(pairs))


REPEAT_CHUNK = 65536


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times, without building one huge array per row.

    Rows are first expanded into chunks of at most ``chunk`` repeats and the
    chunks spread across tasks, then each chunk is expanded. No task holds an
    array longer than ``max(chunk, count / chunk)`` elements.
    """
    n = F.col(count_col)
    chunks = df.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk")
    ).repartition("_chunk", *[c for c in df.columns if c != count_col])
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    return chunks.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i")).drop(
        "_chunk", "_i", count_col
    )


def multiset_difference(
    left: DataFrame,
    right: DataFrame,
    key: str,
    missing: str = "missing",
    extra: str = "extra",
    out_key: str = "id",
    rows: int | None = None,
) -> DataFrame:
    """Compare two key columns as multisets, NULL equal to NULL.

    Emits ``(missing, key)`` once per occurrence in ``left`` beyond its count in
    ``right`` and ``(extra, key)`` once per occurrence in ``right`` beyond
    ``left``. One signed count per key replaces two EXCEPT ALL passes; rows are
    expanded only for the excess, in bounded chunks. Give the rough number of
    ``rows`` of two large sides, see ``spread_by_key``.
    """
    signed = left.select(F.col(key).alias(out_key), F.lit(1).alias("_d")).unionByName(
        right.select(F.col(key).alias(out_key), F.lit(-1).alias("_d"))
    )
    net = spread_by_key(signed, out_key, rows).groupBy(out_key).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    problem = F.when(F.col("_net") > 0, F.lit(missing)).otherwise(F.lit(extra))
    excess = net.select(problem.alias("problem"), F.col(out_key), F.abs(F.col("_net")).cast("bigint").alias("_n"))
    return repeat_rows(excess, "_n")


def matching_pairs(
    left: DataFrame, right: DataFrame, key: str, label: str = "both", out_key: str = "id", rows: int | None = None
) -> DataFrame:
    """``(label, key)`` once per pair of a left row and a right row with an equal non-NULL key.

    Counts are taken per key on each side first, so the pairs are generated
    from two numbers rather than by a join that would repeat both sides. Give
    the rough number of ``rows`` of two large sides, see ``spread_by_key``.
    """
    sides = left.select(F.col(key).alias(out_key), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(key).alias(out_key), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = (
        spread_by_key(sides.filter(F.col(out_key).isNotNull()), out_key, rows)
        .groupBy(out_key)
        .agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
        .filter((F.col("_nl") > 0) & (F.col("_nr") > 0))
    )
    pairs = counts.select(
        F.lit(label).alias("problem"), F.col(out_key), (F.col("_nl") * F.col("_nr")).cast("bigint").alias("_n")
    )
    return repeat_rows(pairs, "_n")


def status_of(failures: Column, severity: str) -> Column:
    """'pass' when there are no failures, else the severity."""
    return F.when(failures > 0, F.lit(severity)).otherwise(F.lit("pass"))


def check_summary(results: DataFrame) -> DataFrame:
    """Pass, warn and error totals over check results with a ``status`` column."""
    s = F.col("status")
    return results.agg(
        F.count_if(s == "pass").cast("bigint").alias("passed"),
        F.count_if(s == "warn").cast("bigint").alias("warned"),
        F.count_if(s == "error").cast("bigint").alias("errored"),
    )
