"""Places of pattern matches in texts, by Spark's own functions, in time that grows with the text and not faster.

Places count code points from 0, ends exclusive. A lambda of Spark computes
its whole body for every element, so values that a body needs are bound to a
variable first, and totals over many elements come from ``running``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FAR = 2**31 - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, what ``combine`` makes of it and all elements before it.

    Each step takes in the element 1, 2, 4, 8 ... places before, so n elements take log(n) steps.
    """
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(
        steps,
        values,
        lambda acc, step: F.transform(
            acc, lambda x, i: F.when(i >= step, combine(x, F.get(acc, i - step))).otherwise(x)
        ),
    )


def matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern``: array of (start, end, match, before), ``before`` being the text since the last match."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")

    def placed(found: Column) -> Column:
        pairs = F.zip_with(
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
            found,
            lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match"), gap.alias("before")),
        )
        return bound(
            pairs,
            lambda p: F.zip_with(
                p,
                running(F.transform(p, lambda m: m["gap"] + m["size"]), lambda a, b: a + b),
                lambda m, end: F.struct((end - m["size"]).alias("start"), end.alias("end"), m["match"], m["before"]),
            ),
        )

    return bound(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none),
    )


def apart_from(spans: Column, others: Column) -> Column:
    """The elements of ``spans`` that overlap none of ``others``; both have ``start`` and ``end``, and the rest is kept."""

    def judged(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(s["span"].isNull(), s["end"]).otherwise(0)), F.greatest)
        nexts = F.reverse(
            running(F.transform(F.reverse(both), lambda s: F.when(s["span"].isNull(), s["start"]).otherwise(_FAR)), F.least)
        )
        return F.transform(
            F.filter(F.arrays_zip(both.alias("s"), ends.alias("reach"), nexts.alias("next")), _is_apart), lambda z: z["s"]["span"]
        )

    def _is_apart(z: Column) -> Column:
        s = z["s"]
        return s["span"].isNotNull() & (z["reach"] <= s["start"]) & (z["next"] >= s["end"])

    # A null of the type that spans have.
    no_span = F.when(F.lit(False), F.get(spans, F.lit(0)))
    marked = F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span"))),
        F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), no_span.alias("span"))),
    )
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(F.sort_array(marked), judged)).otherwise(spans)


def replace_spans(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """``text`` with each of the sorted ``spans`` replaced by its name; one that begins inside another adds none."""
    # Four bytes for each code point, so that a piece is found by its place; the mark in front keeps a leading U+FEFF.
    mark = F.unhex(F.lit("0000FEFF"))

    def piece(raw: Column, start: Column, end: Column) -> Column:
        return F.decode(F.concat(mark, F.substring(raw, start * 4 + 1, (end - start) * 4)), "UTF-32")

    def joined(s: Column) -> Column:
        done = F.transform(s["reach"], lambda _, i: F.when(i > 0, F.get(s["reach"], i - 1)).otherwise(0))
        parts = F.zip_with(
            s["spans"],
            done,
            lambda span, at: F.when(span["start"] >= at, F.concat(piece(s["raw"], at, span["start"]), name(span))).otherwise(""),
        )
        return F.concat(F.array_join(parts, ""), piece(s["raw"], F.array_max(s["reach"]), F.length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    state = F.struct(spans.alias("spans"), reach.alias("reach"), F.encode(text, "UTF-32").alias("raw"))
    return F.when(F.size(spans) > 0, bound(state, joined)).otherwise(text)


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, joined by commas; ``rank`` is the kind's place in ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
