"""Positions of pattern matches, as column expressions without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"
#: Long lists are worked through in parts of this size, as growing a list copies it.
PART = 64
#: Code points in each piece of a text that excerpts are taken from.
PIECE = 256


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or the like of a list of integers, ``combine`` being associative."""

    def scan(part: Column) -> Column:
        def add(done: Column, n: Column) -> Column:
            return F.concat(done, F.array(F.when(F.size(done) > 0, combine(F.element_at(done, -1), n)).otherwise(n)))

        return F.aggregate(part, F.array().cast("array<int>"), add)

    def join(parts: Column) -> Column:
        totals = scan(F.transform(parts, lambda part: F.element_at(part, -1)))
        carried = lambda before, part, i: F.when(
            i > 0, given(F.get(before, i - 1), lambda total: F.transform(part, lambda n: combine(total, n)))
        ).otherwise(part)
        return given(totals, lambda before: F.flatten(F.transform(parts, lambda part, i: carried(before, part, i))))

    def split(all_numbers: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(all_numbers), F.lit(PART))
        return given(F.transform(first, lambda at: scan(F.slice(all_numbers, at, F.lit(PART)))), join)

    return given(numbers, lambda n: F.when(F.size(n) > 0, split(n)).otherwise(n))


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java pattern: start, end (exclusive) and value.

    Positions count code points. The texts between the matches give them:
    a match starts where everything before it ends. The pattern must not
    match an empty string.
    """

    def place(values: Column) -> Column:
        lengths = F.zip_with(
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)),
            values,
            lambda before, value: F.char_length(before) + F.char_length(value),
        )
        span = lambda value, end: F.struct(
            (end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")
        )
        return F.zip_with(values, running(lengths, lambda a, b: a + b), span)

    found = given(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def pieces_of(text: Column) -> Column:
    """The text cut into pieces of PIECE code points, for ``excerpt``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))


def excerpt(pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` (exclusive), without reading the text up to there."""
    first = F.floor(start / PIECE).cast("int")
    held = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * PIECE + 1, F.greatest(end - start, F.lit(0)))


def of_kind(spans: Column, kind: str, order: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def apart(spans: Column, others: Column) -> Column:
    """For each span, whether it overlaps none of ``others``.

    Both are put in one list by start. A span overlaps another before it if the
    furthest end so far lies beyond its start, and one after it if the next
    start comes before its end.
    """
    far = F.lit(2**31 - 1)

    def entries(items: Column, own: int) -> Column:
        return F.transform(
            items,
            lambda s, i: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), i.alias("at")),
        )

    def judge(merged: Column) -> Column:
        ends = running(F.transform(merged, lambda e: F.when(e["own"] == 0, e["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(merged), lambda e: F.when(e["own"] == 0, e["start"]).otherwise(far))
        clear = F.zip_with(merged, ends, lambda e, end: end <= e["start"])
        open_after = F.zip_with(merged, F.reverse(running(starts, F.least)), lambda e, start: start >= e["end"])
        free = F.zip_with(clear, open_after, lambda a, b: a & b)
        answers = F.zip_with(merged, free, lambda e, f: F.when(e["own"] == 1, F.struct(e["at"].alias("at"), f.alias("free"))))
        return F.transform(F.array_sort(F.filter(answers, lambda x: x.isNotNull())), lambda x: x["free"])

    merged = F.array_sort(F.concat(entries(others, 0), entries(spans, 1)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), given(merged, judge)).otherwise(
        F.transform(spans, lambda s: F.lit(True))
    )


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return given(apart(spans, others), lambda free: F.filter(spans, lambda s, i: F.get(free, i)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
