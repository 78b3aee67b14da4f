"""Places of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.llm.common import bind

SPAN = "array<struct<start:bigint,end:bigint,found:string,before:string>>"


def running_totals(numbers: Column, add: Callable[[Column, Column], Column] =
                   lambda total, x: total + x) -> Column:
    """Sum of the numbers before each place, for an array of numbers that are
    not negative; or their greatest, if ``add`` is ``F.greatest``.

    Sums are built block by block, as growing an array copies it.
    """
    zero = F.lit(0).cast("long")

    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda a, x: F.concat(
            a, F.array(add(F.element_at(a, -1), x))))

    def blocks(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        parts = F.transform(F.sequence(F.lit(0), size - 1),
                            lambda k: F.slice(values, k * size + 1, size))
        totals = F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, x: add(a, x)))
        return bind(sums(totals, zero), lambda base: F.flatten(F.transform(
            parts, lambda p, k: F.slice(sums(p, F.get(base, k)), F.lit(1), F.size(p)))))
    return F.when(F.size(numbers) == 0, F.array().cast("array<bigint>")).otherwise(
        bind(numbers, blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, none overlapping.

    Each has its ``start`` and ``end`` in code points (end exclusive), the
    text ``found`` and up to 80 characters that stand ``before`` it, reaching
    back over two earlier matches.  The pattern must not match an empty text.
    """
    none = F.array().cast(SPAN)

    def located(found: Column) -> Column:
        def joined(gaps: Column) -> Column:
            steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                               lambda g, m: (F.char_length(g) + F.char_length(m))
                               .cast("long"))
            return bind(running_totals(steps), lambda before: F.transform(
                found, lambda m, i: span(m, gaps, i, F.get(before, i))))

        def span(m: Column, gaps: Column, i: Column, before: Column) -> Column:
            start = before + F.char_length(F.get(gaps, i))
            near = F.concat_ws("", *[F.right(F.get(texts, i - back), F.lit(80))
                                     for back in (2, 1) for texts in (gaps, found)],
                               F.right(F.get(gaps, i), F.lit(80)))
            return F.struct(start.cast("long").alias("start"),
                            (start + F.char_length(m)).cast("long").alias("end"),
                            m.alias("found"), F.right(near, F.lit(80)).alias("before"))
        return F.when(F.size(found) == 0, none).otherwise(
            bind(F.split(text, pattern), joined))
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def labelled(spans: Column, kind: str) -> Column:
    """``kind, start, end`` of spans."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def crossing(spans: Column, others: Column) -> Column:
    """The spans, none of which overlap each other, from left to right, each with
    ``crosses``: whether it shares a character with any of the others.

    Both are sorted together.  A span is crossed by an earlier one that reaches
    into it, or by the next one if that starts inside it.
    """
    def item(s: Column, own: bool) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(own).alias("own"),
                        *[s[c].alias(c) for c in ("end", "found", "before")])

    def swept(items: Column) -> Column:
        ends = F.transform(items, lambda s: F.when(s["own"], 0).otherwise(s["end"]))
        return bind(running_totals(ends, F.greatest), lambda reach: F.filter(
            F.transform(items, lambda s, i: F.struct(
                *[s[c].alias(c) for c in ("own", "start", "end", "found", "before")],
                ((F.get(reach, i) > s["start"]) | F.coalesce(
                    ~F.get(items, i + 1)["own"] & (F.get(items, i + 1)["start"] < s["end"]),
                    F.lit(False))).alias("crosses"))),
            lambda s: s["own"]))
    return bind(F.sort_array(F.concat(F.transform(others, lambda s: item(s, False)),
                                      F.transform(spans, lambda s: item(s, True)))), swept)
