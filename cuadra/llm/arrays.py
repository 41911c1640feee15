"""Array and text expressions that Spark's built-in functions lack, composed from those it has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of zero and all numbers before each place, then of all: one element more.

    Appending to an array copies it, so the numbers are combined in blocks;
    that keeps arrays of a million elements cheap.
    """
    def along(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda done, n: F.concat(
            done, F.array(combine(F.element_at(done, -1), n))))

    def blocked(array: Column) -> Column:
        last = F.floor(F.greatest(F.lit(0), F.size(array) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(array, b * _BLOCK + 1, _BLOCK))
        return bind(blocks, lambda bs: bind(
            along(F.transform(bs, lambda b: F.aggregate(b, F.lit(0).cast("long"), combine)), F.lit(0).cast("long")),
            lambda firsts: F.concat(F.flatten(F.transform(bs, lambda b, i: F.slice(
                along(b, firsts[i]), 1, F.size(b)))), F.array(F.element_at(firsts, -1)))))

    return bind(numbers.cast("array<bigint>"), blocked)


def regex_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches of a pattern that never matches nothing, in order.

    An array of structs: ``start`` and ``stop`` (code points, end exclusive),
    ``value`` (the text of ``group``), ``before`` and ``after`` (up to
    CONTEXT_CHARS characters on each side, none of them part of another
    match). Empty for null texts.
    """
    rule = F.lit(pattern)
    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.transform(F.regexp_extract_all(text, rule, F.lit(0)), F.char_length).alias("lengths"),
                     F.regexp_extract_all(text, rule, F.lit(group)).alias("values"))

    def placed(f: Column) -> Column:
        steps = F.zip_with(F.slice(f["gaps"], 1, F.size(f["lengths"])), f["lengths"],
                           lambda gap, n: F.char_length(gap) + n)
        return bind(running(steps, lambda a, b: a + b), lambda ends: F.transform(
            f["lengths"], lambda n, i: F.struct(
                (ends[i + 1] - n).alias("start"), ends[i + 1].alias("stop"), f["values"][i].alias("value"),
                F.right(f["gaps"][i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(f["gaps"][i + 1], F.lit(CONTEXT_CHARS)).alias("after"))))

    none = F.array().cast("array<struct<start:bigint,stop:bigint,value:string,before:string,after:string>>")
    return F.when(text.rlike(pattern), bind(found, placed)).otherwise(none)


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """Replace spans (structs with ``start`` and ``stop``, sorted by start) by ``label(span)``.

    Spans that overlap are replaced as one, with the label of the first. The
    text is cut in an encoding of fixed width, where a position is found
    without counting the characters before it.
    """
    def cut(wide: Column, start: Column, stop: Column | None = None) -> Column:
        length = F.lit(2 ** 31 - 1) if stop is None else (stop - start) * 4
        return F.decode(F.substring(wide, (start * 4 + 1).cast("int"), length.cast("int")), "UTF-32")

    def rebuilt(wide: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["stop"]), lambda a, b: F.greatest(a, b))
        return bind(reach, lambda r: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.when(s["start"] < r[i], "").otherwise(
                F.concat(cut(wide, r[i], s["start"]), label(s)))), ""),
            cut(wide, F.element_at(r, -1))))

    return F.when(F.size(spans) > 0, bind(F.encode(text, "UTF-32"), rebuilt)).otherwise(text)
