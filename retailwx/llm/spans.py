"""Places of pattern matches in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailwx.llm.tables import let

SPAN = "array<struct<start:long,end:long,match:string>>"
_BLOCK = 256


def running(values: Column, start: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's whole numbers, all numbers before it merged into ``start``.

    A fold that appends to an array copies it at every step.  Blocks of bounded size are
    therefore folded on their own, each from what the blocks before it add up to.
    """
    zero = F.lit(start).cast("long")

    def fold(block: Column, carried: Column) -> Column:
        first = F.struct(carried.alias("at"), F.array().cast("array<long>").alias("before"))
        return F.aggregate(
            block, first,
            lambda acc, x: F.struct(merge(acc["at"], x).alias("at"), F.concat(acc["before"], F.array(acc["at"])).alias("before")),
            lambda acc: acc["before"],
        )

    def in_blocks(values: Column) -> Column:
        # One block too many is empty and harmless.
        blocks = F.transform(F.sequence(F.lit(0), (F.size(values) / _BLOCK).cast("int")), lambda i: F.slice(values, i * _BLOCK + 1, _BLOCK))
        return let(blocks, lambda blocks: F.flatten(
            F.zip_with(blocks, fold(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda a, x: merge(a, x))), zero), fold)
        ))

    return let(values, in_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point places (end exclusive).

    The parts of the text between the matches and the matches themselves come in
    turn, so their lengths give every place.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, between, lambda m, b: F.struct(m.alias("m"), F.length(b).cast("long").alias("skip")))

    def place(matched: Column) -> Column:
        ends = running(F.transform(matched, lambda p: p["skip"] + F.length(p["m"])), 0, lambda a, b: a + b)
        return F.zip_with(matched, ends, lambda p, at: F.struct(
            (at + p["skip"]).alias("start"), (at + p["skip"] + F.length(p["m"])).alias("end"), p["m"].alias("match")
        ))

    return let(F.filter(pairs, lambda p: p["m"].isNotNull()), place)


def apart_from(spans: Column, taken: Column) -> Column:
    """The spans that share no place with any of ``taken``; both have ``start`` and ``end``."""
    far = 2**62

    def marked(spans: Column, taken: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(taken).alias("taken"), s.alias("span")))

    def free(both: Column) -> Column:
        ends = F.transform(both, lambda s: F.when(s["taken"], s["span"]["end"]).otherwise(F.lit(0).cast("long")))
        starts = F.transform(F.reverse(both), lambda s: F.when(s["taken"], s["start"]).otherwise(F.lit(far)))
        last_end = running(ends, 0, F.greatest)
        next_start = F.reverse(running(starts, far, F.least))
        rows = F.arrays_zip(both.alias("s"), last_end.alias("last_end"), next_start.alias("next_start"))
        alone = F.filter(rows, lambda r: ~r["s"]["taken"] & (r["last_end"] <= r["s"]["start"]) & (r["next_start"] >= r["s"]["span"]["end"]))
        return F.transform(alone, lambda r: r["s"]["span"])

    return let(F.array_sort(F.concat(marked(spans, False), marked(taken, True))), free)


def text_before(text: Column, n: int, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(before)``, where ``before(place)`` gives the ``n`` code points before a place of the text.

    The text is cut once, since finding a place in a long one takes as long as reading it.
    """
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def read(parts: Column) -> Column:
        def before(place: Column) -> Column:
            part = (place / _BLOCK).cast("int")
            near = F.concat(*[F.coalesce(F.get(parts, part - i), F.lit("")) for i in (1, 0)])
            end = place - F.greatest(part - 1, F.lit(0)) * _BLOCK
            return F.substr(near, F.greatest(end - (n - 1), F.lit(1)).cast("int"), F.least(end, F.lit(n)).cast("int"))

        return use(before)

    return let(parts, read)


def spans_of_kind(text: Column, kind: str, order: int, pattern: str, hint: str, keep=None) -> Column:
    """``match_spans`` as ``order, start, end, kind, match``, those that ``keep`` accepts.

    Only texts that match the cheap pattern ``hint`` are searched.
    """
    spans = match_spans(text, pattern)
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["match"]))
    rows = F.transform(
        spans,
        lambda s: F.struct(
            F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["match"].alias("match"),
        ),
    )
    nothing = F.array().cast("array<struct<order:int,start:long,end:long,kind:string,match:string>>")
    return F.when(text.rlike(hint), rows).otherwise(nothing)


def written(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
