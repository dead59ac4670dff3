"""Spans of regular-expression matches, as native column expressions whose time grows with the matches, not their square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:int,hit:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every element the combination of it and all before it; ``combine`` must leave a value as it is when the other is 0.

    Each step combines elements twice as far apart as the last one, so n elements take log2(n) steps.
    """

    def double(seen: Column, step: Column) -> Column:
        far = F.call_function("shiftleft", F.lit(1), step)
        return F.zip_with(seen, F.concat(F.array_repeat(F.lit(0), far), F.slice(seen, F.lit(1), F.size(seen) - far)), combine)

    steps = lambda v: F.sequence(F.lit(0), F.ceil(F.log2(F.size(v))).cast("int") - 1)
    return once(values, lambda v: F.when(F.size(v) < 2, v).otherwise(F.aggregate(steps(v), v, double)))


def find_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, before: int = 0) -> Column:
    """Leftmost non-overlapping matches in code points (end exclusive), less those whose string ``keep`` refuses.

    ``kind`` numbers the pattern. A match is never retried at another place. Null texts have no spans. With ``before``, a span
    also has a field of this name: up to so many characters in front of it, back to the match before.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(
        F.length(hit).alias("long"), (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).alias("both"), hit.alias("hit"),
        *([F.right(gap, F.lit(before)).alias("before")] if before else [])))

    def place(piece: Column, end: Column) -> Column:
        return F.struct((end - piece["long"]).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("hit"),
                        *([piece["before"].alias("before")] if before else []))

    spans = once(pieces, lambda p: F.zip_with(p, running(F.transform(p, lambda x: x["both"]), lambda a, b: a + b), place))
    return F.filter(spans, lambda s: s["hit"].isNotNull() & keep(s["hit"]) if keep else s["hit"].isNotNull())


def with_cover(spans: Column, known: Column) -> Column:
    """Every span as ``span``, and as ``covered`` whether it overlaps one of ``known``."""
    # Sorted by its end, a span comes after all known ones that start before this end; it overlaps one if the farthest ends in it.
    own = F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("rank"), F.lit(0).alias("reach"), s.alias("span")))
    others = F.transform(known, lambda k: F.struct(k["start"].alias("at"), F.lit(1).alias("rank"), k["end"].alias("reach"), F.get(spans, F.lit(-1)).alias("span")))
    judged = once(F.sort_array(F.concat(own, others)), lambda all_: F.filter(
        F.zip_with(all_, running(F.transform(all_, lambda e: e["reach"]), lambda a, b: F.greatest(a, b)), lambda e, reach: F.struct(
            e["span"].alias("span"), (reach > e["span"]["start"]).alias("covered"))), lambda e: e["span"].isNotNull()))
    alone = F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(False).alias("covered")))
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), alone).otherwise(judged)


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column, names: tuple[str, ...], by_kind: bool) -> Column:
    """``kind:start:end``, comma-joined, by kind and start or by start and kind."""
    kinds = F.array(*map(F.lit, names))
    order = ("kind", "start") if by_kind else ("start", "kind")
    keyed = F.transform(spans, lambda s: F.struct(s[order[0]].alias("a"), s[order[1]].alias("b"), s["end"].alias("c")))
    kind, start = ("a", "b") if by_kind else ("b", "a")
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s[kind] + 1), s[start].cast("string"), s["c"].cast("string"))), ",")
