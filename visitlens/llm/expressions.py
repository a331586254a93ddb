"""Column expressions that several native text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it.

    The optimizer may otherwise put a column's whole expression into a lambda that runs for
    every element of an array.
    """
    return F.transform(F.array(value), body)[0]


def pattern_spans(text: Column, pattern: str, kind: str, rank: int, keep=None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a regular expression, with code point positions.

    Returns an array of ``(start, rank, end, kind, value)``, where ``value`` is the match's
    ``group``; ``keep`` filters by it. The text is split at the matches only if it has any.
    """
    row = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"

    def placed(found: Column) -> Column:
        parts, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return let(F.struct(parts.alias("parts"), values.alias("values")), lambda x: F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1),
            F.struct(F.lit(0).alias("at"), F.array().cast(row).alias("out")),
            lambda acc, i: let(acc["at"] + F.char_length(F.get(x["parts"], i)), lambda start: let(
                start + F.char_length(F.get(found, i)), lambda end: F.struct(
                    end.alias("at"),
                    F.concat(acc["out"], F.array(F.struct(
                        start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.get(x["values"], i).alias("value")))).alias("out")))),
            lambda acc: acc["out"]))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(found)).otherwise(F.array().cast(row)))
    return F.filter(spans, lambda s: keep(s["value"])) if keep else spans


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
