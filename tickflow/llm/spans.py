"""Positions of regular-expression matches as column expressions.

A span is ``struct<kind, start, end, score>``: code points from the start of the text, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
_CONTEXT_CHARS = 48


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def match_positions(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match as ``struct<start, end, value, before>``; ``before`` is the text just ahead.

    Spark returns the matches and the text between them; their running lengths are the positions. They
    are gathered as text, which Spark extends far faster than an array.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    sizes = F.zip_with(values, between, lambda value, gap: F.char_length(gap) + F.char_length(value))

    def place(done: Column, size: Column) -> Column:
        end = done["at"] + size
        return F.struct(end.alias("at"), F.concat(done["ends"], end.cast("string"), F.lit(" ")).alias("ends"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("ends"))
    ends = F.split(F.aggregate(sizes, nothing, place, lambda done: done["ends"]), " ")
    found = F.arrays_zip(values.alias("value"), between.alias("gap"), F.slice(ends, F.lit(1), F.size(values)).alias("end"))
    return F.transform(
        found,
        lambda x: F.struct(
            (x["end"].cast("int") - F.char_length(x["value"])).alias("start"),
            x["end"].cast("int").alias("end"),
            x["value"].alias("value"),
            F.right(x["gap"], F.lit(_CONTEXT_CHARS)).alias("before"),
        ),
    )


def spans_of_kind(
    text: Column,
    kind: str,
    screen: Column,
    pattern: str,
    check: Callable[[Column], Column],
    score: float | Callable[[Column], Column],
) -> Column:
    """Spans of the matches whose ``value`` passes ``check``; texts that fail ``screen`` are not searched.

    ``score`` is a number, or a function of the text just before the match.
    """
    kept = F.filter(match_positions(text, pattern), lambda found: check(found["value"]))
    spans = F.transform(
        kept,
        lambda found: F.struct(
            F.lit(kind).alias("kind"),
            found["start"].alias("start"),
            found["end"].alias("end"),
            (score(found["before"]) if callable(score) else F.lit(score)).cast("double").alias("score"),
        ),
    )
    return F.when(screen, spans).otherwise(no_spans())


def joined_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end`` texts, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
