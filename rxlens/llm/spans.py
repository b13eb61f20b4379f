"""Positions of pattern matches as plain column expressions.

Patterns are written so that a match attempt never runs over the same
characters again: repeated groups are possessive, and a run of characters is
entered only at its start.  Arrays grow and are searched by blocks, so texts with
very many matches stay affordable too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlens.llm.common import bind

BLOCK = 256
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _blocks(items: Column) -> Column:
    """The array cut into arrays of BLOCK items."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(items, i, BLOCK))


def matches(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column], where: Column) -> Column:
    """Spans of the leftmost non-overlapping matches that ``keep`` accepts, in code points, end exclusive.

    The text between the matches and the matches themselves give all positions.
    ``where`` is a cheap test that texts without a match may fail.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value")
        )
        kept = part["value"].isNotNull() & F.coalesce(keep(part["value"]), F.lit(False))
        grown = F.when(kept, F.concat(state["found"], F.array(span).cast(SPANS))).otherwise(state["found"])
        return F.struct(end.alias("at"), grown.alias("found"))

    def step_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), no_spans().alias("found")), step)
        return bind(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["blocks"], F.array(o["found"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    found = bind(parts, lambda p: F.aggregate(_blocks(p), start, step_block, lambda state: F.flatten(state["blocks"])))
    return F.when(where, found).otherwise(no_spans())


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start and kind, comma-joined."""

    def one(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""

    def bounded(block: Column) -> Column:
        last = F.array_max(F.transform(block, lambda x: x["end"]))
        return F.struct(block[0]["start"].alias("start"), last.alias("end"), block.alias("spans"))

    def meets(s: Column, x: Column) -> Column:
        return (x["start"] < s["end"]) & (s["start"] < x["end"])

    return bind(
        F.transform(_blocks(F.sort_array(others)), bounded),
        lambda o: F.filter(spans, lambda s: ~F.exists(o, lambda b: meets(s, b) & F.exists(b["spans"], lambda x: meets(s, x)))),
    )
