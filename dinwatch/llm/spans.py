"""Finding, listing and blanking spans of text with built-in functions.

A span is a struct with a ``kind``, a ``start`` and an ``end``. Offsets count code points from 0 and
the end is exclusive. The work per text is close to linear, however many spans it has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.llm.columns import bind, make_struct, prefix_scan

CONTEXT_CHARS = 32


def find_matches(text: Column, pattern: str, hint: str | None = None) -> Column:
    """The leftmost non-overlapping matches: ``start``, ``end``, ``value``, ``before``, ``after``.

    The last two hold a little context, which stops at a neighbouring match. ``hint`` is a cheaper
    pattern that occurs in every match; a text without it is not searched.
    """

    def locate(values: Column, gaps: Column) -> Column:
        advances = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(advances),
            lambda end, at: make_struct(
                start=end - F.length(values[at]),
                end=end,
                value=values[at],
                before=F.right(gaps[at], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[at + 1], F.lit(CONTEXT_CHARS)),
            ),
        )

    def locate_if_any(values: Column) -> Column:
        located = bind(F.split(text, pattern), lambda gaps: locate(values, gaps))
        return array_or_empty(F.size(values) > 0, located)

    found = bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any)
    return found if hint is None else array_or_empty(text.rlike(hint), found)


def array_or_empty(condition: Column, items: Column) -> Column:
    """The array where the condition holds. Elsewhere it is empty, and not computed."""
    return F.when(condition, items).otherwise(F.array())


def format_spans(spans: Column) -> Column:
    """The spans as one text of ``kind:start:end``, joined by commas."""
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span. The spans must be in order of their start.

    Spans that overlap are blanked together, under the kind of the first.
    """

    def rewrite(own: Column, chars: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def up_to(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reach, at - 1), F.lit(0))
            mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= done, F.concat(between(done, span["start"]), mark)
            )

        rest = between(F.element_at(reach, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(own, up_to), ""), rest)

    def rewrite_if_any(own: Column) -> Column:
        parts = make_struct(
            chars=F.split(text, ""), reach=prefix_scan(own["end"], F.greatest)
        )
        rewritten = bind(
            parts, lambda bound: rewrite(own, bound["chars"], bound["reach"])
        )
        return F.when(F.size(own) > 0, rewritten).otherwise(text)

    return bind(spans, rewrite_if_any)
