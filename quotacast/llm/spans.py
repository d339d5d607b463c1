"""Column expressions for text spans.

A span is a struct of ``kind``, ``start`` and ``end``, with end-exclusive code point offsets.
All expressions use built-in SQL functions and run in near-linear time in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n doubling steps (Hillis and Steele 1986)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, start)`` to each leftmost non-overlapping match of ``pattern``.

    The pattern must not match the empty string.
    """

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda ends: F.transform(
                matches, lambda match, i: func(match, ends[i] - F.length(match))
            ),
        )

    def map_if_nonempty(matches: Column) -> Column:
        mapped = let(
            F.split(text, pattern), lambda gaps: map_with_offsets(matches, gaps)
        )
        return F.when(F.size(matches) > 0, mapped).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_if_nonempty)


def sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    def add_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key(span).alias(f"key{i}") for i, key in enumerate(keys)),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_keys)).span


def kind_sort_key(kinds: Sequence[str]) -> Callable[[Column], Column]:
    """Return a sort key that puts spans in the order of ``kinds``."""
    return lambda span: F.array_position(F.lit(list(kinds)), span.kind)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def with_preceding_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort spans by start, longest first, and return ``func(sorted_spans, max_ends)``.

    ``max_ends[i]`` is the maximum end offset of the spans before span ``i``.
    """

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(F.array_prepend(sorted_spans.end, 0), F.greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        )

    return let(
        sort_spans(spans, lambda span: span.start, lambda span: -span.end),
        apply_with_max_ends,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Spans may overlap; a span fully covered by earlier ones is skipped."""

    def rebuild(utf32_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        # Fixed-width UTF-32 makes slicing cheap. Prepend a BOM so the decoder does not strip one from the text.
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span.end > max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), replacement(span)),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), trailing_text
        )

    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: with_preceding_max_end(
            spans, partial(rebuild, utf32_bytes)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
