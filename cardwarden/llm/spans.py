"""Find and redact text spans using built-in Spark expressions.

A span is a struct with a `kind`, a `start` and an exclusive `end`, as zero-based code point
offsets. Runtime is near-linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a loop."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(levels, items, scan_step)

    return bind_once(values, scan)


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match empty strings.

    Each match has a `value`, `start`, `end` and `context`. The context holds up to `context_chars`
    characters from each side, truncated at the adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )

        def build_match(end: Column, i: Column) -> Column:
            value = F.get(values, i)
            before = F.substring(F.get(gaps, i), -context_chars, context_chars)
            after = F.substring(F.get(gaps, i + 1), 1, context_chars)
            return F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                F.concat_ws(" ", before, after).alias("context"),
            )

        return F.transform(prefix_scan(lengths, add), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern, -1), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the order of ties."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(list(kinds)))


def describe(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with `[kind]`, merging overlapping spans under the first span's kind.

    A text with no spans is returned unchanged, including a null text.
    """

    def rebuild(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            cursor = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), span["kind"], F.lit("]"))
            return F.when(
                span["start"] >= cursor,
                F.concat(slice_text(cursor, span["start"]), mask),
            )

        suffix = slice_text(F.array_max(max_ends), (F.length(utf32) / 4).cast("int"))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_mask), ""), suffix
        )

    def mask_all(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda span: span["end"]), F.greatest
        )
        # UTF-32 uses four bytes per code point, so slicing does not have to scan from the start.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        return bind_once(
            utf32,
            lambda buf: bind_once(
                max_ends, lambda ends: rebuild(buf, sorted_spans, ends)
            ),
        )

    return F.when(
        F.size(spans) > 0, bind_once(sort_by_start(spans), mask_all)
    ).otherwise(text)
