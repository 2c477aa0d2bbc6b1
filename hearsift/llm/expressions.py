"""Helpers for per-document text processing with native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending to an array would be quadratic."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals, lambda x, i: x + F.coalesce(F.get(totals, i - stride), zero)
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(zero, last_step), values, scan_step)

    zero = F.lit(0)
    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches as (start, end, value), indexed by code point.

    The pattern must not match the empty string. A text without a match is searched only once.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        strides = F.zip_with(
            gaps.otherwise(values), values, lambda a, b: F.length(a) + F.length(b)
        )
        return F.zip_with(values, prefix_sums(strides), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
