"""Exact means and percentages.

Report metrics are decimals that are rounded once, half away from zero. Spark's `avg` is avoided
because it first rounds to four extra decimal places, and double rounding can change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide `amount` (scale up to 3) by `count` to 20 decimal places; null if `count` is 0."""
    return F.try_divide(
        _to_column(amount).cast("decimal(21,3)"),
        _to_column(count).cast("decimal(16,0)"),
    )


def round_to_decimal(value: Column, places: int, digits: int) -> Column:
    """Cast `value` to a decimal with `digits` integer digits and `places` decimal places."""
    return value.cast(f"decimal({digits + places},{places})")


def percentage(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return round_to_decimal(
        safe_divide(_to_column(part) * 100, total), places, digits=3
    )


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, places: int = 2
) -> Column:
    """Return the percent change between two counts, or null if `previous` is 0 or null."""
    delta = _to_column(current) - _to_column(previous)
    return round_to_decimal(safe_divide(delta * 100, previous), places, digits=16)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum scores, confidences or ratings using decimal arithmetic.

    The cast gives the sum a precision of 18, which is enough for 10^14 rows while still letting
    Spark accumulate it as a 64-bit integer.
    """
    return F.sum(_to_column(value).cast("decimal(8,3)"))


def mean_from_totals(
    total: ColumnOrName, count: ColumnOrName, places: int = 3, digits: int = 2
) -> Column:
    """Compute a mean from a sum and a count, for multi-stage aggregations."""
    return round_to_decimal(safe_divide(total, count), places, digits)


def mean(value: ColumnOrName, places: int = 3, digits: int = 2) -> Column:
    """Return the mean of a group's non-null values, or null if there are none."""
    return mean_from_totals(exact_sum(value), F.count(value), places, digits)


def most_common_label(label: str, count: str) -> Column:
    """Return the label with a group's highest positive count, breaking ties by code point order."""
    return F.expr(f"min(if({count} > 0, struct(-{count}, {label}), NULL)).{label}")


def label_by_threshold(
    value: Column, thresholds: Sequence[tuple[int, str]], otherwise: str
) -> Column:
    """Return the label of the first threshold that `value` meets or exceeds, else `otherwise`."""
    cases = [F.when(value >= threshold, label) for threshold, label in thresholds]
    return F.coalesce(*cases, F.lit(otherwise))
