"""Numeric column expressions that use null as the only missing value."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Null out NaN and infinities. Spark orders NaN above all numbers, so it passes thresholds."""
    return F.when(F.abs(value) < float("inf"), value)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change, or null if ``previous`` is zero."""
    return (F.try_divide(current, previous) - 1) * 100


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.expr(
        f"if({denominator} > 0, try_divide({numerator}, {denominator}), null)"
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, returning null if any is null."""
    return reduce(add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the exact binary value, as Python does: 2.675 rounds to 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and return 2.68.
    """
    return F.coalesce(_format_fixed_point(value, decimals).try_cast("double"), value)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format as ungrouped fixed-point, trimming zeros past the first decimal; null is ``nan``."""
    formatted = F.regexp_replace(
        _format_fixed_point(value, decimals), r"(\.\d+?)0+$", "$1"
    )
    return F.coalesce(formatted, F.lit("nan"))


def _format_fixed_point(value: Column, decimals: int) -> Column:
    return F.replace(F.format_number(value, decimals), F.lit(","))
