"""Column expressions for flags, clipping, binning, label mapping and number formatting."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | float | None


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def clip(value: Column, lower: Bound = None, upper: Bound = None) -> Column:
    """Clamp a value to the given bounds. Null values stay null, and null bounds are ignored."""
    lower, upper = F.lit(lower), F.lit(upper)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the first bin ``(edges[i - 1], edges[i]]`` that contains the value.

    Returns null for values at or below the first edge or above the last. Edges may be infinite.
    """
    bin_expr = F.when(value <= edges[0], F.lit(None).cast("int"))
    for index, upper in enumerate(edges[1:], start=1):
        bin_expr = bin_expr.when(value <= upper, index)
    return bin_expr


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up values in a small mapping; unmapped values become null."""
    if not mapping:
        return F.lit(None)
    entries = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*entries), value)


def nth_label(index: Column, labels: Sequence) -> Column:
    """Return the label at a 1-based index, or null if the index is out of range."""
    return map_values(index, dict(enumerate(labels, start=1)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column, digits: int | None = None) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``, rounded half to even if ``digits`` is given."""
    percent = F.try_divide(part * 100.0, total)
    return percent if digits is None else F.bround(percent, digits)


def format_percent(share: Column, digits: int = 2) -> Column:
    """Format a fraction as a percentage string such as ``17.30%``, rounded half to even."""
    return F.when(
        share.isNotNull(),
        F.format_string(f"%.{digits}f%%", F.bround(share, digits + 2) * 100),
    )
