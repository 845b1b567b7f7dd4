"""Delay metrics by group.

Records are first aggregated into additive totals, so a fine-grained aggregate can be joined to lookups
and rolled up to any coarser grain without rescanning the records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.functions.values import all_not_null

TOTAL_COLUMNS = ("n_rows", "n_flights", "delay_sum", "n_delayed")


def delay_totals(
    df: DataFrame,
    keys: Sequence[Column | str],
    delay: str = "arrival_delay",
    delayed: str = "is_delayed",
    counted: str = "flight_number",
) -> DataFrame:
    """Compute additive totals per group, including null keys. ``n_flights`` counts non-null ``counted`` values."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count(counted).alias("n_flights"),
        F.sum(delay).alias("delay_sum"),
        F.sum(delayed).alias("n_delayed"),
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Replace the sums with ``mean_delay`` and ``delay_rate``."""
    rates = {
        "mean_delay": F.expr("delay_sum / n_rows"),
        "delay_rate": F.expr("n_delayed / n_rows"),
    }
    return totals.withColumns(rates).drop("delay_sum", "n_delayed")


def roll_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up finer-grained totals into counts, mean delay and delay rate by ``keys``, excluding null keys."""
    valid_totals = totals.where(all_not_null(keys))
    return with_rates(
        valid_totals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        )
    )


def aggregate_delays(df: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Compute the :func:`roll_up` metrics directly from records. ``columns`` is passed to :func:`delay_totals`."""
    return with_rates(delay_totals(df.where(all_not_null(keys)), keys, **columns))


@dataclass(frozen=True)
class MinimumSupport:
    """The minimum group size to report: the lesser of ``count`` and ``1 / one_in`` of all records."""

    count: int
    one_in: int

    def is_met(self, size_col: str, totals: DataFrame) -> Column:
        """Return whether ``size_col`` meets the threshold. ``n_rows`` in ``totals`` must cover all records."""
        n_records = totals.agg(F.sum("n_rows")).scalar()
        return F.col(size_col) >= F.least(F.lit(self.count), n_records / self.one_in)
