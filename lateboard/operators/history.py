"""Point-in-time features, computed only from earlier periods to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateboard.operators.columns import drop_missing
from lateboard.operators.lookups import KEY_ROWS


def prior_means(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Build a lookup by key and period of the row count (``n_prior``) and mean (``prior_mean``) of earlier periods.

    Rows are pre-aggregated by period, so the window does not grow with a key's row count. Rows with a
    null key or period are excluded from the aggregates and have no entry.
    """
    grouped = drop_missing(df, [*keys, period_col]).groupBy(*keys, period_col)
    totals = grouped.agg(F.count("*").alias(KEY_ROWS), F.sum(value_col).alias("total"))
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior = F.sum(KEY_ROWS).over(prior_window)
    return totals.withColumns(
        {
            "n_prior": F.coalesce(n_prior, F.lit(0)),
            "prior_mean": F.sum("total").over(prior_window) / n_prior,
        }
    ).drop("total")
