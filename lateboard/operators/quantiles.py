"""Exact quantiles and the statistics built on them.

Spark's ``percentile`` collects all distinct values of a group in one task. Here values are counted
first and the counts are accumulated across range partitions, so task size is independent of group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.functions.values import all_not_null, clip, map_values
from lateboard.operators.columns import explode_rows
from lateboard.operators.ordering import RangePartitionedWindow
from lateboard.workspace import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_APPROX_RELATIVE_ERROR = 0.0005


def count_values(
    df: DataFrame,
    value: Column | str,
    groups: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` in each non-null group."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    occurrences = F.sum(weight) if weight else F.count("*")
    non_null_df = df.where(value.isNotNull() & all_not_null(groups))
    return non_null_df.groupBy(*groups, value.alias("value")).agg(
        occurrences.alias("n")
    )


def count_column_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Apply :func:`count_values` to multiple columns in one pass, grouped by ``column_name``."""
    values = F.array(*(F.col(name).cast("double") for name in columns))
    unpivoted_df = df.select(
        F.posexplode(values).alias("column_no", "value"), *([weight] if weight else [])
    )
    counts = count_values(unpivoted_df, "value", ["column_no"], weight)
    return counts.select(
        F.lit(list(columns))[F.col("column_no")].alias("column_name"), "value", "n"
    )


def add_cumulative_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add the number of smaller values in the group (``n_below``) and the group total (``n_values``)."""
    totals = (
        RangePartitionedWindow.of(counts, ["value"], groups)
        .with_totals(n=F.col("n"))
        .rows
    )
    n_below = F.col("running_n") - F.col("n")
    return totals.select(
        *groups,
        "value",
        "n",
        n_below.alias("n_below"),
        F.col("total_n").alias("n_values"),
    )


def quantile(probability: float) -> Column:
    """Build an aggregate over :func:`add_cumulative_counts` that interpolates the value at ``p * (n - 1)``.

    The position is kept as an exact fraction, so that a quantile of integers is rounded only once.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability must lie between 0 and 1, not {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
    )
    position = (F.col("n_values") - 1) * numerator
    start = F.col("n_below") * denominator
    lower = F.max(F.when(start <= position, F.col("value")))
    upper = F.max(F.when(start < position + denominator, F.col("value")))
    offset = F.max(position % denominator)
    return F.when(lower == upper, lower).otherwise(
        (lower * (denominator - offset) + upper * offset) / denominator
    )


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> list[float | None]:
    """Compute exact quantiles of an expression over all rows; each is None if there are no values."""
    ranked = add_cumulative_counts(count_values(df, value, weight=weight))
    return list(ranked.agg(*map(quantile, probabilities)).first())


def continuous_quantile(
    df: DataFrame, column: str, probability: float, n_values: int
) -> float | None:
    """Compute one exact quantile of ``n_values`` mostly distinct values without shuffling them all.

    Approximate percentiles bound the quantile. Clipping to those bounds leaves the quantile unchanged
    and collapses everything outside them into two values before the shuffle.
    """
    margin = 2 * _APPROX_RELATIVE_ERROR + 2 / max(n_values, 1)
    probability_range = [max(probability - margin, 0.0), min(probability + margin, 1.0)]
    bounds = df.agg(
        F.percentile_approx(
            column, probability_range, round(1 / _APPROX_RELATIVE_ERROR)
        )
    ).first()[0]
    return (
        exact_quantiles(df, clip(F.col(column), *bounds), [probability])[0]
        if bounds
        else None
    )


def grouped_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: Column | str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per non-null group that has values, with a column for each named quantile."""
    ranked = add_cumulative_counts(count_values(df, value, groups), groups)
    return ranked.groupBy(*groups).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def quantile_edges(
    df: DataFrame, value: Column | str, n_bins: int, weight: str | None = None
) -> list[float]:
    """Compute the edges of ``n_bins`` equal-frequency bins for ``bin_number``. Equal values share a bin."""
    upper_edges = exact_quantiles(
        df, value, [bin_no / n_bins for bin_no in range(1, n_bins + 1)], weight
    )
    return [float("-inf"), *(edge for edge in upper_edges if edge is not None)]


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    relative_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate quantiles in one pass and bounded memory, plus each column's exact count, min and max."""

    def summarize(name: str) -> dict:
        value = F.col(name).cast("double")
        estimates = F.percentile_approx(
            value, list(probabilities.values()), round(1 / relative_error)
        )
        return {
            "column_name": name,
            "n_values": F.count(value),
            "min_value": F.min(value),
            **{label: estimates[index] for index, label in enumerate(probabilities)},
            "max_value": F.max(value),
        }

    return df.agg(explode_rows(map(summarize, columns)))


@dataclass(frozen=True)
class Distributions:
    """Exact distributions of several numeric columns, computed in one pass over the input."""

    ranked: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Distributions:
        return cls.of_counts(count_column_values(df, columns), columns)

    @classmethod
    def of_counts(cls, counts: DataFrame, columns: Sequence[str]) -> Distributions:
        return cls(add_cumulative_counts(counts, ["column_name"]), tuple(columns))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``n_values`` and the named quantiles for each column."""
        quantile_exprs = (quantile(p).alias(name) for name, p in probabilities.items())
        return self._per_column(F.sum("n").alias("n_values"), *quantile_exprs).fillna(
            0, "n_values"
        )

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, quartiles and max for each column."""
        value, n = F.col("value"), F.col("n")
        mean = F.sum(value * n) / F.sum(n)
        sum_squared_deviations = F.sum(
            (value - self._constants(mean=mean)["mean"]) ** 2 * n
        )
        return self._per_column(
            F.sum(n).alias("n_values"),
            mean.alias("mean_value"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum(n) - 1)).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            *(quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max(value).alias("max_value"),
        ).fillna(0, "n_values")

    def bounds(self, lower: float, upper: float) -> dict[str, tuple[float, float]]:
        """Return the ``lower`` and ``upper`` quantiles for each column that has values."""
        rows = (
            self.ranked.groupBy("column_name")
            .agg(quantile(lower), quantile(upper))
            .collect()
        )
        return {name: (low, high) for name, low, high in rows}

    def winsorized(self, lower: float = 0.01, upper: float = 0.99) -> Distributions:
        """Return the distributions after clipping each column to its ``lower`` and ``upper`` quantiles."""
        bounds = self._constants(low=quantile(lower), high=quantile(upper))
        # Clipping preserves sort order, so the cumulative counts remain valid.
        clipped = clip(F.col("value"), bounds["low"], bounds["high"])
        return replace(self, ranked=self.ranked.withColumn("value", clipped))

    def box_stats(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return each column's quartiles, fences ``iqr_multiplier`` interquartile ranges beyond them, and whiskers.

        Whiskers end at the most extreme values within the fences; ``n_outliers`` counts those outside.
        """
        value = F.col("value")
        quartiles = self._constants(
            **{name: quantile(p) for name, p in QUARTILES.items()}
        )
        q25, q75 = quartiles["q25"], quartiles["q75"]
        low_fence = q25 - iqr_multiplier * (q75 - q25)
        high_fence = q75 + iqr_multiplier * (q75 - q25)
        return self._per_column(
            F.sum("n").alias("n_values"),
            F.max(value).alias("max_value"),
            *(quartile.alias(name) for name, quartile in quartiles.items()),
            low_fence.alias("low_fence"),
            high_fence.alias("high_fence"),
            F.least(F.min(F.when(value >= low_fence, value)), q25).alias("whisker_low"),
            F.greatest(F.max(F.when(value <= high_fence, value)), q75).alias(
                "whisker_high"
            ),
            F.sum(F.when(~value.between(low_fence, high_fence), F.col("n"))).alias(
                "n_outliers"
            ),
        ).fillna(0, ["n_values", "n_outliers"])

    def _constants(self, **aggregates: Column) -> dict[str, Column]:
        """Eagerly collect per-column aggregates and return expressions that look them up by ``column_name``."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        rows = self.ranked.groupBy("column_name").agg(*agg_exprs).collect()
        return {
            name: map_values(
                F.col("column_name"), {row.column_name: row[name] for row in rows}
            ).cast("double")
            for name in aggregates
        }

    def _per_column(self, *aggregates: Column) -> DataFrame:
        """Aggregate by ``column_name``, keeping a row for columns that have no values."""
        names_df = create_small_dataframe(
            self.ranked.sparkSession, zip(self.columns), "column_name string"
        )
        return names_df.join(
            self.ranked.groupBy("column_name").agg(*aggregates), "column_name", "left"
        )


def winsorize(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each column to its ``lower`` and ``upper`` quantiles. The input rows are not shuffled."""
    bounds = Distributions.of(df, columns).bounds(lower, upper)
    return df.withColumns(
        {
            name: clip(F.col(name).cast("double"), *bounds.get(name, ()))
            for name in columns
        }
    )
