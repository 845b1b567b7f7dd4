"""Standardization using the mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and does not accept nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.workspace import create_small_dataframe

# Rounding error from merging partitions can give a constant column a relative standard deviation this large.
_ROUNDING_TOLERANCE = 1e-14

_SCHEMA = "position int, column_name string, mean double, scale double, n_rows bigint"


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each column, fitted on ``n_rows`` rows."""

    moments: Mapping[str, tuple[float | None, float]]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler, ignoring nulls. A constant column gets scale 1, so it standardizes to exactly 0."""
        stat_exprs = (
            f"struct(avg(`{name}`), stddev_pop(`{name}`), double(min(`{name}`)))"
            for name in columns
        )
        n_rows, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
        moments = {}
        for name, (mean, stddev, min_value) in zip(columns, column_stats):
            has_variance = min_value is not None and stddev > _ROUNDING_TOLERANCE * abs(
                min_value
            )
            moments[name] = (mean, stddev) if has_variance else (min_value, 1.0)
        return cls(moments, n_rows)

    @property
    def columns(self) -> list[str]:
        return list(self.moments)

    def z_score(self, name: str) -> Column:
        mean, scale = self.moments[name]
        return (F.col(name) - F.lit(mean).cast("double")) / scale

    def vector(self) -> Column:
        """Return all standardized columns as a single array column."""
        return F.array(*map(self.z_score, self.columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns({name: self.z_score(name) for name in self.columns})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, name, *self.moments[name], self.n_rows)
            for position, name in enumerate(self.columns)
        ]
        return create_small_dataframe(spark, rows, _SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        rows = sorted(table.collect())
        return cls(
            {row.column_name: (row.mean, row.scale) for row in rows}, rows[0].n_rows
        )
