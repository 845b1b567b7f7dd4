"""Helpers for column validation, missing values and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateboard.functions.values import all_not_null


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing all required columns missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in _float_columns(df)}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    is_complete = all_not_null(columns)
    for name in _float_columns(df.select(*columns)):
        is_complete &= ~F.isnan(name)
    return df.where(is_complete)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes each input row into one row per mapping of names to values."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
