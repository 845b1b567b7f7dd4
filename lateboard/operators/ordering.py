"""Ranks, running totals and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateboard.workspace import materialize, create_small_dataframe

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Ordered window functions for groups that are too large for one task.

    A standard window sends each group to a single task. This class range-partitions the rows by the
    sort order, evaluates the window within each partition, and uses a per-partition summary table to
    propagate values across partition boundaries. Group keys must not be null.
    """

    sliced: DataFrame
    groups: tuple[str, ...]
    order: tuple[Column | str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, order: Order, groups: Sequence[str] = ()
    ) -> RangePartitionedWindow:
        # Range boundaries are sampled, so checkpoint to keep them consistent across later passes.
        sliced = materialize(
            df.repartitionByRange(*groups, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        return cls(
            sliced, tuple(groups), tuple(order), sliced.rdd.getNumPartitions() > 1
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_totals(self, **measures: Column) -> RangePartitionedWindow:
        """Add each measure's running total as ``running_<name>`` and its group total as ``total_<name>``."""
        local_window = self._within_slice()
        running = {
            name: F.sum(expr).over(_cumulative_frame(local_window))
            for name, expr in measures.items()
        }
        if not self.has_cuts:
            totals = {
                f"total_{name}": F.sum(expr).over(_unbounded_frame(local_window))
                for name, expr in measures.items()
            }
            running = {f"running_{name}": value for name, value in running.items()}
            return replace(self, sliced=self.sliced.withColumns({**totals, **running}))

        group_window = self._across_slices()
        subtotals = self._per_slice(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        with_offsets = self._carry(
            subtotals,
            *(
                F.sum(name).over(_unbounded_frame(group_window)).alias(f"total_{name}")
                for name in measures
            ),
            *(
                (F.sum(name).over(_cumulative_frame(group_window)) - F.col(name)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
        )
        running = {
            f"running_{name}": F.col(f"running_{name}") + value
            for name, value in running.items()
        }
        return replace(self, sliced=with_offsets.withColumns(running))

    def with_next(self, name: str, value: Column) -> RangePartitionedWindow:
        """Add the next row's ``value``, which must not be null. The last row of each group gets null."""
        next_value = F.lead(value).over(self._within_slice())
        if not self.has_cuts:
            return replace(self, sliced=self.sliced.withColumn(name, next_value))
        first_rows = self.sliced.withColumn(
            "_place", F.row_number().over(self._within_slice())
        ).where("_place = 1")
        with_boundary_values = self._carry(
            first_rows, F.lead(value).over(self._across_slices()).alias(name)
        )
        return replace(
            self,
            sliced=with_boundary_values.withColumn(name, F.coalesce(next_value, name)),
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(_SLICE_COLUMN)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.sliced.groupBy(*self.groups, _SLICE_COLUMN).agg(*aggregates)

    def _carry(self, partition_summary: DataFrame, *values: Column) -> DataFrame:
        keys = [*self.groups, _SLICE_COLUMN]
        return self.sliced.join(partition_summary.select(*keys, *values), keys)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def number_rows(
    df: DataFrame, output_col: str, order: Order, groups: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive 0-based row numbers within each group. Scales to groups of any size."""
    with_counts = (
        RangePartitionedWindow.of(df, order, groups).with_totals(rows=F.lit(1)).rows
    )
    return with_counts.select(
        *df.columns, (F.col("running_rows") - 1).alias(output_col)
    )


def report_rank(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number for small report tables. For large tables, use :func:`number_rows`."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))


def top_k(df: DataFrame, k: int, order: Order, rank_col: str = "place") -> DataFrame:
    """Return the top ``k`` rows with their rank. Each partition keeps only its local top ``k``."""
    return df.orderBy(*order).limit(k).withColumn(rank_col, report_rank(*order))


def mark_best(
    df: DataFrame, metric: str, maximize: bool, tie_break: Column
) -> DataFrame:
    """Add ``is_best``, true for the best non-null metric. Ties are resolved by the lowest ``tie_break``."""
    df = materialize(df)
    cost = -F.col(metric) if maximize else F.col(metric)
    sort_key = F.struct(cost.alias("cost"), tie_break.alias("tie_break"))
    best_key = df.where(cost.isNotNull()).agg(F.min(sort_key)).scalar()
    return df.withColumn("is_best", sort_key.eqNullSafe(best_key))


def reindex_by_labels(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one row per label with a 1-based ``ordinal``. Labels missing from ``df`` get null measures."""
    labels_df = create_small_dataframe(
        df.sparkSession, enumerate(labels, start=1), f"ordinal int, {key} string"
    )
    return labels_df.join(df.where(F.col(key).isin(*labels)), key, "left")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, nulls lowest. Map-side aggregation shrinks hot keys."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
