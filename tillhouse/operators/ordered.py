"""Skew-tolerant running totals, lag/lead and exact medians within groups of any size.

A window function sorts each group in a single task. To avoid that, hot groups are first
range-partitioned into slices by sort order. Windows run within each slice, and one summary row per
slice propagates values across slice boundaries. Other groups are not split and cost the same as a
regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schemas import INT
from tillhouse.sources.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which is unique in a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Slice the hot groups of ``df``, which is read repeatedly and should be cheap to scan."""
        hot_keys = find_hot_keys(df, keys)
        sliced_df = df.where(~hot_keys.is_hot()).withColumn(
            _SLICE, F.lit(None).cast(INT)
        )
        if hot_keys:
            partitioned_df = df.where(hot_keys.is_hot()).repartitionByRange(
                *keys, *order
            )
            # Range boundaries come from a sample, so materialize the slices to keep them stable.
            hot_slices_df = materialize(
                partitioned_df.withColumn(_SLICE, F.spark_partition_id())
            )
            sliced_df = sliced_df.unionByName(hot_slices_df)
        return cls(sliced_df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **values: Column) -> OrderedGroups:
        """Add each value's inclusive running sum as ``<name>`` and group total as ``<name>_total``."""
        names = list(values)

        def combine_slices(slice_sums: Column, slice_window: WindowSpec) -> Column:
            preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            return F.struct(
                *(F.sum(slice_sums[n]).over(preceding_window).alias(n) for n in names),
                *(
                    F.sum(slice_sums[n])
                    .over(_unbounded_window(slice_window))
                    .alias(f"{n}_total")
                    for n in names
                ),
            )

        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carryover, new_cols = F.col(_CARRIED), {}
        for name, value in values.items():
            new_cols[name] = F.sum(value).over(running_window) + F.coalesce(
                carryover[name], F.lit(0)
            )
            local_total = F.sum(value).over(_unbounded_window(self._window()))
            new_cols[f"{name}_total"] = F.coalesce(
                carryover[f"{name}_total"], local_total
            )
        slice_sums = F.struct(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        return self._extend(slice_sums, combine_slices, new_cols)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value``, which must be non-null. A group's first row gets null."""
        return self._with_neighbour(name, value, F.max_by, F.lag)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, which must be non-null. A group's last row gets null."""
        return self._with_neighbour(name, value, F.min_by, F.lead)

    def _with_neighbour(
        self, name: str, value: Column, boundary_agg: Callable, offset_fn: Callable
    ) -> OrderedGroups:
        adjacent_value = F.coalesce(
            offset_fn(value).over(self._window()), F.col(_CARRIED)
        )
        return self._extend(
            boundary_agg(value, F.struct(*self.order)),
            lambda boundary_value, slice_window: offset_fn(boundary_value).over(
                slice_window
            ),
            {name: adjacent_value},
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _extend(
        self,
        slice_agg: Column,
        combine_slices: Callable[[Column, WindowSpec], Column],
        new_cols: dict[str, Column],
    ) -> OrderedGroups:
        """Aggregate each slice, combine the results within each group, and add ``new_cols``."""
        slice_keys = [*self.keys, _SLICE]
        hot_df = self.sliced.where(F.col(_SLICE).isNotNull())
        summary_df = hot_df.groupBy(*slice_keys).agg(slice_agg.alias(_CARRIED))
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carryover_df = summary_df.withColumn(
            _CARRIED, combine_slices(F.col(_CARRIED), slice_window)
        )
        # Safe to broadcast: at most one row per hot key plus one per range, which comes to a few
        # rows per shuffle partition.
        joined_df = join_null_safe(
            self.sliced, F.broadcast(carryover_df), slice_keys, "left"
        )
        return replace(self, sliced=joined_df.withColumns(new_cols).drop(_CARRIED))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def exact_medians(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    name: str = "median",
) -> DataFrame:
    """Return each group's median as ``name``: its middle value, or the mean of the middle two.

    ``counts_df`` has one row per group and distinct ``value_col``, with its frequency in
    ``weight_col``. Unlike Spark's ``median``, this never holds a group's values in memory.
    """
    cumulative_df = (
        OrderedGroups.of(counts_df, keys, [value_col])
        .with_running_sums(through=F.col(weight_col))
        .rows
    )
    cumsum = F.col("through")
    total = F.col("through_total")
    middle_df = cumulative_df.where(
        (2 * cumsum >= total) & (2 * (cumsum - F.col(weight_col)) <= total)
    )
    return middle_df.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(name)
    )
