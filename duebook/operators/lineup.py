"""Running totals, lag and lead for groups that are too large for one task.

An ordered window sends each group to a single task. A ``SlicedWindow`` instead range-partitions
the rows into slices of about equal size, regardless of group boundaries. Windows then run inside
slices, and a group that spans several carries state between them through one summary row each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


class SlicedWindowFunction(NamedTuple):
    """A window function in three phases, so that it can be evaluated slice by slice."""

    summarise: Callable[[Column], Column]
    """Aggregate over a group's rows in one slice, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-in value, given the slice summaries and a window over them."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's result, given the carry-in value and a window over the slice's rows."""


def running_total(amount: Column) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row. ``amount`` must not be null."""

    def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return SlicedWindowFunction(
        lambda _: F.sum(amount),
        lambda totals, slice_window: F.sum(totals).over(
            cumulative_frame(slice_window, -1)
        ),
        lambda carry_in, row_window: F.sum(amount).over(cumulative_frame(row_window, 0))
        + F.coalesce(carry_in, F.lit(0)),
    )


def running_count(counting: Column | None = None) -> SlicedWindowFunction:
    """Count rows through the current row, optionally only those that satisfy ``counting``."""
    return running_total(F.lit(1) if counting is None else counting.cast("int"))


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the previous row, or null on a group's first row."""
    return _offset_value(value, F.max_by, F.lag)


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the next row, or null on a group's last row."""
    return _offset_value(value, F.min_by, F.lead)


def _offset_value(
    value: Column,
    boundary_agg: Callable[[Column, Column], Column],
    offset_fn: Callable[[Column], Column],
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda boundary_values, slice_window: offset_fn(boundary_values).over(
            slice_window
        ),
        lambda carry_in, row_window: F.coalesce(
            offset_fn(wrapped).over(row_window), carry_in
        )["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window over ``rows`` in ascending ``order_by``, which must be unique within each group."""

    sliced: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ) -> SlicedWindow:
        """Range-partition ``df`` into slices. Without ``group_by``, all rows form a single group.

        The slices are materialized because range boundaries are sampled and would differ if they
        were recomputed after an executor loss.
        """
        partitioned = df.repartitionByRange(*group_by, *order_by)
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return cls(sliced, group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns computed so far, without the slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter by ``condition``. Later window functions see only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def derive(self, **columns: Column) -> SlicedWindow:
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def measure(self, **window_fns: SlicedWindowFunction) -> SlicedWindow:
        """Add one column for each window function."""
        partition_cols = [*self.group_by, _SLICE_COLUMN]
        row_window = Window.partitionBy(*partition_cols).orderBy(*self.order_by)
        # Safe to broadcast: only groups that span slices have carry-ins, at most two per slice.
        joined = self.sliced.join(
            F.broadcast(self._carried(window_fns)), partition_cols, "left"
        )
        result_cols = {
            name: fn.finish(F.col(name), row_window) for name, fn in window_fns.items()
        }
        return replace(self, sliced=joined.withColumns(result_cols))

    def _carried(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        sort_key = F.struct(*self.order_by)
        summaries = self.sliced.groupBy(*self.group_by, _SLICE_COLUMN).agg(
            *(fn.summarise(sort_key).alias(name) for name, fn in window_fns.items())
        )
        group_window = Window.partitionBy(*self.group_by)
        slice_window = group_window.orderBy(_SLICE_COLUMN)
        carry_cols = {
            name: fn.carry(F.col(name), slice_window) for name, fn in window_fns.items()
        }
        return (
            summaries.withColumns(
                {**carry_cols, "_spans_cut": F.count("*").over(group_window) > 1}
            )
            .where("_spans_cut")
            .drop("_spans_cut")
        )
