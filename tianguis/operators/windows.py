"""Skew-aware window functions for groups of any size.

A standard window sorts an entire group in one task. Here, oversized groups are range-partitioned
into consecutive sections. The window function runs within each section and is combined with one
summary row from each of the other sections, so the result is identical to a standard window's.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tianguis.operators.joins import broadcast_if_small
from tianguis.sources.scratch import checkpoint_rows
from tianguis.sources.sizing import repartition_by_keys

MAX_WINDOW_ROWS = 250_000

Order = Sequence[Column | str]
Aggregate = Callable[[Column], Column]

_BEFORE = Window.unboundedPreceding, -1
_WHOLE = Window.unboundedPreceding, Window.unboundedFollowing


def fits_one_task(n_rows: int) -> bool:
    """Return whether a group of ``n_rows`` rows is small enough for a single task."""
    return n_rows <= MAX_WINDOW_ROWS


@dataclass(frozen=True)
class GroupWindow:
    """A window partitioned by ``groups`` and sorted by ``order``, which must have no ties.

    Each window function adds its result as the column ``name``. If ``in_sections`` is set, the rows
    must have a ``section`` column that increases with the sort order.
    """

    groups: Sequence[str]
    order: Order
    in_sections: bool = False

    def within(self, column: str) -> "GroupWindow":
        """Return a window with the same ordering and ``column`` as an extra partition key."""
        return replace(self, groups=[*self.groups, column])

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, which must be non-null and increase in sort order."""
        return self._add(
            rows, name, value, lambda v, w: lag(v).over(w), F.max, coalesce
        )

    def following(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, which must be non-null and increase in sort order."""
        return self._add(
            rows, name, value, lambda v, w: lead(v).over(w), F.min, coalesce
        )

    def sum_before(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum over the preceding rows, defaulting to 0."""

        def running_sum(col: Column, window: WindowSpec) -> Column:
            return coalesce(F.sum(col).over(window.rowsBetween(*_BEFORE)), lit(0))

        return self._add(
            rows, name, value, running_sum, F.sum, lambda local, carry: local + carry
        )

    def max_before(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null value over the preceding rows."""
        return self._add(
            rows, name, value, _make_window_aggregate(F.max, _BEFORE), F.max, greatest
        )

    def overall(
        self, rows: DataFrame, name: str, value: Column, agg_fn: Aggregate
    ) -> DataFrame:
        """Add the ``sum``, ``min`` or ``max`` over the entire group."""
        window_fn = _make_window_aggregate(agg_fn, _WHOLE)
        return self._add(rows, name, value, window_fn, agg_fn, lambda _, carry: carry)

    def _add(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        agg_fn: Aggregate,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply ``window_fn`` within each section and across section summaries, then combine."""
        by_group = Window.partitionBy(*self.groups)
        if not self.in_sections:
            return rows.withColumn(
                name, window_fn(value, by_group.orderBy(*self.order))
            )
        rows = checkpoint_rows(rows)
        section_keys = [*self.groups, "section"]
        summaries = rows.groupBy(*section_keys).agg(agg_fn(value).alias(name))
        carry_df = summaries.withColumn(
            name, window_fn(F.col(name), by_group.orderBy("section"))
        )
        local_result = window_fn(
            value, Window.partitionBy(*section_keys).orderBy(*self.order)
        )
        joined = rows.join(broadcast_if_small(carry_df), section_keys)
        return joined.withColumn(name, combine_fn(local_result, F.col(name)))


def apply_skew_aware_window(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    compute: Callable[[DataFrame, GroupWindow], DataFrame],
    at_most: int | None = None,
) -> DataFrame:
    """Run ``compute`` with a standard window on regular groups and a sectioned one on skewed ones.

    Group columns must not be null. ``at_most`` is an optional upper bound on group size. If that
    many rows fit in one task, counting the groups is skipped.
    """
    groups, window = list(groups), GroupWindow(groups, order)
    if at_most is not None and fits_one_task(at_most):
        return compute(rows, window)
    rows = checkpoint_rows(rows)
    group_sizes = rows.groupBy(*groups).agg(count("*").alias("group_size"))
    skewed_groups = checkpoint_rows(
        group_sizes.filter(F.col("group_size") > MAX_WINDOW_ROWS)
    )
    n_rows = rows.count()
    if skewed_groups.isEmpty():
        return compute(repartition_by_keys(rows, groups, n_rows), window)
    skewed_groups = broadcast_if_small(skewed_groups)
    skewed_df = rows.join(skewed_groups, groups, "semi").repartitionByRange(
        *groups, *order
    )
    sectioned_df = skewed_df.withColumn("section", spark_partition_id())
    regular_df = repartition_by_keys(
        rows.join(skewed_groups, groups, "anti"), groups, n_rows
    )
    return compute(regular_df, window).unionByName(
        compute(sectioned_df, replace(window, in_sections=True)).drop("section")
    )


def _make_window_aggregate(
    agg_fn: Aggregate, frame: tuple[int, int]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda col, window: agg_fn(col).over(window.rowsBetween(*frame))
