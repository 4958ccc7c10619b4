"""Skew-tolerant window functions over ordered rows.

Each method is a standard window function, and chained calls share one shuffle and one sort. An
oversized key is split into slices that are processed in parallel and merged exactly: lag and lead
use the overlap between slices, running totals are offset by the total of the preceding slices, and
a run that crosses a slice boundary is merged from its partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from roadwatch.scaling.reuse import prepare_lookup_table, materialize
from roadwatch.scaling.run_measures import ROW_POSITION, Measure
from roadwatch.scaling.slicing import OVERLAP, SLICE, slice_oversized_keys

Aggregate = Callable[[Column], Column]


def previous(column: str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows back, or null if there is no such row. Requires ``Timeline.with_previous``."""
    return col(f"_{column}_back{offset}" if offset else column)


def following(column: str) -> Column:
    """Return the next row's value, or null in a key's last row. Requires ``Timeline.with_following``."""
    return col(f"_{column}_next")


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted ascending by ``order``.

    The input must be deterministic and have non-null keys. Rows that tie in the sort order must be
    interchangeable for the caller. ``reach`` is the maximum lag or lead offset.
    """

    _overlapping: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    _oversized: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        reach: int = 0,
        max_key_rows: int | None = None,
        tasks: int | None = None,
    ) -> Timeline:
        """Build a timeline. ``df`` is scanned once for oversized keys, so materialize it if it is expensive to compute.

        If the row count is known, pass ``max_key_rows`` to skip that scan for small inputs.
        ``tasks`` sets the number of partitions for the keys and slices; by default Spark decides.
        """
        sliced = slice_oversized_keys(
            df, key_cols, order_cols, reach, max_key_rows, tasks
        )
        df, order_cols, is_oversized = sliced or (df, tuple(order_cols), None)
        timeline = cls(df, tuple(key_cols), order_cols, reach, is_oversized)
        return (
            replace(timeline, _overlapping=df.repartition(tasks, *timeline._partition))
            if tasks
            else timeline
        )

    @property
    def is_sliced(self) -> bool:
        return self._oversized is not None

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding overlap copies. Columns prefixed with ``_`` are internal."""
        return (
            self._overlapping.where(f"{OVERLAP} = 0")
            if self.is_sliced
            else self._overlapping
        )

    def with_previous(self, *columns: str) -> Timeline:
        """Add the lag columns read by ``previous(column, offset)``, for offsets up to ``reach``."""
        window = self._neighbours
        offsets = range(1, self.reach + 1)
        return self.with_columns(
            **{
                f"_{name}_back{n}": lag(name, n).over(window)
                for name in columns
                for n in offsets
            }
        )

    def with_following(self, *columns: str) -> Timeline:
        """Add the lead columns read by ``following(column)``."""
        window = self._neighbours
        return self.with_columns(
            **{f"_{name}_next": lead(name).over(window) for name in columns}
        )

    def with_columns(self, **columns: Column) -> Timeline:
        return replace(self, _overlapping=self._overlapping.withColumns(columns))

    def transform(
        self, func: Callable[[DataFrame], DataFrame], split_by: Sequence[str] = ()
    ) -> Timeline:
        """Apply a row-wise transformation and append the new ``split_by`` columns to the key.

        ``func`` may filter rows, replicate them or add columns, but must preserve the existing columns.
        Lag and lead are unavailable afterwards, since the overlap may no longer contain the adjacent rows.
        """
        return replace(
            self, _overlapping=func(self.rows), key=(*self.key, *split_by), reach=0
        )

    def where(self, condition: Column) -> Timeline:
        return self.transform(lambda df: df.where(condition))

    def without_short_keys(self, min_rows: int) -> Timeline:
        """Drop keys with fewer than ``min_rows`` rows to reduce downstream work. Sliced keys are always kept."""
        counted = self.with_columns(
            _size=count("*").over(Window.partitionBy(*self._partition))
        )
        has_min_rows = col("_size") >= min_rows
        return counted.where(
            has_min_rows | self._oversized if self.is_sliced else has_min_rows
        )

    def with_running_sum(self, **values: Column) -> Timeline:
        """Add the running sum of each value, including the current row. Values must not be null."""
        return self._with_running(values, F.sum, _add_offset, last_row=0)

    def with_running_max(self, **values: Column) -> Timeline:
        """Add the running maximum of each value, including the current row and ignoring nulls."""
        return self._with_running(values, F.max, greatest, last_row=0)

    def with_earlier_max(self, **values: Column) -> Timeline:
        """Add the running maximum of each value, excluding the current row and ignoring nulls."""
        return self._with_running(values, F.max, greatest, last_row=-1)

    def with_run_number(self, name: str, continues: Column) -> Timeline:
        """Number each key's runs from 1. A row starts a new run unless ``continues`` is true."""
        return self.with_running_sum(**{name: _run_start_flag(continues)})

    def summarize_runs(
        self, name: str, continues: Column, **measures: Measure
    ) -> DataFrame:
        """Aggregate each run (see ``with_run_number``) into one row with its key, run number and measures."""
        window = self._window
        position = row_number().over(window).cast("long")
        if self.is_sliced:
            position += expr(f"shiftleft(coalesce({SLICE}, 0), 32)")
        run_number = F.sum(_run_start_flag(continues)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

        def aggregate_runs(df: DataFrame, aggs: list[Column]) -> DataFrame:
            return (
                df.withColumns({name: run_number, ROW_POSITION: position})
                .groupBy(*self._partition, name)
                .agg(*aggs)
            )

        full_aggs = [measure.whole(column) for column, measure in measures.items()]
        if not self.is_sliced:
            return aggregate_runs(self.rows, full_aggs)

        # A slice's run 0 began in an earlier slice, so offsetting by the preceding run count aligns their numbers.
        # Only the partial aggregates of sliced keys are materialized. Spark filters out other keys before the shuffle.
        partial_aggs = [
            agg
            for column, measure in measures.items()
            for agg in measure.of_piece(column)
        ]
        partial_df = materialize(
            aggregate_runs(self.rows.where(self._oversized), partial_aggs)
        )
        merged_df = (
            self._carry_over(
                partial_df,
                partial_df,
                {name: (col(name) > 0).cast("long")},
                F.sum,
                _add_offset,
            )
            .groupBy(*self.key, name)
            .agg(*(measure.merged(column) for column, measure in measures.items()))
        )
        return merged_df.unionByName(
            aggregate_runs(self.rows.where(~self._oversized), full_aggs).select(
                *merged_df.columns
            )
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.key, SLICE] if self.is_sliced else [*self.key]

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    @property
    def _neighbours(self) -> WindowSpec:
        if not self.reach:
            raise ValueError(
                "neighbours need a timeline with a reach, and before any filter"
            )
        return self._window

    def _with_running(
        self,
        values: dict[str, Column],
        aggregate: Aggregate,
        combine: Callable[..., Column],
        last_row: int,
    ) -> Timeline:
        running_window = self._window.rowsBetween(Window.unboundedPreceding, last_row)
        df = self.rows.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
        if self.is_sliced:
            df = self._carry_over(
                df, self.rows.where(self._oversized), values, aggregate, combine
            )
        return replace(self, _overlapping=df, reach=0)

    def _carry_over(
        self,
        df: DataFrame,
        source_df: DataFrame,
        values: dict[str, Column],
        aggregate: Aggregate,
        combine: Callable[..., Column],
    ) -> DataFrame:
        """Combine each named column of ``df`` with its value's aggregate over the preceding slices of ``source_df``."""
        prefix_cols = {name: f"_{name}_before" for name in values}
        prefix_window = (
            Window.partitionBy(*self.key)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_df = prepare_lookup_table(
            source_df.groupBy(*self._partition)
            .agg(
                *(
                    aggregate(value).alias(prefix_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    column: aggregate(col(column)).over(prefix_window)
                    for column in prefix_cols.values()
                }
            )
        )
        combined_cols = {
            name: combine(col(name), col(column))
            for name, column in prefix_cols.items()
        }
        return (
            df.join(prefix_df, self._partition, "left")
            .withColumns(combined_cols)
            .drop(*prefix_cols.values())
        )


def _run_start_flag(continues: Column) -> Column:
    return when(continues, 0).otherwise(1)


def _add_offset(own: Column, before: Column) -> Column:
    return own + coalesce(before, lit(0))
