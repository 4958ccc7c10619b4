"""Aggregates over a run of consecutive rows, with support for merging partial results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, when

# Increasing row position within a key. Ordering by it rather than by a struct keeps the aggregation hash-based.
ROW_POSITION = "_place"


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: ``combine(value)``, or ``combine(value, rank)`` to select a single row's value."""

    combine: Callable[..., Column]
    value: Column | str
    rank: Column | None = None

    def whole(self, name: str) -> Column:
        args = [self.value] if self.rank is None else [self.value, self.rank]
        return self.combine(*args).alias(name)

    def of_piece(self, name: str) -> list[Column]:
        """Return the partial aggregates for ``merged``. Partial runs don't interleave, so one rank each orders them."""
        return (
            [self.whole(name)]
            if self.rank is None
            else [self.whole(name), F.min(self.rank).alias(f"_{name}_rank")]
        )

    def merged(self, name: str) -> Column:
        return Measure(
            self.combine, name, None if self.rank is None else col(f"_{name}_rank")
        ).whole(name)


def count(condition: Column | None = None) -> Measure:
    """Count the rows, optionally only those matching ``condition``."""
    return total(lit(1) if condition is None else when(condition, 1).otherwise(0))


def total(value: Column | str) -> Measure:
    return Measure(F.sum, value)


def least(value: Column | str) -> Measure:
    return Measure(F.min, value)


def greatest(value: Column | str) -> Measure:
    return Measure(F.max, value)


def first(value: Column | str, condition: Column | None = None) -> Measure:
    """Select the value from the first row, or from the first row matching ``condition``."""
    return Measure(min_by, value, _place(condition))


def last(value: Column | str, condition: Column | None = None) -> Measure:
    """Select the value from the last row, or from the last row matching ``condition``."""
    return Measure(max_by, value, _place(condition))


def _place(condition: Column | None) -> Column:
    return (
        col(ROW_POSITION) if condition is None else when(condition, col(ROW_POSITION))
    )
