"""Folds: mergeable aggregates that use one function to combine both rows and partial results.

This lets the same definition be used for a plain `groupBy`, a running total distributed across
tasks, a window that spans micro-batches, and an upsert into a stored table.
Values are columns or SQL expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    max_by,
    min_by,
    sort_array,
)


class Fold(NamedTuple):
    """A per-row partial result and the aggregate function that merges partial results."""

    value: Column | str
    combine: Callable[[str], Column]

    @property
    def column(self) -> Column:
        """`value` as a column."""
        return expr(self.value) if isinstance(self.value, str) else self.value


Folds = Mapping[str, Fold]


def count() -> Fold:
    """Return a fold that counts rows."""
    return total("1L")


def total(value: Column | str) -> Fold:
    """Return a fold that sums `value`."""
    return Fold(value, F.sum)


def min_fold(value: Column | str) -> Fold:
    """Return a fold for the minimum of `value`. Use a struct, sort key first, to keep other fields."""
    return Fold(value, F.min)


def max_fold(value: Column | str) -> Fold:
    """Return a fold for the maximum of `value`. Use a struct, sort key first, to keep other fields."""
    return Fold(value, F.max)


def min_by_fold(value: Column | str, by: str) -> Fold:
    """Return a fold that takes `value` from the row selected by the `min_fold` named `by`."""
    return Fold(value, lambda name: min_by(name, by))


def max_by_fold(value: Column | str, by: str) -> Fold:
    """Return a fold that takes `value` from the row selected by the `max_fold` named `by`."""
    return Fold(value, lambda name: max_by(name, by))


def members(*columns: str) -> Fold:
    """Return a fold that collects rows into a sorted struct array. Group size must be bounded."""
    return Fold(
        f"array(struct({', '.join(columns)}))",
        lambda name: sort_array(flatten(collect_list(name))),
    )


def with_partial_aggregates(rows: DataFrame, folds: Folds) -> DataFrame:
    """Add one column per fold containing the partial result for that row."""
    return rows.withColumns({name: agg.column for name, agg in folds.items()})


def merge(partials: DataFrame, keys: Sequence[str], folds: Folds) -> DataFrame:
    """Combine partial results into one row per key."""
    agg_exprs = [agg.combine(name).alias(name) for name, agg in folds.items()]
    return partials.groupBy(*keys).agg(*agg_exprs)


def fold(
    rows: DataFrame, keys: Sequence[str], folds: Folds, earlier: DataFrame | None = None
) -> DataFrame:
    """Aggregate `rows` per key, merging in the `earlier` results of the same folds if provided."""
    partials = with_partial_aggregates(rows, folds)
    if earlier is not None:
        partials = partials.select(*keys, *folds).unionByName(
            earlier.select(*keys, *folds)
        )
    return merge(partials, keys, folds)
