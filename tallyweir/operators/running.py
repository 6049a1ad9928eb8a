"""Skew-tolerant running aggregates that spread a single key across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, isnull, lit, row_number, struct, when

from tallyweir.operators.folds import Folds, with_partial_aggregates, fold
from tallyweir.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    compute_hot_key_boundaries,
    with_slice,
)

_PREFIX_COLUMN = "_opening"


def _compute_prefix_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], folds: Folds, earlier: DataFrame | None
) -> DataFrame:
    """Aggregate all data preceding each slice of a key, omitting slices with no preceding data."""
    totals_df = fold(sliced_df, [*keys, SLICE_COLUMN], folds)
    if earlier is not None:
        totals_df = totals_df.unionByName(
            earlier.select(*keys, *folds, lit(-1).alias(SLICE_COLUMN))
        )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = {
        name: agg.combine(name).over(preceding_window) for name, agg in folds.items()
    }
    has_preceding = row_number().over(slice_window) > 1
    return totals_df.withColumns({**prefix_aggs, "_has_past": has_preceding}).filter(
        "_has_past"
    )


def _attach_prefix_aggregates(
    sliced_df: DataFrame,
    prefix_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    folds: Folds,
) -> DataFrame:
    """Union each slice's partial aggregates with its prefix row, flagged by `_PREFIX_COLUMN`."""
    if not prefix_dfs:
        return with_partial_aggregates(sliced_df, folds).withColumn(
            _PREFIX_COLUMN, lit(False)
        )
    combined_df = sliced_df
    for prefix_df in prefix_dfs:
        prefix_rows_df = prefix_df.select(
            *keys, SLICE_COLUMN, struct(*folds).alias(_PREFIX_COLUMN)
        )
        combined_df = combined_df.unionByName(prefix_rows_df, allowMissingColumns=True)
    is_data_row = isnull(_PREFIX_COLUMN)
    partial_aggs = {
        name: when(is_data_row, agg.column).otherwise(col(f"{_PREFIX_COLUMN}.{name}"))
        for name, agg in folds.items()
    }
    # Partial aggregates duplicate input columns, so compute them after the shuffle.
    return combined_df.repartition(*keys, SLICE_COLUMN).withColumns(
        {**partial_aggs, _PREFIX_COLUMN: ~is_data_row}
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    *,
    inclusive: bool = True,
    earlier: DataFrame | None = None,
    cuts: SliceBoundaries | None = None,
) -> DataFrame:
    """Add per-key running aggregates to each row.

    The sort order is range-partitioned into slices. Each key's slices are aggregated, map-side
    first, and a window over those few totals gives each slice its prefix aggregate. The prefix is
    then sorted ahead of the slice's rows, so rows are shuffled once, with no join or broadcast.

    Args:
        df: The input. It is read more than once, so it should be a scan, cached or checkpointed.
        keys: The grouping columns; null is treated as a regular key. May be empty.
        order: Columns that sort a key's rows without ties. The first must be an integer, date or
            timestamp.
        folds: The aggregates to add, by output column name.
        inclusive: Whether to include the current row. If false, a key's first row gets nulls.
        earlier: Per-key results of the same aggregates over the rows that precede `df`.
        cuts: Slice boundaries from `compute_range_boundaries`, applied to every key. By default
            only hot keys, detected by sampling, are sliced, which suits high-cardinality keys.
    """
    is_hot, cuts = (
        compute_hot_key_boundaries(df, keys, order)
        if cuts is None
        else (lit(True), cuts)
    )
    is_sliced = is_hot & lit(bool(cuts))
    slice_id = when(is_sliced, col(SLICE_COLUMN)).otherwise(0)
    sliced_df = with_slice(df, order, cuts).withColumn(SLICE_COLUMN, slice_id)

    prefix_dfs = []
    if earlier is not None:
        prefix_dfs.append(earlier.filter(~is_sliced).withColumn(SLICE_COLUMN, lit(0)))
        earlier = earlier.filter(is_sliced)
    if cuts:
        prefix_dfs.append(
            _compute_prefix_aggregates(
                sliced_df.filter(is_sliced), keys, folds, earlier
            )
        )
    partials_df = _attach_prefix_aggregates(sliced_df, prefix_dfs, keys, folds)

    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(desc(_PREFIX_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_aggs = {
        name: agg.combine(name).over(running_window) for name, agg in folds.items()
    }
    return (
        partials_df.withColumns(running_aggs)
        .filter(f"NOT {_PREFIX_COLUMN}")
        .drop(SLICE_COLUMN, _PREFIX_COLUMN)
    )


def group_no(position: str, size: int) -> Column:
    """Map a running count to its 1-based group number, for consecutive groups of `size` rows."""
    if size < 1:
        raise ValueError("a group holds at least one row")
    return expr(f"({position} - 1) DIV {size} + 1")
