"""Aggregates over a trailing time window that ends at each row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tallyweir.functions.clock import micros_between, shift_timestamp, window_start
from tallyweir.operators.folds import Fold, Folds, count, fold
from tallyweir.operators.joins import Lookup
from tallyweir.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    compute_range_boundaries,
    get_max_slices,
    get_rows_per_slice,
    with_slice,
)
from tallyweir.session import get_shuffle_parallelism

_BLOCK = "_block"
_BUCKET = "_bucket"
# A block also needs the preceding span, so about one row in this many is shuffled twice.
_SPANS_PER_BLOCK = 6
# Hash partitioning stays balanced only while each block has at most this share of a slice's rows.
_SKEW_THRESHOLD = 0.25


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


_PAIRWISE_COMBINERS = {F.sum: _null_safe_add, F.max: greatest, F.min: least}


def _block_start(time_col: Column | str, span: timedelta) -> Column:
    return window_start(time_col, _SPANS_PER_BLOCK * span)


def _assign_blocks(df: DataFrame, time_col: str, span: timedelta) -> DataFrame:
    """Assign each row to its `_BLOCK`, and also to the next if a window there can include it."""
    current_block = _block_start(time_col, span)
    last_block = _block_start(shift_timestamp(time_col, span), span)
    blocks = when(current_block == last_block, array(current_block)).otherwise(
        array(current_block, last_block)
    )
    return df.withColumn(_BLOCK, explode(blocks))


def _find_skewed_blocks(blocked_df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return the blocks large enough to cause task skew. `get_max_slices` bounds their number."""
    spark = blocked_df.sparkSession
    sizes_df = fold(blocked_df, block_keys, {"_size": count()})
    avg_slice_size = sizes_df.agg(F.sum("_size")).scalar() / get_max_slices(spark)
    slice_size = greatest(avg_slice_size, lit(get_rows_per_slice(spark)))
    return sizes_df.filter(col("_size") > _SKEW_THRESHOLD * slice_size).select(
        *block_keys
    )


def _assign_buckets(df: DataFrame, time_col: str, span: timedelta) -> DataFrame:
    """Assign each row to its `_BUCKET` and the next, keeping only buckets within its block."""
    current_bucket = window_start(time_col, span)
    bucketed_df = df.withColumn(
        _BUCKET, explode(array(current_bucket, shift_timestamp(current_bucket, span)))
    )
    return bucketed_df.filter(_block_start(_BUCKET, span) == col(_BLOCK))


def _aggregate_ranges(
    bucketed_df: DataFrame,
    block_keys: Sequence[str],
    time_col: str,
    span: timedelta,
    folds: Folds,
) -> DataFrame:
    """Compute trailing aggregates per bucket and drop the rows copied from the previous bucket."""
    in_current_bucket = col(time_col) >= col(_BUCKET)
    bucket_window = Window.partitionBy(*block_keys, _BUCKET)
    offset = micros_between(window_start(time_col, span), time_col)
    head_window = bucket_window.orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_window = bucket_window.orderBy(offset.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_aggs = {
        f"_tail_{name}": agg.combine(when(~in_current_bucket, agg.column)).over(
            tail_window
        )
        for name, agg in folds.items()
    }
    range_aggs = {
        name: _PAIRWISE_COMBINERS[agg.combine](
            agg.combine(agg.column).over(head_window), col(f"_tail_{name}")
        )
        for name, agg in folds.items()
    }
    return (
        bucketed_df.withColumns(tail_aggs)
        .filter(in_current_bucket)
        .withColumns(range_aggs)
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    folds: Folds,
    spread_by: str,
    cuts: SliceBoundaries | None = None,
) -> DataFrame:
    """Add sums, minima and maxima over each key's rows in `(time_col - span, time_col]`.

    A sliding RANGE frame would recompute the whole range for every row, in one task per key.
    Instead, time is split into buckets of width `span`, so a range is the head of one bucket plus
    the tail of the previous one. Both are expanding frames, which take linear time to compute,
    and each bucket is its own window partition. Rows are shuffled once, by key and block (a few
    adjacent buckets).

    Block sizes are counted first, so `df` should be a scan, cached or checkpointed. Skewed blocks
    are pre-aggregated by timestamp; slices of the unique column `spread_by` salt the join back to
    the rows, which spreads out hot timestamps. Rows with a null key or timestamp are dropped.
    """
    cuts = compute_range_boundaries(df, [spread_by]) if cuts is None else cuts
    block_keys = [*keys, _BLOCK]
    output_cols = [*df.columns, *folds]
    non_null_df = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, time_col))
    )
    blocked_df = _assign_blocks(
        with_slice(non_null_df, [spread_by], cuts), time_col, span
    )

    def aggregate_by_row(subset_df: DataFrame) -> DataFrame:
        # Every row is sorted in two buckets, so give each task half a slice's worth of rows.
        num_partitions = max(
            2 * (len(cuts) + 1), get_shuffle_parallelism(df.sparkSession)
        )
        bucketed_df = _assign_buckets(
            subset_df.repartition(num_partitions, *block_keys), time_col, span
        )
        return _aggregate_ranges(bucketed_df, block_keys, time_col, span, folds).select(
            *output_cols
        )

    def aggregate_by_timestamp(subset_df: DataFrame) -> DataFrame:
        join_keys = [*keys, time_col, SLICE_COLUMN]
        bucketed_df = _assign_buckets(
            fold(subset_df, [*join_keys, _BLOCK], folds), time_col, span
        )
        merge_aggs = {name: Fold(col(name), agg.combine) for name, agg in folds.items()}
        range_aggs_df = _aggregate_ranges(
            bucketed_df.repartition(*block_keys, _BUCKET),
            block_keys,
            time_col,
            span,
            merge_aggs,
        )
        return (
            subset_df.filter(col(time_col) >= col(_BLOCK))
            .join(range_aggs_df, join_keys)
            .select(*output_cols)
        )

    skewed_blocks = Lookup(_find_skewed_blocks(blocked_df, block_keys))
    if skewed_blocks.is_empty:
        return aggregate_by_row(blocked_df)
    non_skewed_df, skewed_df = (
        skewed_blocks.join(blocked_df, block_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate_by_row(non_skewed_df).union(aggregate_by_timestamp(skewed_df))
