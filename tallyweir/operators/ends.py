"""First and last value per time window, computed without sorting the input.

`max(struct(time, order, value))` returns the last value, but a struct forces Spark to use sort
aggregation, whereas numeric types allow hash aggregation. Each row's sort key is therefore packed
into one integer: its time offset within the window in the high bits, followed by as many low bits
of `order` as fit. The remaining bits of `order` become an extra grouping key, so only a few partial
aggregates are compared as structs.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, shiftright

from tallyweir.functions.clock import micros, micros_between
from tallyweir.operators.folds import (
    Fold,
    Folds,
    max_by_fold,
    min_by_fold,
    fold,
    max_fold,
    min_fold,
)
from tallyweir.operators.windows import assign_tumbling_windows


def aggregate_windows_with_open_close(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    order: str,
    value: str,
    folds: Folds,
) -> DataFrame:
    """Aggregate per key and tumbling window, and add `open_<value>` and `close_<value>`.

    These come from the window's first and last row by `time`, with ties broken by the integer
    column `order`.
    """
    window_keys = [*keys, "window_start"]
    low_bits = 63 - micros(size).bit_length()
    order_col = col(order).cast("bigint")
    shifted_offset = shiftleft(micros_between("window_start", time), low_bits)
    windowed = assign_tumbling_windows(df, time, size).withColumns(
        {
            "_high_bits": shiftright(order_col, low_bits),
            "_place": shifted_offset + order_col.bitwiseAND(2**low_bits - 1),
        }
    )
    partial_folds = {
        "_first": min_fold("_place"),
        "_last": max_fold("_place"),
        "_open": min_by_fold(value, by="_first"),
        "_close": max_by_fold(value, by="_last"),
    }
    final_folds = {
        "_open": min_fold(
            f"struct(shiftright(_first, {low_bits}), _high_bits, _open AS value)"
        ),
        "_close": max_fold(
            f"struct(shiftright(_last, {low_bits}), _high_bits, _close AS value)"
        ),
        **{name: Fold(name, agg.combine) for name, agg in folds.items()},
    }
    partials = fold(windowed, [*window_keys, "_high_bits"], {**partial_folds, **folds})
    return fold(partials, window_keys, final_folds).selectExpr(
        *window_keys,
        f"_open.value AS open_{value}",
        f"_close.value AS close_{value}",
        *folds,
    )
