"""Time windows and late-data checks. The windows work on both tables and watermarked streams."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window

from tallyweir.functions.clock import (
    format_interval,
    micros,
    micros_between,
    window_start,
)
from tallyweir.operators.folds import Folds, with_partial_aggregates, max_fold

# The running aggregate used by the late-data checks: each key's maximum event time so far.
MAX_EVENT_TIME_AGGS = {"seen_ts": max_fold("ts")}


def _aggregate_by_window(
    df: DataFrame, keys: Sequence[str], window: Column, folds: Folds
) -> DataFrame:
    agg_exprs = [agg.combine(name).alias(name) for name, agg in folds.items()]
    return (
        with_partial_aggregates(df, folds)
        .groupBy(*keys, window.alias("_window"))
        .agg(*agg_exprs)
        .selectExpr(
            *keys, "_window.start AS window_start", "_window.end AS window_end", *folds
        )
    )


def aggregate_time_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    folds: Folds,
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and non-empty window: tumbling by default, or sliding if `slide` is set."""
    return _aggregate_by_window(
        df,
        keys,
        F.window(time_col, format_interval(size), format_interval(slide or size)),
        folds,
    )


def aggregate_session_windows(
    df: DataFrame, keys: Sequence[str], time_col: str, folds: Folds, gap: timedelta
) -> DataFrame:
    """Aggregate per key and session; `window_end` is `gap` after the session's last row."""
    return _aggregate_by_window(
        df, keys, session_window(time_col, format_interval(gap)), folds
    )


def assign_tumbling_windows(df: DataFrame, time_col: str, size: timedelta) -> DataFrame:
    """Add `window_start`, the start of the tumbling window that contains each row."""
    return df.withColumn("window_start", window_start(time_col, size))


def assign_sliding_windows(
    df: DataFrame, time_col: str, size: timedelta, slide: timedelta
) -> DataFrame:
    """Emit each row once per sliding window that contains it, with that `window_start`."""
    return df.withColumn(
        "window_start",
        F.window(time_col, format_interval(size), format_interval(slide))["start"],
    )


def is_late_for_window(size: timedelta) -> Column:
    """Check whether the key's max event time (`seen_ts`) is past the row's tumbling window."""
    return window_start("seen_ts", size) > col("ts")


def is_past_grace_period(grace_period: timedelta) -> Column:
    """Check whether the row lags its key's max event time (`seen_ts`) by over `grace_period`."""
    return micros_between("ts", "seen_ts") > micros(grace_period)
