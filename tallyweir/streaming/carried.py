"""Stateful operators that persist their state in tables between micro-batches.

Each operator has its own state table, `<output>/state/<name>`, with a bounded number of rows per
key. Every batch rewrites that table, which suits low-cardinality keys such as stocks or months.
For keys whose cardinality grows with the input volume, see `keyed`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit

from tallyweir.functions.clock import micros, micros_between
from tallyweir.operators.folds import Folds, fold, max_fold
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import SliceBoundaries
from tallyweir.sinks.versions import list_versions, write_version
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.ordered import OrderedBatch


def is_initialised(spark: SparkSession, output: str, table: str) -> bool:
    """Return whether `table` has a version written by `initialise_state` or by a batch."""
    return bool(list_versions(spark, f"{output}/{table}"))


def initialise_state(output: str, table: str, df: DataFrame) -> None:
    """Write `df` as the initial state of `table`, unless a version already exists."""
    if not is_initialised(df.sparkSession, output, table):
        write_version(df, f"{output}/{table}", 0)


def with_stateful_running_aggregates(
    batch: Batch,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Folds,
    boundaries: SliceBoundaries | None = None,
) -> DataFrame:
    """Apply `with_running_aggregates`, resuming from and updating the state table `name`."""
    totals_df = aggregate_with_state(batch, name, df, keys, folds)
    batch.keep(name, totals_df)
    return with_running_aggregates(
        df,
        keys,
        order,
        folds,
        earlier=batch.kept(name, totals_df.schema),
        cuts=boundaries,
    )


def with_stream_running_aggregates(
    batch: OrderedBatch, name: str, df: DataFrame, keys: Sequence[str], folds: Folds
) -> DataFrame:
    """Add stateful running aggregates per key to the current batch's rows, in stream order."""
    return with_stateful_running_aggregates(
        batch, name, df, keys, batch.order, folds, batch.cuts
    )


def aggregate_with_state(
    batch: Batch, name: str, df: DataFrame, keys: Sequence[str], folds: Folds
) -> DataFrame:
    """Aggregate `df` and merge the result with the previous batch's state table `name`."""
    return fold(df, keys, folds, batch.kept(name, fold(df, keys, folds).schema))


def emit_final_rows(
    batch: Batch, name: str, df: DataFrame, is_final: Column
) -> DataFrame:
    """Return the rows matching `is_final` and save the rest to the state table `name`."""
    flagged_df = batch.cached(df.withColumn("_final", coalesce(is_final, lit(False))))
    batch.keep(name, flagged_df.filter("NOT _final").drop("_final"))
    batch.await_writes()
    return flagged_df.filter("_final").drop("_final")


def union_with_state(batch: Batch, name: str, df: DataFrame) -> DataFrame:
    """Union `df` with the previous batch's state table `name`."""
    return df.unionByName(batch.kept(name, df.schema))


def aggregate_closed_windows(
    batch: OrderedBatch,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    close_after: timedelta,
    folds: Folds,
) -> DataFrame:
    """Aggregate `df` by key and `window_start`, and emit each window once, when it closes.

    A window closes when its key's latest `time_col` is at least `close_after` past its start.
    Spark's watermark cannot do this: it is global and advances only between micro-batches.
    """
    aggregates = {**folds, "_latest": max_fold(time_col)}
    windows_df = aggregate_with_state(
        batch, name, df, [*keys, "window_start"], aggregates
    )
    if keys:
        max_time = F.max("_latest").over(Window.partitionBy(*keys))
    else:
        windows_df = batch.cached(windows_df)
        max_time = windows_df.agg(F.max("_latest")).scalar()
    is_closed = lit(batch.closed) | (
        micros_between("window_start", max_time) >= micros(close_after)
    )
    return emit_final_rows(batch, name, windows_df, is_closed).drop("_latest")


def with_previous_window(
    batch: Batch,
    name: str,
    windows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `prev_<column>` from the key's previous window, even if it closed in an earlier batch."""
    state_cols = [*keys, "window_start", *columns]
    state_df = batch.kept(name, windows.select(*state_cols).schema)
    window_spec = Window.partitionBy(*keys).orderBy("window_start")
    lagged_df = batch.cached(
        windows.withColumn("_is_new", lit(True))
        .unionByName(state_df, allowMissingColumns=True)
        .withColumns(
            {
                **{
                    f"prev_{column}": lag(column).over(window_spec)
                    for column in columns
                },
                "_is_last": lead("window_start").over(window_spec).isNull(),
            }
        )
    )
    batch.keep(name, lagged_df.filter("_is_last").select(*state_cols))
    batch.await_writes()
    return lagged_df.filter("_is_new").drop("_is_new", "_is_last")
