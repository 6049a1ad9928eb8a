"""Periods that roll over on a maximum age or an idle timeout, as in log file rotation.

A period's age is measured from its first row, so each start depends on the previous one. This
sequential scan runs over a summary with one row per key and cell (a time bucket of a few seconds)
rather than over the raw rows.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyweir.functions.clock import SECOND, micros, shift_timestamp, window_start
from tallyweir.operators.joins import Lookup
from tallyweir.storage import checkpoint_df

# Timestamp resolution bounds the number of distinct timestamps in a cell this short.
_TIME_BUCKET_SIZE = 5 * SECOND
# A cell with more distinct timestamps is reduced to its min and max until a rollover falls in it.
_MAX_DETAILED_TIMESTAMPS = 32


def _events(cells: DataFrame, keys: Sequence[str], age: int, idle: int) -> DataFrame:
    """Scan each key's cells in time order and return those where a period or an idle gap starts.

    A start inside a summarised cell is estimated as its earliest possible time and flagged
    `_guessed`.
    """
    passthrough_cols = [*keys, "_cell", "_expiry"]

    def find_period_starts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        period_start = 0
        for batch in batches:
            starts, estimated_flags = [], []
            columns = (
                batch[name].to_pylist()
                for name in ("_resumes", "_instants", "_detailed")
            )
            for follows_gap, timestamps, is_detailed in zip(*columns):
                rollover_at = timestamps[0] if follows_gap else period_start + age
                opens_period = rollover_at <= timestamps[-1]
                is_estimated = (
                    opens_period and not is_detailed and rollover_at > timestamps[0]
                )
                if opens_period:
                    period_start = (
                        rollover_at
                        if is_estimated
                        else timestamps[bisect_left(timestamps, rollover_at)]
                    )
                starts.append(period_start if opens_period else None)
                estimated_flags.append(is_estimated)
            yield (
                batch.select(passthrough_cols)
                .append_column("_opened", pa.array(starts, pa.int64()))
                .append_column("_guessed", pa.array(estimated_flags))
            )

    key_window = Window.partitionBy(*keys).orderBy("_cell")
    first_ts = element_at("_instants", 1)
    last_ts = element_at("_instants", -1)
    gap_before = first_ts - lag(last_ts).over(key_window)
    gap_after = lead(first_ts).over(key_window) - last_ts
    gaps_df = cells.withColumns(
        {
            "_resumes": coalesce(gap_before >= idle, lit(True)),
            "_expiry": when(gap_after < idle, None).otherwise(last_ts + idle),
        }
    )
    schema = f"{gaps_df.select(*passthrough_cols).schema.toDDL()}, _opened BIGINT, _guessed BOOLEAN"
    scanned_df = gaps_df.sortWithinPartitions(*keys, "_cell").mapInArrow(
        find_period_starts, schema
    )
    return scanned_df.filter("_opened IS NOT NULL OR _expiry IS NOT NULL")


def compute_periods(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_age: timedelta,
    max_idle: timedelta,
) -> DataFrame:
    """Return each key's periods: a 1-based `period_no`, `opened_at` and an exclusive `closed_at`.

    A row opens a period if it is the first for its key, is at least `max_age` after the first row
    of the current period, or is at least `max_idle` after the previous row. Keys must not be null.
    """
    cell_width = min(_TIME_BUCKET_SIZE, max_age, max_idle)
    cell_start = window_start(time, cell_width)
    cell_step = lit(micros(cell_width))
    cells = (
        df.groupBy(*keys, unix_micros(cell_start).alias("_cell"))
        .agg(sort_array(collect_set(unix_micros(time))).alias("_instants"))
        .withColumn("_detailed", size("_instants") <= _MAX_DETAILED_TIMESTAMPS)
    )
    summary_timestamps = expr(
        "if(_detailed, _instants, array(_instants[0], element_at(_instants, -1)))"
    )
    resolved_dfs, lookahead = [], cell_width
    while True:
        summary_df = cells.withColumn("_instants", summary_timestamps)
        events_df = checkpoint_df(
            _events(summary_df, keys, micros(max_age), micros(max_idle))
        )
        estimated_df = events_df.filter("_guessed")
        if estimated_df.isEmpty():
            break
        # Rescan only keys with an estimated start. Correcting it delays all later starts, so also
        # expand the cells after each start. Doubling the lookahead keeps the number of passes low.
        unresolved_keys = Lookup(estimated_df.select(*keys).distinct())
        resolved_dfs.append(unresolved_keys.join(events_df, keys, "left_anti"))
        starts_df = unresolved_keys.join(
            events_df.filter("_opened IS NOT NULL"), keys, "left_semi"
        )
        lookahead_cell = explode(
            sequence("_cell", col("_cell") + micros(lookahead), cell_step)
        )
        cells_to_expand = starts_df.select(
            *keys, lookahead_cell.alias("_cell"), lit(True).alias("_wanted")
        ).distinct()
        cells = checkpoint_df(
            unresolved_keys.join(cells, keys, "left_semi")
            .join(cells_to_expand, [*keys, "_cell"], "left")
            .withColumn("_detailed", expr("_detailed OR _wanted IS NOT NULL"))
            .drop("_wanted")
        )
        lookahead = min(2 * lookahead, max_age + cell_width)
    events_df = reduce(DataFrame.unionByName, resolved_dfs, events_df)

    key_window = Window.partitionBy(*keys).orderBy("_cell")
    # An idle gap closes the period only if no other period opens first. If one does, this period
    # has already reached `max_age`.
    idle_expiry = coalesce("_expiry", lead("_expiry").over(key_window))
    return (
        events_df.withColumn(
            "_closed", least(idle_expiry, col("_opened") + micros(max_age))
        )
        .filter("_opened IS NOT NULL")
        .select(
            *keys,
            row_number().over(key_window).cast("bigint").alias("period_no"),
            timestamp_micros("_opened").alias("opened_at"),
            timestamp_micros("_closed").alias("closed_at"),
        )
    )


def with_period(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each row to its enclosing period in `periods_df`, the output of `compute_periods`."""
    first_bucket = window_start("opened_at", max_age)
    candidate_bucket = explode(
        array(first_bucket, shift_timestamp(first_bucket, max_age))
    )
    return (
        Lookup(periods_df.withColumn("_bucket", candidate_bucket))
        .join(df.withColumn("_bucket", window_start(time, max_age)), [*keys, "_bucket"])
        .filter(f"{time} >= opened_at AND {time} < closed_at")
        .drop("_bucket")
    )
