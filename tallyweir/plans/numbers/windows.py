"""Non-keyed tumbling window sums over a feed of timestamped numbers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import SECOND, shift_timestamp
from tallyweir.operators.folds import count, max_fold, total
from tallyweir.operators.windows import (
    MAX_EVENT_TIME_AGGS,
    assign_tumbling_windows,
    is_late_for_window,
    aggregate_time_windows,
)
from tallyweir.sinks.logs import read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TIMED_NUMBER_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.carried import (
    aggregate_closed_windows,
    with_stream_running_aggregates,
)
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered

_SUM_AGGS = {"n": count(), "total": total("value")}


def start_arrival_sums(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 2 * SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each closed arrival-time window to `windows`. Records are never late by arrival time."""
    job = NativeStreamingJob(spark, output, every, size=size)
    aggs = {**_SUM_AGGS, "last_arrival": max_fold("arrived_at")}
    numbers_df = job.timed_records(feed, TIMED_NUMBER_LAYOUT, size, "value")
    return job.append(
        "windows", aggregate_time_windows(numbers_df, [], "arrived_at", aggs, size)
    )


def start_event_time_sums(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 2 * SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each event-time window to `windows` once a record arrives for a later window.

    Subsequent records for the closed window are dropped as late data.
    """

    def process_batch(batch: OrderedBatch) -> None:
        numbers_df = with_stream_running_aggregates(
            batch, "clock", batch.rows, [], MAX_EVENT_TIME_AGGS
        )
        on_time_df = assign_tumbling_windows(
            numbers_df.filter(~is_late_for_window(size)), "ts", size
        )
        closed_windows_df = aggregate_closed_windows(
            batch, "open_window", on_time_df, [], "ts", size, _SUM_AGGS
        )
        window_end = shift_timestamp("window_start", size).alias("window_end")
        batch.append(
            "windows", closed_windows_df.select("window_start", window_end, *_SUM_AGGS)
        )

    return start_ordered(
        spark, feed, TIMED_NUMBER_LAYOUT, BY_SEQ, output, process_batch, every
    )


def arrival_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum for each 2-second arrival-time window."""
    output = replay(
        spark, data_dir, start_arrival_sums, "timed_number_lines", by="arrived_at"
    )
    return spark.read.parquet(f"{output}/windows")


def event_time_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum for each 2-second event-time window, excluding late records."""
    output = replay(
        spark, data_dir, start_event_time_sums, "timed_number_lines", by="seq"
    )
    return read_log(spark, f"{output}/windows")
