"""Streaming purchase totals per month, aggregated over short arrival-time windows."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import SECOND, wall_clock
from tallyweir.operators.windows import (
    aggregate_session_windows,
    aggregate_time_windows,
)
from tallyweir.plans.purchases.running_totals import (
    AMOUNT_AGGS,
    MONTH_KEY,
    average_amount,
)
from tallyweir.sinks.logs import read_latest
from tallyweir.sources.delimited import Field
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import PURCHASE_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.native import NativeStreamingJob

_READ_AT_FIELD = Field("read_at", wall_clock, width=0)
_TIMESTAMPED_PURCHASE_LAYOUT = replace(
    PURCHASE_LAYOUT, fields=[*PURCHASE_LAYOUT.fields, _READ_AT_FIELD]
)


def start_purchase_windows(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 2 * SECOND,
    slide: timedelta | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each closed window to `windows`. Windows are tumbling unless `slide` is set."""
    job = NativeStreamingJob(spark, output, every, size=size, slide=slide)
    purchases = job.timed_records(
        feed, PURCHASE_LAYOUT, slide or size, *MONTH_KEY, "amount"
    )
    windows = aggregate_time_windows(
        purchases, MONTH_KEY, "arrived_at", AMOUNT_AGGS, size, slide
    )
    return job.append("windows", windows.select("*", average_amount()))


def start_purchase_sessions(
    spark: SparkSession,
    feed: Feed,
    output: str,
    gap: timedelta = SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append closed session windows per month to `sessions`, with `gap` as the idle timeout."""
    job = NativeStreamingJob(spark, output, every, gap=gap)
    purchases = job.timed_records(feed, PURCHASE_LAYOUT, gap, *MONTH_KEY, "amount")
    sessions = aggregate_session_windows(
        purchases, MONTH_KEY, "arrived_at", AMOUNT_AGGS, gap
    )
    renames = {"window_start": "session_start", "window_end": "session_end"}
    return job.append(
        "sessions", sessions.withColumnsRenamed(renames).select("*", average_amount())
    )


def start_live_clock_windows(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 2 * SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Window purchases by processing time, for feeds that record no arrival time.

    Each task timestamps every line with its executor's clock. Timestamps are persisted before
    aggregation, so a retried batch is assigned to the same windows. The last window of an idle
    feed would never close, so `windows` is written as an update log.
    """
    job = NativeStreamingJob(spark, output, every, size=size)
    purchases = job.records(
        feed, _TIMESTAMPED_PURCHASE_LAYOUT, "read_at", *MONTH_KEY, "amount"
    )
    watermarked = purchases.withWatermark("read_at", "1 hour")
    windows = aggregate_time_windows(
        watermarked, MONTH_KEY, "read_at", AMOUNT_AGGS, size
    ).select("*", average_amount())
    return job.log_updates("windows", windows)


def purchase_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average per month in 2-second tumbling windows."""
    output = replay(
        spark, data_dir, start_purchase_windows, "purchase_lines", by="arrived_at"
    )
    return spark.read.parquet(f"{output}/windows")


def purchase_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average per month in 2-second windows that slide every second."""
    start_job = partial(start_purchase_windows, slide=SECOND)
    output = replay(spark, data_dir, start_job, "purchase_lines", by="arrived_at")
    return spark.read.parquet(f"{output}/windows")


def purchase_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average per month in session windows with a 1-second gap."""
    output = replay(
        spark, data_dir, start_purchase_sessions, "purchase_lines", by="arrived_at"
    )
    return spark.read.parquet(f"{output}/sessions")


def live_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average per month in 2-second processing-time windows."""
    output = replay(
        spark, data_dir, start_live_clock_windows, "purchase_lines", by="seq"
    )
    return read_latest(spark, f"{output}/windows", [*MONTH_KEY, "window_start"]).drop(
        "update_no"
    )
