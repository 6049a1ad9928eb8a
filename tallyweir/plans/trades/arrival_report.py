"""Streaming minute report by arrival time, for feeds with unreliable event times.

No trade counts as late, and a far-future event timestamp cannot make subsequent trades late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.changes import percent_change_or_zero
from tallyweir.functions.clock import MINUTE
from tallyweir.operators.windows import aggregate_time_windows
from tallyweir.plans.trades.history import STOCK_KEY, STOCK_WINDOW_KEYS
from tallyweir.plans.trades.report import CHANGE_COLUMNS, MIN_MAX_AGGS
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TRADE_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.keyed import with_lag_columns
from tallyweir.streaming.native import NativeStreamingJob


def start_arrival_report(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each stock's closed arrival-time windows to `reports`.

    Each row has the window's min and max values and the percent change in each maximum.
    """
    job = NativeStreamingJob(spark, output, every, size=size)
    trades = job.timed_records(feed, TRADE_LAYOUT, size, *STOCK_KEY, "price", "volume")
    windows = aggregate_time_windows(
        trades, STOCK_KEY, "arrived_at", MIN_MAX_AGGS, size
    )
    lagged = with_lag_columns(
        windows.drop("window_end"), STOCK_KEY, list(CHANGE_COLUMNS.values())
    )
    changes = [
        percent_change_or_zero(max_col, f"prev_{max_col}").alias(change_col)
        for change_col, max_col in CHANGE_COLUMNS.items()
    ]
    return job.append(
        "reports", lagged.select(*STOCK_WINDOW_KEYS, *MIN_MAX_AGGS, *changes)
    )


def arrival_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade feed's minute report by arrival time, with no trades dropped as late."""
    output = replay(
        spark, data_dir, start_arrival_report, "trade_lines", by="arrived_at"
    )
    return spark.read.parquet(f"{output}/reports")
