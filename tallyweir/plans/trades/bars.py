"""Aggregate trades into time, tick, volume and session bars."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, expr, inline, lag, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    micros,
    units_between,
    window_start,
)
from tallyweir.operators.ends import aggregate_windows_with_open_close
from tallyweir.operators.folds import (
    Folds,
    with_partial_aggregates,
    max_by_fold,
    min_by_fold,
    count,
    fold,
    max_fold,
    merge,
    min_fold,
    total,
)
from tallyweir.operators.quotas import with_quota_group
from tallyweir.operators.running import group_no, with_running_aggregates
from tallyweir.operators.sessions import sessions
from tallyweir.operators.slices import SliceBoundaries
from tallyweir.plans.trades.history import (
    STOCK_KEY,
    STOCK_WINDOW_KEYS,
    filter_plausible_trades,
    read_plausible_trades,
    read_seq_boundaries,
)
from tallyweir.sinks.logs import read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TRADE_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.groups import CountWindowAggregator

_PRICE_RANGE_AGGS = {"max_price": max_fold("price"), "min_price": min_fold("price")}
_ACTIVITY_AGGS = {"n_trades": count(), "total_volume": total("volume")}
_BAR_AGGS = {
    "first_seq": min_fold("seq"),
    "last_seq": max_fold("seq"),
    "open_price": min_by_fold("price", by="first_seq"),
    "close_price": max_by_fold("price", by="last_seq"),
    **_PRICE_RANGE_AGGS,
    **_ACTIVITY_AGGS,
}


def build_time_bars(trades: DataFrame, size: timedelta, folds: Folds) -> DataFrame:
    """Return `open_price`, `close_price` and `folds` for each stock and non-empty window."""
    return aggregate_windows_with_open_close(
        trades, STOCK_KEY, "ts", size, "seq", "price", folds
    )


def build_candles(
    trades: DataFrame, widths_in_minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Return OHLC candles with the volume-weighted average price (VWAP) for each width.

    Trades are aggregated once into minute bars, which are then rolled up into wider candles.
    """
    folds = {**_PRICE_RANGE_AGGS, **_ACTIVITY_AGGS, "turnover": total("price * volume")}
    open_close_aggs = {
        "first_minute": min_fold("window_start"),
        "last_minute": max_fold("window_start"),
        "open_price": min_by_fold("open_price", by="first_minute"),
        "close_price": max_by_fold("close_price", by="last_minute"),
    }
    candle_windows = [
        struct(
            lit(width).alias("width_minutes"),
            window_start("window_start", width * MINUTE).alias("window_start"),
        )
        for width in widths_in_minutes
    ]
    minute_bars = with_partial_aggregates(
        build_time_bars(trades, MINUTE, folds), open_close_aggs
    )
    exploded = minute_bars.select(
        "stock", inline(array(*candle_windows)), *folds, *open_close_aggs
    )
    return merge(
        exploded, ["width_minutes", *STOCK_WINDOW_KEYS], {**folds, **open_close_aggs}
    ).selectExpr(
        "width_minutes",
        *STOCK_WINDOW_KEYS,
        "open_price",
        *_PRICE_RANGE_AGGS,
        "close_price",
        *_ACTIVITY_AGGS,
        "try_divide(turnover, total_volume) AS vwap",
    )


def build_tick_bars(
    trades: DataFrame, size: int = 10, cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Aggregate every `size` consecutive trades of a stock into a bar, dropping incomplete bars."""
    with_position = with_running_aggregates(
        trades, STOCK_KEY, ["seq"], {"position": count()}, cuts=cuts
    )
    with_bar_no = with_position.withColumn("bar_no", group_no("position", size))
    bars = fold(with_bar_no, ["stock", "bar_no"], _BAR_AGGS)
    return bars.filter(col("n_trades") == size).drop("n_trades")


def start_tick_bars(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: int = 10,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Build tick bars from a feed's plausible trades, appending each to `bars` once complete."""

    def prepare_trades(trades: DataFrame) -> DataFrame:
        return filter_plausible_trades(trades).drop("arrived_at")

    def write_bars(batch: Batch, bars: DataFrame) -> None:
        batch.append(
            "bars", bars.withColumnRenamed("batch_no", "bar_no").drop("n_trades")
        )

    return CountWindowAggregator(
        TRADE_LAYOUT, prepare_trades, STOCK_KEY, size, _BAR_AGGS
    ).start(spark, feed, output, write_bars, every)


def build_volume_bars(
    trades: DataFrame, bar_volume: int = 10_000, cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Close a bar each time a stock's volume reaches `bar_volume`; excess is not carried over."""
    projected = trades.select("stock", "seq", "price", "volume")
    with_group_no = with_quota_group(
        projected, STOCK_KEY, "seq", "volume", bar_volume, cuts
    )
    bars = fold(with_group_no, ["stock", "group_no"], _BAR_AGGS)
    return bars.filter(col("total_volume") >= bar_volume).withColumnRenamed(
        "group_no", "bar_no"
    )


def sessionise_trades(trades: DataFrame, gap: timedelta = 30 * SECOND) -> DataFrame:
    """Aggregate a stock's trades at most `gap` apart into sessions, with the preceding idle time."""
    previous_end = lag("last_time").over(
        Window.partitionBy("stock").orderBy("first_time")
    )
    return sessions(
        trades, STOCK_KEY, "ts", gap, {**_ACTIVITY_AGGS, **_PRICE_RANGE_AGGS}
    ).select(
        "stock",
        col("first_time").alias("first_ts"),
        col("last_time").alias("last_ts"),
        *_ACTIVITY_AGGS,
        *_PRICE_RANGE_AGGS,
        units_between(previous_end, "first_time", SECOND).alias("quiet_seconds"),
    )


def forward_fill_minutes(trades: DataFrame) -> DataFrame:
    """Return every minute from a stock's first to last of each day, forward-filling the close."""
    day_window = Window.partitionBy("stock", window_start("window_start", DAY)).orderBy(
        "window_start"
    )
    minutes_until_next = units_between(
        "window_start", lead("window_start").over(day_window), MINUTE
    )
    return (
        build_time_bars(trades, MINUTE, _ACTIVITY_AGGS)
        .withColumn("until_next", minutes_until_next)
        .withColumn("stale", expr("explode(sequence(0L, coalesce(until_next, 1) - 1))"))
        .selectExpr(
            "stock",
            f"timestamp_micros(unix_micros(window_start) + stale * {micros(MINUTE)}) window_start",
            *(f"if(stale = 0, {name}, 0) AS {name}" for name in _ACTIVITY_AGGS),
            "close_price",
            "int(stale) AS stale_minutes",
        )
    )


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1-minute, 5-minute, hourly and daily candles for each stock."""
    return build_candles(read_plausible_trades(spark, data_dir))


def trade_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bar for every ten trades of a stock."""
    return build_tick_bars(
        read_plausible_trades(spark, data_dir),
        cuts=read_seq_boundaries(spark, data_dir),
    )


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed and return a bar for every ten trades of a stock."""
    output = replay(spark, data_dir, start_tick_bars, "trade_lines", by="seq")
    return read_log(spark, f"{output}/bars")


def trade_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bar each time 10,000 units of a stock have traded."""
    return build_volume_bars(
        read_plausible_trades(spark, data_dir),
        cuts=read_seq_boundaries(spark, data_dir),
    )


def trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each stock's trades, splitting on gaps of more than 30 seconds."""
    return sessionise_trades(read_plausible_trades(spark, data_dir))


def trade_minutes_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled minute series for each stock and day."""
    return forward_fill_minutes(read_plausible_trades(spark, data_dir))
