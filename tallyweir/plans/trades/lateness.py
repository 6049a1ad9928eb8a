"""Measure trade arrival delays and the effect of late data on the live report."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    units_between,
    window_start,
)
from tallyweir.operators.folds import Folds, max_fold
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import compute_range_boundaries
from tallyweir.operators.windows import (
    MAX_EVENT_TIME_AGGS,
    assign_tumbling_windows,
    is_past_grace_period,
    is_late_for_window,
)
from tallyweir.plans.trades.history import STOCK_KEY, STOCK_WINDOW_KEYS
from tallyweir.plans.trades.live import with_max_event_time
from tallyweir.sinks.logs import read_log
from tallyweir.sources.delimited import records
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TRADE_LAYOUT, read_records
from tallyweir.sources.tables import read_table
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered

_DELAY_QUANTILES = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}


def start_late_trade_split(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Route each trade to `late` if its stock already reached a later window, else `on_time`."""

    def process_batch(batch: OrderedBatch) -> None:
        trades = batch.cached(with_max_event_time(batch))
        lateness_seconds = units_between("ts", "seen_ts", SECOND)
        batch.append(
            "late",
            trades.filter(is_late_for_window(size)).withColumn(
                "behind_seconds", lateness_seconds
            ),
        )
        batch.append(
            "on_time", trades.filter(~is_late_for_window(size)).drop("seen_ts")
        )

    return start_ordered(
        spark, feed, TRADE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def _parse_with_running_aggregates(lines: DataFrame, folds: Folds) -> DataFrame:
    """Parse archived trade lines and add running aggregates per stock, as a streaming job would."""
    return with_running_aggregates(
        records(lines, TRADE_LAYOUT),
        STOCK_KEY,
        ["seq"],
        folds,
        cuts=compute_range_boundaries(lines, ["seq"]),
    )


def evaluate_grace_periods(
    lines: DataFrame,
    grace_periods_in_seconds: Sequence[int] = (0, 5, 30, 120, 600, 3600),
) -> DataFrame:
    """Count the trades per stock that a streaming job would drop under each grace period."""
    drop_counts = [
        struct(
            lit(seconds).alias("grace_seconds"),
            count_if(is_past_grace_period(seconds * SECOND)).alias("n_dropped"),
        )
        for seconds in grace_periods_in_seconds
    ]
    return (
        _parse_with_running_aggregates(lines, MAX_EVENT_TIME_AGGS)
        .groupBy("stock")
        .agg(count("*").alias("n_trades"), array(*drop_counts).alias("outcomes"))
        .selectExpr("stock", "n_trades", "inline(outcomes)")
        .withColumn("dropped_share", expr("n_dropped / n_trades"))
    )


def find_clock_jumps(lines: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return trades that made others late by having an event time after their arrival window."""
    latest_trade_aggs = {
        "leader": max_fold("struct(ts, ~seq AS earliness, arrived_at)")
    }
    return (
        _parse_with_running_aggregates(lines, latest_trade_aggs)
        .withColumn("seen_ts", col("leader.ts"))
        .filter(
            is_late_for_window(size)
            & (window_start("seen_ts", size) > col("leader.arrived_at"))
        )
        .groupBy("stock", "leader")
        .agg(count("*").alias("n_made_late"))
        .select(
            expr("~leader.earliness AS seq"),
            "stock",
            "leader.ts",
            units_between("leader.arrived_at", "leader.ts", SECOND).alias(
                "ahead_seconds"
            ),
            "n_made_late",
        )
    )


def compute_restatements(lines: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Compare the live and final maxima of each window that had late trades."""
    is_restated = "n_live = 0 OR live_max_price < final_max_price OR live_max_volume < final_max_volume"
    return (
        assign_tumbling_windows(
            _parse_with_running_aggregates(lines, MAX_EVENT_TIME_AGGS), "ts", size
        )
        .withColumn("is_late", is_late_for_window(size))
        .groupBy(*STOCK_WINDOW_KEYS)
        .agg(
            expr("count_if(NOT is_late) AS n_live"),
            expr("count_if(is_late) AS n_late"),
            expr("max(price) FILTER (WHERE NOT is_late) AS live_max_price"),
            expr("max(price) AS final_max_price"),
            expr("max(volume) FILTER (WHERE NOT is_late) AS live_max_volume"),
            expr("max(volume) AS final_max_volume"),
        )
        .filter("n_late > 0")
        .withColumn("restated", expr(is_restated))
    )


def estimate_hourly_delays(trades: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate quantiles of arrival time minus event time, per hour of arrival."""
    delay_ms = units_between("ts", "arrived_at", MILLISECOND)
    quantiles = percentile_approx(
        delay_ms, list(_DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    return trades.groupBy(window_start("arrived_at", HOUR).alias("hour_start")).agg(
        count("*").alias("n_trades"),
        F.max(delay_ms).alias("max_delay_ms"),
        *(quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)),
    )


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that the live minute report drops because their window had closed."""
    output = replay(spark, data_dir, start_late_trade_split, "trade_lines", by="seq")
    return read_log(spark, f"{output}/late")


def trade_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live report's minutes that had late trades, flagging those needing restatement."""
    return compute_restatements(read_table(spark, data_dir, "trade_lines"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles to help choose a grace period."""
    return estimate_hourly_delays(read_records(spark, data_dir, "trade_lines"))


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's late-trade drop rate for grace periods from zero to one hour."""
    return evaluate_grace_periods(read_table(spark, data_dir, "trade_lines"))


def clock_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future-dated trades and how many others each caused the live minute report to drop."""
    return find_clock_jumps(read_table(spark, data_dir, "trade_lines"))
