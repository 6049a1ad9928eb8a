"""Deduplicate trade feeds and monitor them for inactivity. Lines are not parsed here."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import MINUTE, shift_timestamp
from tallyweir.operators.folds import max_fold, min_fold
from tallyweir.operators.sessions import sessions
from tallyweir.plans.trades.history import STOCK_KEY
from tallyweir.sinks.logs import read_latest, read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import UNPARSED_TRADE_LAYOUT
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.carried import union_with_state
from tallyweir.streaming.ordered import BY_ARRIVAL, OrderedBatch, start_ordered


def start_resend_filter(
    spark: SparkSession,
    feed: Feed,
    output: str,
    within: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append lines to `kept`, dropping duplicates that arrive at most `within` after the last copy.

    Unlike with `dropDuplicatesWithinWatermark`, a dropped duplicate also restarts that interval.
    State holds only the lines seen during the most recent interval.
    """

    def process_batch(batch: OrderedBatch) -> None:
        lines = batch.rows.filter("line IS NOT NULL").select(
            "seq", "stock", "arrived_at", "line"
        )
        first_arrival_aggs = {"first": min_fold("struct(arrived_at, seq)")}
        lines_with_state = union_with_state(batch, "recent", lines)
        line_sessions = batch.cached(
            sessions(
                lines_with_state,
                ["stock", "line"],
                "arrived_at",
                within,
                first_arrival_aggs,
            )
        )
        # Lines restored from state have a null `seq`, so sessions starting with one emit nothing.
        first_occurrences = line_sessions.select(
            "first.seq", "stock", "first.arrived_at", "line"
        )
        batch.append("kept", first_occurrences.filter("seq IS NOT NULL"))
        recent_lines = line_sessions.filter(
            shift_timestamp("last_time", within) >= batch.clock
        ).selectExpr("bigint(NULL) AS seq", "stock", "last_time AS arrived_at", "line")
        batch.keep("recent", recent_lines)

    return start_ordered(
        spark, feed, UNPARSED_TRADE_LAYOUT, BY_ARRIVAL, output, process_batch, every
    )


def start_silence_alarms(
    spark: SparkSession,
    feed: Feed,
    output: str,
    patience: timedelta = 5 * MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Log to `silences` each time a stock is inactive for longer than the `patience` timeout.

    One entry is written as soon as other stocks or heartbeats show that the timeout has expired,
    and another, with `resumed_at`, when the stock's feed resumes.
    """
    stock_window = Window.partitionBy("stock").orderBy("first_time")

    def process_batch(batch: OrderedBatch) -> None:
        arrivals = batch.rows.selectExpr("stock", "arrived_at", "false AS alarmed")
        last_arrival_aggs = {"last": max_fold("struct(arrived_at, alarmed)")}
        activity_sessions = batch.cached(
            sessions(
                union_with_state(batch, "last_seen", arrivals),
                STOCK_KEY,
                "arrived_at",
                patience,
                last_arrival_aggs,
            )
            .select(
                "stock",
                col("last_time").alias("last_seen"),
                shift_timestamp("last_time", patience).alias("alarm_at"),
                lead("first_time").over(stock_window).alias("resumed_at"),
                "last.alarmed",
            )
            .withColumn("overdue", col("alarm_at") < batch.last_arrival)
        )
        alarm_updates = activity_sessions.filter(
            "resumed_at IS NOT NULL OR (overdue AND NOT alarmed)"
        )
        batch.append("silences", alarm_updates.drop("alarmed", "overdue"))
        latest_sessions = activity_sessions.filter("resumed_at IS NULL").select(
            "stock", "last_seen", "overdue"
        )
        batch.keep("last_seen", latest_sessions.toDF(*arrivals.columns))

    return start_ordered(
        spark, feed, UNPARSED_TRADE_LAYOUT, BY_ARRIVAL, output, process_batch, every
    )


def stream_drop_resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed, dropping duplicate lines resent within five minutes."""
    output = replay(
        spark,
        data_dir,
        start_resend_filter,
        "trade_lines",
        by="arrived_at",
        deliveries=2,
    )
    return read_log(spark, f"{output}/kept")


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inactivity gap of more than five minutes in a stock's feed."""
    output = replay(
        spark,
        data_dir,
        start_silence_alarms,
        "trade_lines",
        by="arrived_at",
        deliveries=2,
    )
    return read_latest(spark, f"{output}/silences", ["stock", "last_seen"]).drop(
        "update_no"
    )
