"""Streaming reports and alerts on trade feeds.

Windows use event time with a per-stock watermark: a window closes once that stock has delivered a
trade from a later window, and any trades that arrive for it afterwards are dropped.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, max_by, row_number, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.changes import (
    exceeds_threshold,
    percent_change,
    percent_change_or_zero,
)
from tallyweir.functions.clock import MINUTE, micros, shift_timestamp, window_start
from tallyweir.operators.folds import count, fold, max_fold, min_fold, total
from tallyweir.operators.joins import Lookup
from tallyweir.operators.ranking import get_latest_per_key
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.windows import (
    MAX_EVENT_TIME_AGGS,
    assign_sliding_windows,
    assign_tumbling_windows,
    is_past_grace_period,
    is_late_for_window,
)
from tallyweir.plans.trades.alerts import (
    ALERT_WINDOW,
    MAX_PRICE_AGGS,
    OPEN_PRICE_AGGS,
    PEAK_AGGS,
    THRESHOLD_PCT,
    format_alert_line,
    filter_alerting_trades,
    can_alert,
)
from tallyweir.plans.trades.history import STOCK_KEY, STOCK_WINDOW_KEYS, complete
from tallyweir.plans.trades.report import (
    CHANGE_COLUMNS,
    MIN_MAX_AGGS,
    REPORT_AGGS,
    previous_window_value,
    format_report_line,
)
from tallyweir.session import run_concurrently
from tallyweir.sinks.logs import read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import TRADE_LAYOUT
from tallyweir.sources.tables import read_table
from tallyweir.storage import checkpoint_df
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import state
from tallyweir.streaming.carried import (
    aggregate_closed_windows,
    aggregate_with_state,
    initialise_state,
    is_initialised,
    with_stream_running_aggregates,
    union_with_state,
    with_previous_window,
)
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch, start_ordered
from tallyweir.streaming.runs import pin_settings

# Covers only the current batch. It is not saved, so it is null for rows restored from state.
_LAST_SEQ_AGGS = {"last_seq": max_fold("seq")}


def with_max_event_time(batch: OrderedBatch) -> DataFrame:
    """Add `seen_ts`, the maximum event time seen so far for each trade's stock."""
    return with_stream_running_aggregates(
        batch, "clocks", batch.rows.drop("arrived_at"), STOCK_KEY, MAX_EVENT_TIME_AGGS
    )


def _filter_on_time_trades(batch: OrderedBatch, *sizes: timedelta) -> list[DataFrame]:
    """For each window size, return the trades that arrived before their window closed.

    A window is closed by the first trade of any later window. Finding it needs only the minimum
    `seq` of each window, so the trades are neither sorted nor shuffled. The lookup holds only panes
    that have a late trade or are still open; trades in all other panes are on time.
    """
    pane_size = timedelta(microseconds=math.gcd(*map(micros, sizes)))
    trades = batch.rows.drop("arrived_at").withColumn(
        "pane", window_start("ts", pane_size)
    )
    seq_range_aggs = {"opener": min_fold("seq"), **_LAST_SEQ_AGGS}
    panes = aggregate_with_state(
        batch, "last_panes", trades, [*STOCK_KEY, "pane"], seq_range_aggs
    )

    def get_closing_seq(size: timedelta) -> Column:
        latest_first = unix_micros(window_start("pane", size)).desc()
        stock_window = Window.partitionBy(*STOCK_KEY).orderBy(latest_first)
        return F.min("opener").over(
            stock_window.rangeBetween(Window.unboundedPreceding, -1)
        )

    with_closing_seqs = panes.withColumn("closers", array(*map(get_closing_seq, sizes)))
    pane_lookup = Lookup(
        with_closing_seqs.filter("(last_seq < array_min(closers)) IS NOT TRUE").drop(
            "last_seq"
        )
    )
    batch.keep(
        "last_panes",
        get_latest_per_key(pane_lookup.rows.drop("closers"), STOCK_KEY, "pane"),
    )
    joined = pane_lookup.join(trades, [*STOCK_KEY, "pane"], "left")
    return [
        assign_tumbling_windows(
            joined.filter(f"(seq < closers[{index}]) IS NOT FALSE"), "ts", size
        )
        for index, size in enumerate(sizes)
    ]


def _build_closed_window_reports(
    batch: OrderedBatch, trades: DataFrame, size: timedelta
) -> DataFrame:
    closed_windows = aggregate_closed_windows(
        batch, "open_reports", trades, STOCK_KEY, "ts", size, REPORT_AGGS
    )
    with_previous = with_previous_window(
        batch, "last_reports", closed_windows, STOCK_KEY, list(CHANGE_COLUMNS.values())
    )
    return with_previous.withColumns(
        {
            change_col: percent_change_or_zero(max_col, f"prev_{max_col}")
            for change_col, max_col in CHANGE_COLUMNS.items()
        }
    )


def _detect_new_alerts(
    batch: OrderedBatch, trades: DataFrame, size: timedelta, threshold: float
) -> DataFrame:
    """Return this batch's per-trade alerts without waiting for their windows to close.

    This is safe because an on-time trade has already closed the window it is compared with.
    Peaks are tracked only in windows that can alert and in each stock's open window. Their trades
    are selected from the batch once. A window's late trades all follow its last on-time trade.
    """
    window_aggs = {**MAX_PRICE_AGGS, **OPEN_PRICE_AGGS, **_LAST_SEQ_AGGS}
    windows = aggregate_with_state(
        batch, "last_maxima", trades, STOCK_WINDOW_KEYS, window_aggs
    )
    recency_rank = row_number().over(
        Window.partitionBy(*STOCK_KEY).orderBy(desc("window_start"))
    )
    with_previous = windows.withColumns(
        {"prev_max": previous_window_value("curr_max"), "age": recency_rank}
    )
    window_lookup = Lookup(
        with_previous.withColumn("can_alert", can_alert(threshold)).filter(
            "can_alert OR age <= 2"
        )
    )
    recent_windows = window_lookup.rows.filter("age <= 2")
    batch.keep(
        "last_maxima",
        recent_windows.select(*STOCK_WINDOW_KEYS, *MAX_PRICE_AGGS, *OPEN_PRICE_AGGS),
    )

    columns = [*STOCK_WINDOW_KEYS, "seq", "ts", "price"]
    tracked_trades = checkpoint_df(
        window_lookup.join(
            assign_tumbling_windows(batch.rows, "ts", size).select(columns),
            STOCK_WINDOW_KEYS,
        )
        .filter("seq <= last_seq")
        .selectExpr(
            *columns, "prev_max", "can_alert", "age = 1 AND price = curr_max AS is_top"
        )
        .filter("can_alert OR is_top")
    )
    peak_trades = tracked_trades.filter("is_top").withColumn(
        "peak", PEAK_AGGS["peak"].column
    )
    peaks = union_with_state(
        batch, "peaks", peak_trades.select(*STOCK_WINDOW_KEYS, "peak")
    )
    latest_peaks = fold(
        peaks, STOCK_KEY, {"latest": max_fold("struct(window_start, peak)")}
    )
    batch.keep("peaks", latest_peaks.select(*STOCK_KEY, "latest.*"))
    alert_candidates = tracked_trades.filter("can_alert").select(*columns, "prev_max")
    previous_peaks = batch.kept("peaks", peaks.schema)
    with_running_peaks = with_running_aggregates(
        alert_candidates,
        STOCK_WINDOW_KEYS,
        batch.order,
        PEAK_AGGS,
        earlier=previous_peaks,
        cuts=batch.cuts,
    )
    return filter_alerting_trades(with_running_peaks, threshold)


def start_stock_analysis(
    spark: SparkSession,
    feed: Feed,
    output: str,
    report_window: timedelta = MINUTE,
    alert_window: timedelta = ALERT_WINDOW,
    threshold: float = THRESHOLD_PCT,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Stream minute reports and price alerts from a trade feed.

    Writes text to `report_lines` and `alert_lines`, and tables to `reports` and `alerts`.
    """
    pin_settings(spark, output, report_window=report_window, alert_window=alert_window)

    def write_reports(batch: OrderedBatch, trades: DataFrame) -> None:
        reports = _build_closed_window_reports(batch, trades, report_window)
        batch.append("reports", reports)
        if batch.closed:
            # The final batch saves no state, so no earlier write has materialised the reports.
            batch.await_writes()
        batch.append_lines("report_lines", reports, format_report_line())

    def write_alerts(batch: OrderedBatch, trades: DataFrame) -> None:
        alerts = _detect_new_alerts(batch, trades, alert_window, threshold)
        batch.append_both("alerts", "alert_lines", alerts, format_alert_line())

    def process_batch(batch: OrderedBatch) -> None:
        branches = zip(
            (write_reports, write_alerts),
            _filter_on_time_trades(batch, report_window, alert_window),
        )
        run_concurrently(
            batch.spark, [partial(writer, batch, trades) for writer, trades in branches]
        )

    return start_ordered(
        spark, feed, TRADE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def _seed_state_from_history(history: DataFrame, output: str, size: timedelta) -> None:
    """Initialise state with each stock's latest window in `history` as its last closed window."""
    baselines = checkpoint_df(
        fold(
            assign_tumbling_windows(complete(history), "ts", size),
            STOCK_WINDOW_KEYS,
            MAX_PRICE_AGGS,
        )
        .groupBy("stock")
        .agg(
            F.max("window_start").alias("window_start"),
            max_by("curr_max", "window_start").alias("curr_max"),
        )
    )
    watermarks = baselines.select(
        "stock", shift_timestamp("window_start", size).alias("seen_ts")
    )
    initialise_state(output, state("clocks"), watermarks)
    initialise_state(
        output, state("last_windows"), baselines.withColumn("is_history", lit(True))
    )


def start_window_alerts(
    spark: SparkSession,
    feed: Feed,
    output: str,
    history: DataFrame | None = None,
    size: timedelta = ALERT_WINDOW,
    threshold: float = THRESHOLD_PCT,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append to `alerts` each closed window whose highest price moved by more than `threshold`.

    If given, `history` provides the baseline for each stock's first live window.
    """
    if history is not None and not is_initialised(spark, output, state("last_windows")):
        _seed_state_from_history(history, output, size)

    def process_batch(batch: OrderedBatch) -> None:
        on_time_trades = assign_tumbling_windows(
            with_max_event_time(batch).filter(~is_late_for_window(size)), "ts", size
        )
        closed_windows = aggregate_closed_windows(
            batch, "open_windows", on_time_trades, STOCK_KEY, "ts", size, MAX_PRICE_AGGS
        )
        live_windows = closed_windows.withColumn("is_history", lit(False))
        with_previous = with_previous_window(
            batch, "last_windows", live_windows, STOCK_KEY, ["curr_max", "is_history"]
        )
        price_changes = with_previous.select(
            *STOCK_WINDOW_KEYS,
            col("prev_curr_max").alias("prev_max"),
            "curr_max",
            percent_change("curr_max", "prev_curr_max").alias("change_pct"),
            col("prev_is_history").alias("from_history"),
        )
        batch.append(
            "alerts", price_changes.filter(exceeds_threshold("change_pct", threshold))
        )

    return start_ordered(
        spark, feed, TRADE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def start_sliding_summaries(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    grace: timedelta = 2 * MINUTE,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append per-stock sliding window aggregates to `windows`, allowing lateness up to `grace`."""
    folds = {
        "n_trades": count(),
        "total_volume": total("volume"),
        "max_price": max_fold("price"),
        "min_price": min_fold("price"),
    }

    def process_batch(batch: OrderedBatch) -> None:
        on_time_trades = with_max_event_time(batch).filter(~is_past_grace_period(grace))
        windowed_trades = assign_sliding_windows(on_time_trades, "ts", size, slide)
        closed_windows = aggregate_closed_windows(
            batch, "open_windows", windowed_trades, STOCK_KEY, "ts", size + grace, folds
        )
        batch.append("windows", closed_windows)

    return start_ordered(
        spark, feed, TRADE_LAYOUT, BY_SEQ, output, process_batch, every
    )


def stock_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade feed and return the resulting minute reports and per-trade alerts."""
    output = replay(
        spark, data_dir, start_stock_analysis, "trade_lines", by="seq", deliveries=2
    )
    reports = read_log(spark, f"{output}/reports").selectExpr(
        "'report' AS kind",
        "last_seq AS seq",
        *STOCK_WINDOW_KEYS,
        *MIN_MAX_AGGS,
        *CHANGE_COLUMNS,
    )
    alerts = read_log(spark, f"{output}/alerts").selectExpr(
        "'alert' AS kind",
        "seq",
        *STOCK_WINDOW_KEYS,
        "curr_max AS max_price",
        "change_pct AS price_change_pct",
    )
    return reports.unionByName(alerts, allowMissingColumns=True)


def stream_alerts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming 5-minute alerts, with state initialised from the trade history."""
    job = partial(start_window_alerts, history=read_table(spark, data_dir, "trades"))
    output = replay(spark, data_dir, job, "trade_lines", by="seq")
    return read_log(spark, f"{output}/alerts")


def stream_sliding_trades_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stock 5-minute windows that slide every minute, with a 2-minute grace period."""
    output = replay(spark, data_dir, start_sliding_summaries, "trade_lines", by="seq")
    return read_log(spark, f"{output}/windows")
