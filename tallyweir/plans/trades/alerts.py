"""Alerts on large changes in a stock's maximum price from one window to the next."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    format_string,
    last,
    lit,
    max_by,
    min_by,
    unix_micros,
)

from tallyweir.functions.changes import exceeds_threshold, percent_change
from tallyweir.functions.clock import MINUTE, format_iso_timestamp, micros
from tallyweir.operators.folds import (
    Folds,
    min_by_fold,
    count,
    fold,
    max_fold,
    min_fold,
)
from tallyweir.operators.joins import Lookup
from tallyweir.operators.ranking import top_n_per_group
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.windows import assign_tumbling_windows
from tallyweir.plans.trades.bars import build_time_bars
from tallyweir.plans.trades.history import (
    STOCK_WINDOW_KEYS,
    read_complete_trades,
    read_history,
    read_plausible_trades,
)
from tallyweir.plans.trades.report import previous_window_value
from tallyweir.sources.tables import table_path
from tallyweir.storage import checkpoint_df, new_scratch_path

ALERT_WINDOW = 5 * MINUTE
THRESHOLD_PCT = 5.0

MAX_PRICE_AGGS = {"curr_max": max_fold("price")}
OPEN_PRICE_AGGS = {
    "first_seq": min_fold("seq"),
    "first_price": min_by_fold("price", by="first_seq"),
}
# Inverting `seq` breaks price ties in favor of the earliest trade.
PEAK_AGGS = {"peak": max_fold("struct(price, ~seq AS earliness, ts)")}


def _with_price_change(windows: DataFrame) -> DataFrame:
    lagged = windows.withColumn("prev_max", previous_window_value("curr_max"))
    return lagged.withColumn("change_pct", percent_change("curr_max", "prev_max"))


def compute_price_changes(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, folds: Folds | None = None
) -> DataFrame:
    """Return `curr_max`, `prev_max`, `change_pct` and `folds` per stock and non-empty window."""
    aggs = {**MAX_PRICE_AGGS, **(folds or {})}
    return _with_price_change(
        fold(assign_tumbling_windows(trades, "ts", size), STOCK_WINDOW_KEYS, aggs)
    )


def compute_bar_changes(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, folds: Folds | None = None
) -> DataFrame:
    """Like `compute_price_changes`, but include each window's `open_price` and `close_price`."""
    return _with_price_change(
        build_time_bars(trades, size, {**MAX_PRICE_AGGS, **(folds or {})})
    )


def format_alert_line() -> Column:
    """Format an alert as a human-readable message."""
    values = [
        col(name).cast("string") for name in ("change_pct", "prev_max", "curr_max")
    ]
    template = "Large Change Detected of %s (%s - %s) at %s"
    return format_string(template, *values, format_iso_timestamp("peak_ts"))


def can_alert(threshold: float) -> Column:
    """Return whether any trade in a window can trigger an alert.

    Requires the `OPEN_PRICE_AGGS` columns, `curr_max` and `prev_max`. The running maximum rises
    from the first price to the highest, so it can breach the threshold only if one of those two
    does. This prunes most windows before their trades are sorted.
    """
    open_change, peak_change = (
        percent_change(name, "prev_max") for name in ("first_price", "curr_max")
    )
    return exceeds_threshold(open_change, threshold) | exceeds_threshold(
        peak_change, threshold
    )


def filter_alerting_trades(trades: DataFrame, threshold: float) -> DataFrame:
    """Keep trades whose running `peak` differs from `prev_max` by more than `threshold` percent."""
    columns = [
        "seq",
        *STOCK_WINDOW_KEYS,
        "peak.ts AS peak_ts",
        "prev_max",
        "peak.price AS curr_max",
    ]
    return (
        trades.selectExpr(*columns)
        .withColumn("change_pct", percent_change("curr_max", "prev_max"))
        .filter(exceeds_threshold("change_pct", threshold))
    )


def detect_trade_alerts(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Check the running maximum against the threshold after every trade.

    A window can alert repeatedly, and a low opening price alerts even if it later recovers.
    """
    candidate_windows = compute_price_changes(trades, size, OPEN_PRICE_AGGS).filter(
        can_alert(threshold)
    )
    baselines = Lookup(candidate_windows.select(*STOCK_WINDOW_KEYS, "prev_max"))
    candidate_trades = checkpoint_df(
        baselines.join(assign_tumbling_windows(trades, "ts", size), STOCK_WINDOW_KEYS)
    )
    return filter_alerting_trades(
        with_running_aggregates(
            candidate_trades, STOCK_WINDOW_KEYS, ["seq"], PEAK_AGGS
        ),
        threshold,
    )


def detect_window_alerts(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Check each window's final maximum against the threshold and add the alert text as `line`."""
    # Few windows alert, so looking up their peaks is cheaper than tracking every window's peak.
    alerts = Lookup(
        compute_price_changes(trades, size).filter(
            exceeds_threshold("change_pct", threshold)
        )
    )
    change_cols = ["prev_max", "curr_max", "change_pct"]
    return (
        alerts.join(assign_tumbling_windows(trades, "ts", size), STOCK_WINDOW_KEYS)
        .filter("price = curr_max")
        .groupBy(*STOCK_WINDOW_KEYS, *change_cols)
        .agg(min_by("ts", "seq").alias("peak_ts"))
        .select(*STOCK_WINDOW_KEYS, "peak_ts", *change_cols)
        .withColumn("line", format_alert_line())
    )


def write_window_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    size: timedelta = ALERT_WINDOW,
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Run `detect_window_alerts` on the `source` table, write the alerts as text and return them."""
    alerts = checkpoint_df(
        detect_window_alerts(read_history(spark, source), size, threshold)
    )
    alerts.select("line").write.text(output)
    return alerts


def group_alert_episodes(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Return one row per run of consecutive alerting windows for a stock, in either direction."""
    is_alert = exceeds_threshold("change_pct", threshold)
    episode_id = count_if(~is_alert).over(
        Window.partitionBy("stock").orderBy("window_start")
    )
    return (
        compute_price_changes(trades, size)
        .withColumn("episode", episode_id)
        .filter(is_alert)
        .groupBy("stock", "episode")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.count("*").alias("n_windows"),
            count_if(col("change_pct") > 0).alias("n_up"),
            min_by("prev_max", "window_start").alias("price_before"),
            max_by("curr_max", "window_start").alias("price_after"),
            F.max(F.abs("change_pct")).alias("peak_change_pct"),
        )
        .drop("episode")
    )


def compute_follow_through(
    trades: DataFrame,
    size: timedelta = ALERT_WINDOW,
    threshold: float = THRESHOLD_PCT,
    lookahead_windows: int = 3,
) -> DataFrame:
    """Return each alert with the trade count and sustained price change over the next windows."""
    lookahead = (
        Window.partitionBy("stock")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(1, lookahead_windows * micros(size))
    )
    return (
        compute_bar_changes(trades, size, {"n": count()})
        .withColumns(
            {
                "n": F.sum("n").over(lookahead),
                "last_price": last("close_price").over(lookahead),
            }
        )
        .filter(exceeds_threshold("change_pct", threshold))
        .select(
            *STOCK_WINDOW_KEYS,
            "change_pct",
            coalesce("n", lit(0)).alias("n_trades"),
            "last_price",
            percent_change("last_price", "prev_max").alias("lasting_pct"),
        )
    )


def backtest_thresholds(
    trades: DataFrame, thresholds: Sequence[float] = (1.0, 2.0, 5.0, 10.0, 20.0)
) -> DataFrame:
    """Count alerts per stock and threshold, and how many sustained at least half of the change."""
    return (
        compute_follow_through(trades, threshold=min(thresholds))
        .withColumn(
            "threshold_pct",
            explode(lit([float(threshold) for threshold in thresholds])),
        )
        .filter("abs(change_pct) > threshold_pct")
        .groupBy("stock", "threshold_pct")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count(lasting_pct) AS n_followed"),
            expr("count_if(lasting_pct / change_pct >= 0.5) AS n_lasting"),
        )
    )


def rank_price_changes(
    trades: DataFrame, size: timedelta = ALERT_WINDOW, limit: int = 10
) -> DataFrame:
    """Return the top `limit` stocks in each window by absolute percent change."""
    changes = compute_price_changes(trades, size).filter("change_pct IS NOT NULL")
    ranked = top_n_per_group(
        changes, ["window_start"], [F.abs("change_pct").desc(), "stock"], limit
    )
    return ranked.selectExpr(
        "window_start", "pos", "stock", "curr_max AS max_price", "change_pct"
    )


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose running 5-minute maximum is over 5% away from the previous window's."""
    return detect_trade_alerts(read_complete_trades(spark, data_dir))


def price_alerts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert, also written as text, per 5-minute maximum that changed by over 5%."""
    output = new_scratch_path(spark, "alert-lines")
    return write_window_alerts(spark, table_path(data_dir, "trades"), output)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's consecutive alerts so that an episode is reported only once."""
    return group_alert_episodes(read_plausible_trades(spark, data_dir))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each alert's price change was sustained over the next 15 minutes."""
    return compute_follow_through(read_plausible_trades(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and sustained alerts that alternative thresholds would have raised."""
    return backtest_thresholds(read_plausible_trades(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stocks whose maximum price changed most in each 5-minute window."""
    return rank_price_changes(read_plausible_trades(spark, data_dir))
