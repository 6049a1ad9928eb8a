"""Trade price analytics: rolling stats, daily highs and lows, smoothing, quantiles and outliers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, posexplode

from tallyweir.functions.changes import percent_change
from tallyweir.functions.clock import MINUTE, utc_date
from tallyweir.operators.clipping import find_sigma_clipped_rows
from tallyweir.operators.folds import count, fold, max_fold, min_fold, total
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import SliceBoundaries
from tallyweir.operators.smoothing import smoothed
from tallyweir.operators.trailing import with_trailing_aggregates
from tallyweir.operators.windows import assign_tumbling_windows
from tallyweir.plans.trades.history import (
    STOCK_KEY,
    STOCK_WINDOW_KEYS,
    read_plausible_trades,
    read_seq_boundaries,
)
from tallyweir.storage import checkpoint_df

_STOCK_DAY_KEYS = ["stock", "trade_date"]


def _select_dated_prices(trades: DataFrame) -> DataFrame:
    return trades.select("seq", "stock", utc_date("ts").alias("trade_date"), "price")


def with_trailing_stats(
    trades: DataFrame, span: timedelta = 5 * MINUTE, cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Compute each trade's per-stock count, total volume and max price over the trailing `span`."""
    aggs = {
        "n_trades": count(),
        "total_volume": total("volume"),
        "max_price": max_fold("price"),
    }
    return with_trailing_aggregates(
        trades, STOCK_KEY, "ts", span, aggs, spread_by="seq", cuts=cuts
    ).select(
        "seq",
        "stock",
        "ts",
        *aggs,
        percent_change("price", "max_price").alias("drop_pct")
    )


def find_new_highs_and_lows(
    trades: DataFrame, cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Return the trades that set a stock's new daily high or low, evaluated in arrival order."""
    extremes_with_seq_aggs = {
        "high": max_fold("struct(price, ~seq AS earliness)"),
        "low": min_fold("struct(price, seq)"),
    }
    # Numeric aggregates are much faster than struct aggregates, so use them to prefilter the trades.
    extremes_aggs = {"high": max_fold("price"), "low": min_fold("price")}
    candidates = checkpoint_df(
        with_running_aggregates(
            _select_dated_prices(trades),
            _STOCK_DAY_KEYS,
            ["seq"],
            extremes_aggs,
            inclusive=False,
            cuts=cuts,
        )
        .filter("high IS NULL OR price > high OR price < low")
        .drop(*extremes_aggs)
    )
    return (
        with_running_aggregates(
            candidates,
            _STOCK_DAY_KEYS,
            ["seq"],
            extremes_with_seq_aggs,
            inclusive=False,
        )
        .filter("price > high.price OR price < low.price")
        .selectExpr(
            "seq",
            "stock",
            "trade_date",
            "if(price > high.price, 'high', 'low') AS kind",
            "price",
            "if(price > high.price, high.price, low.price) AS old_price",
            "if(price > high.price, ~high.earliness, low.seq) AS old_seq",
        )
    )


def compute_drawdowns(
    trades: DataFrame, cuts: SliceBoundaries | None = None
) -> DataFrame:
    """Return the maximum drawdown and run-up per stock and day.

    Unlike the daily range, these depend on arrival order: a low before the high is not a drawdown.
    """
    extremes_aggs = {"high": max_fold("price"), "low": min_fold("price")}
    return (
        with_running_aggregates(
            _select_dated_prices(trades),
            _STOCK_DAY_KEYS,
            ["seq"],
            extremes_aggs,
            cuts=cuts,
        )
        .groupBy(*_STOCK_DAY_KEYS)
        .agg(
            F.count("*").alias("n_trades"),
            F.min(percent_change("price", "high")).alias("drawdown_pct"),
            F.max(percent_change("price", "low")).alias("run_up_pct"),
        )
    )


def smooth_max_prices(
    trades: DataFrame, size: timedelta = MINUTE, weight: float = 0.1
) -> DataFrame:
    """Smooth each stock's max price over its non-empty windows."""
    max_prices = fold(
        assign_tumbling_windows(trades, "ts", size),
        STOCK_WINDOW_KEYS,
        {"max_price": max_fold("price")},
    )
    return smoothed(max_prices, STOCK_KEY, "window_start", "max_price", weight)


def find_outlier_trades(
    trades: DataFrame,
    size: timedelta = 15 * MINUTE,
    num_stddevs: float = 3.5,
    min_fraction: float = 0.01,
) -> DataFrame:
    """Return the trades rejected by iterative sigma clipping within each stock and window."""
    windowed = assign_tumbling_windows(trades, "ts", size).select(
        "seq", *STOCK_WINDOW_KEYS, "price"
    )
    outliers = find_sigma_clipped_rows(
        windowed, STOCK_WINDOW_KEYS, "price", num_stddevs, min_fraction
    )
    return outliers.withColumnRenamed("pass_no", "round_no")


def estimate_daily_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (1, 50, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate price and volume percentiles per stock and day using bounded-size sketches."""
    probabilities = [pct / 100 for pct in percentiles]
    accuracy = round(1 / relative_error)
    return (
        trades.groupBy("stock", utc_date("ts").alias("trade_date"))
        .agg(
            F.count("*").alias("n_trades"),
            percentile_approx("price", probabilities, accuracy).alias("price"),
            percentile_approx("volume", probabilities, accuracy).alias("volume"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .selectExpr(
            "stock",
            "trade_date",
            "pct",
            "n_trades",
            "price[place] AS price",
            "volume[place] AS volume",
        )
    )


def trade_trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its stock's trailing five-minute stats and its drop from the peak."""
    trades = read_plausible_trades(spark, data_dir)
    return with_trailing_stats(trades, cuts=read_seq_boundaries(spark, data_dir))


def trade_record_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that set a new daily high or low."""
    trades = read_plausible_trades(spark, data_dir)
    return find_new_highs_and_lows(trades, cuts=read_seq_boundaries(spark, data_dir))


def daily_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's maximum daily drawdown and run-up, even if too gradual for an alert."""
    return compute_drawdowns(
        read_plausible_trades(spark, data_dir),
        cuts=read_seq_boundaries(spark, data_dir),
    )


def smoothed_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed per-minute max, a more stable alert baseline than the previous window."""
    return smooth_max_prices(read_plausible_trades(spark, data_dir))


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price outliers (bad ticks) that would trigger false alerts."""
    return find_outlier_trades(read_plausible_trades(spark, data_dir))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price and volume percentiles, which are more robust to outliers than min/max."""
    return estimate_daily_quantiles(read_plausible_trades(spark, data_dir))
