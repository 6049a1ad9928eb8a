"""The minute report: min/max price and volume, and the percent change of each maximum."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import concat_ws, expr, lag

from tallyweir.functions.changes import percent_change_or_zero
from tallyweir.functions.clock import MINUTE, format_iso_timestamp
from tallyweir.operators.folds import max_by_fold, min_by_fold, fold, max_fold, min_fold
from tallyweir.operators.windows import assign_tumbling_windows
from tallyweir.plans.trades.history import (
    STOCK_WINDOW_KEYS,
    read_complete_trades,
    read_history,
)
from tallyweir.sources.tables import table_path
from tallyweir.storage import checkpoint_df, new_scratch_path

MIN_MAX_AGGS = {
    "max_price": max_fold("price"),
    "min_price": min_fold("price"),
    "max_volume": max_fold("volume"),
    "min_volume": min_fold("volume"),
}
REPORT_AGGS = {
    "first_seq": min_fold("seq"),
    "last_seq": max_fold("seq"),
    "first_ts": min_by_fold("ts", by="first_seq"),
    "last_ts": max_by_fold("ts", by="last_seq"),
    **MIN_MAX_AGGS,
}
# Maps each percent change column to the max column it is computed from.
CHANGE_COLUMNS = {"price_change_pct": "max_price", "volume_change_pct": "max_volume"}


def previous_window_value(column: Column | str) -> Column:
    """Return `column` from the stock's previous non-empty window, regardless of the time gap."""
    return lag(column).over(Window.partitionBy("stock").orderBy("window_start"))


def build_minute_report(trades: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return one row per stock and non-empty window.

    `first_ts` and `last_ts` come from the first and last trade in arrival order. Percent changes
    are 0 in a stock's first window and null when the previous maximum is 0.
    """
    return fold(
        assign_tumbling_windows(trades, "ts", size), STOCK_WINDOW_KEYS, REPORT_AGGS
    ).select(
        *STOCK_WINDOW_KEYS,
        "first_ts",
        "last_ts",
        *MIN_MAX_AGGS,
        *(
            percent_change_or_zero(max_col, previous_window_value(max_col)).alias(
                change_col
            )
            for change_col, max_col in CHANGE_COLUMNS.items()
        ),
    )


def format_report_period() -> Column:
    """Format a report row's first and last trade timestamps as a range."""
    return concat_ws(
        "-", format_iso_timestamp("first_ts"), format_iso_timestamp("last_ts")
    )


def format_report_line() -> Column:
    """Format a report row as a tab-separated line with its period and six metrics."""
    metric_cols = [
        expr(f"coalesce(string({name}), 'null')")
        for name in (*MIN_MAX_AGGS, *CHANGE_COLUMNS)
    ]
    return concat_ws("\t", format_report_period(), *metric_cols)


def write_report_lines(
    spark: SparkSession, source: str, output: str, size: timedelta = MINUTE
) -> DataFrame:
    """Write the report of the trade table `source` as text; return the lines and their keys."""
    report = build_minute_report(read_history(spark, source), size)
    lines = checkpoint_df(
        report.select(
            *STOCK_WINDOW_KEYS,
            format_report_period().alias("period"),
            format_report_line().alias("line"),
        )
    )
    lines.select("line").write.text(output)
    return lines


def trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute report for the full trade history."""
    return build_minute_report(read_complete_trades(spark, data_dir))


def export_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the minute report as tab-separated text and return the lines."""
    output = new_scratch_path(spark, "report-lines")
    return write_report_lines(spark, table_path(data_dir, "trades"), output)
