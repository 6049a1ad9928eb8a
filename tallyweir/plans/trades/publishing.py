"""Publish the reports and alerts of a trade history as text files partitioned by stock."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, regexp_replace

from tallyweir.functions.clock import MINUTE
from tallyweir.functions.text import to_safe_dir_name
from tallyweir.operators.joins import Lookup
from tallyweir.plans.trades.alerts import (
    ALERT_WINDOW,
    THRESHOLD_PCT,
    format_alert_line,
    detect_trade_alerts,
)
from tallyweir.plans.trades.history import read_history
from tallyweir.plans.trades.report import build_minute_report, format_report_line
from tallyweir.session import run_concurrently
from tallyweir.sources.tables import table_path
from tallyweir.storage import new_scratch_path

# Maps each line type to its regex and the column name and data type of each capture group.
_LINE_FORMATS = {
    "report": (
        r"^(\S+T[0-9:]+)-(\S+)" + r"\t(\S+)" * 6,
        {
            "first_ts": "timestamp",
            "last_ts": "timestamp",
            "max_price": "double",
            "min_price": "double",
            "max_volume": "int",
            "min_volume": "int",
            "price_change_pct": "double",
            "volume_change_pct": "double",
        },
    ),
    "alert": (
        r" of (\S+) \((\S+) - (\S+)\) at (\S+)",
        {
            "price_change_pct": "double",
            "prev_max": "double",
            "max_price": "double",
            "peak_ts": "timestamp",
        },
    ),
}


def _write_by_stock(rows: DataFrame, line: Column, folder: str) -> None:
    lines = rows.select(to_safe_dir_name("stock").alias("series"), line)
    lines.hint("rebalance", "series").write.partitionBy("series").text(folder)


def write_trade_history(
    spark: SparkSession,
    source: str,
    output: str,
    report_window: timedelta = MINUTE,
    alert_window: timedelta = ALERT_WINDOW,
    threshold: float = THRESHOLD_PCT,
) -> None:
    """Write the minute reports and price alerts of the trade table `source` as text.

    Output goes to `report_lines` and `alert_lines`. The `stocks` table maps stocks to partitions.
    """
    trades = read_history(spark, source)
    report = build_minute_report(trades, report_window)
    stocks = (
        trades.select("stock")
        .distinct()
        .withColumn("series", to_safe_dir_name("stock"))
    )

    def write_alerts() -> None:
        alerts = detect_trade_alerts(trades, alert_window, threshold)
        _write_by_stock(alerts, format_alert_line(), f"{output}/alert_lines")

    write_report = partial(
        _write_by_stock, report, format_report_line(), f"{output}/report_lines"
    )
    write_stocks = partial(stocks.write.parquet, f"{output}/stocks")
    run_concurrently(spark, [write_report, write_alerts, write_stocks])


def _value(text: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        text = concat(regexp_replace(text, "(T..:..)$", "$1:00"), lit("Z"))
    return nullif(text, lit("null")).cast(data_type)


def _read_lines(spark: SparkSession, output: str, line_type: str) -> DataFrame:
    pattern, fields = _LINE_FORMATS[line_type]
    parsed_cols = [
        _value(regexp_extract("line", pattern, group), data_type).alias(name)
        for group, (name, data_type) in enumerate(fields.items(), 1)
    ]
    lines = spark.read.schema("line STRING, series STRING").text(
        f"{output}/{line_type}_lines"
    )
    return lines.select(lit(line_type).alias("kind"), "series", *parsed_cols)


def read_trade_history(spark: SparkSession, output: str) -> DataFrame:
    """Parse each line written by `write_trade_history` into its `kind`, stock and values."""
    reports, alerts = (
        _read_lines(spark, output, line_type) for line_type in _LINE_FORMATS
    )
    stock_lookup = Lookup(spark.read.parquet(f"{output}/stocks"))
    timestamp_cols = ["first_ts", "last_ts", "peak_ts"]
    metric_cols = reports.columns[4:]
    combined = stock_lookup.join(
        reports.unionByName(alerts, allowMissingColumns=True), ["series"]
    )
    return combined.select("kind", "stock", *timestamp_cols, "prev_max", *metric_cols)


def publish_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trade history's reports and alerts as text and return the parsed output."""
    output = new_scratch_path(spark, "trade-history")
    write_trade_history(spark, table_path(data_dir, "trades"), output)
    return read_trade_history(spark, output)
