"""Read and validate the trade history. Duplicates and late trades are always retained."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.slices import SliceBoundaries, compute_range_boundaries
from tallyweir.sources.tables import SCHEMAS, read_table, table_path

STOCK_KEY = ["stock"]
STOCK_WINDOW_KEYS = ["stock", "window_start"]


def complete(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null stock, timestamp and volume, and a finite price."""
    return trades.filter(
        "stock IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL AND abs(price) < double('inf')"
    )


def filter_plausible_trades(trades: DataFrame) -> DataFrame:
    """Keep complete trades with a positive price and a non-negative volume."""
    return complete(trades).filter("price > 0 AND volume >= 0")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the `complete` trades from the Parquet table at `path`."""
    return complete(spark.read.schema(SCHEMAS["trades"]).parquet(path))


def read_complete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `complete` trades used in reports."""
    return read_history(spark, table_path(data_dir, "trades"))


def read_plausible_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trades that pass `filter_plausible_trades`, used to compute statistics."""
    return filter_plausible_trades(read_table(spark, data_dir, "trades"))


def read_seq_boundaries(spark: SparkSession, data_dir: str) -> SliceBoundaries:
    """Compute range boundaries on the unfiltered history, so that only `seq` is scanned."""
    return compute_range_boundaries(read_table(spark, data_dir, "trades"), ["seq"])
