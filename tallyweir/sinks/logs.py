"""Append-only logs for streaming jobs, with one `batch=N` partition per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir import storage
from tallyweir.operators.ranking import get_latest_per_key

BATCH_COLUMN = "batch"


def append_once(
    spark: SparkSession, log_path: str, batch_id: int, write_fn: Callable[[str], None]
) -> None:
    """Append a batch to the log using `write_fn`, unless an earlier attempt already committed it."""
    storage.publish_once(spark, f"{log_path}/{BATCH_COLUMN}={batch_id}", write_fn)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all entries of a Parquet log."""
    return spark.read.parquet(log_path).drop(BATCH_COLUMN)


def read_csv_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """Read all entries of a CSV log."""
    return spark.read.schema(schema).csv(log_path).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """Read the latest entry per key from a Parquet changelog, with its batch id as `update_no`."""
    latest_entries = get_latest_per_key(
        spark.read.parquet(log_path), keys, BATCH_COLUMN
    )
    return latest_entries.withColumn(
        "update_no", col(BATCH_COLUMN).cast("bigint")
    ).drop(BATCH_COLUMN)
